"""Customers of any period from daily sketches, and delivery times learned from earlier orders only."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from retail_marts.operators.audience import customers_between, customers_of_any_period, daily_customers
from retail_marts.operators.delivery_times import predict_delivery_days
from retail_marts.plans import jobs
from retail_marts.schemas import output_schema

from conftest import data_dir

CUTOFF = dt.datetime(2023, 8, 1)
DELIVERY = "order_id string, ordered_at timestamp_ntz, delivered_at timestamp_ntz, etat string, city string"


def types(df_or_schema):
    return [(f.name, f.dataType) for f in getattr(df_or_schema, "schema", df_or_schema)]


def test_customers_of_months_match_exact_sets(spark, scratch):
    location = data_dir("sf0.01")
    result = jobs.customers_of_any_period(spark, location, location=f"{scratch}/audience")
    assert types(result) == types(output_schema("customers_of_any_period"))
    by_month = {}
    for customer, month in jobs.order_facts(spark, location).select("customer_id", "month").collect():
        if customer is not None and month is not None:
            by_month.setdefault(month, set()).add(customer)
    months, rows = sorted(by_month), {(r.first_month, r.last_month): r for r in result.collect()}
    assert set(rows) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), row in rows.items():
        during = set().union(*(by_month[m] for m in months if first <= m <= last))
        before = set().union(*(by_month[m] for m in months if m < first))
        assert abs(row.customers - len(during)) <= 0.02 * len(during)
        assert abs(row.returning - len(during & before)) <= 0.02 * len(during | before)


def test_any_range_of_days(spark):
    rows = [("a", 1), ("a", 1), ("b", 1), ("a", 3), ("", 3), ("", 4), (None, 4), ("c", 9), ("d", None)]
    orders = spark.createDataFrame([(c, d and dt.datetime(2023, 1, d, 23)) for c, d in rows],
                                   "customer_id string, ordered_at timestamp_ntz")
    days = daily_customers(orders)
    found = {span: tuple(customers_between(days, *[f"2023-01-0{d}" for d in span]).first())
             for span in [(1, 4), (3, 4), (4, 9), (5, 8)]}
    assert found == {(1, 4): (3, 0), (3, 4): (2, 1), (4, 9): (2, 1), (5, 8): (0, 0)}
    nobody = daily_customers(orders.limit(0))
    assert customers_of_any_period(nobody).count() == 0
    assert tuple(customers_between(nobody, "2023-01-01", "2023-01-02").first()) == (0, 0)


def deliveries(spark):
    """Orders made up for the test: those to the far state take three times as long."""
    rng, rows = random.Random(7), []
    for i in range(12000):
        far = i % 3 == 0
        placed = CUTOFF + dt.timedelta(days=rng.randint(-400, 90), hours=rng.randint(0, 23))
        days = round(rng.gammavariate(4, 2.5) * (3 if far else 1))
        rows.append((f"o{i}", placed, placed + dt.timedelta(days=days), "FAR" if far else "NEAR", rng.choice(["x", "y", None])))
    return spark.createDataFrame([*rows, ("open", CUTOFF, None, "NEAR", "x"), ("elsewhere", CUTOFF, None, None, "z"),
                                  ("undated", None, CUTOFF, "FAR", "x")], DELIVERY)


def test_nine_deliveries_in_ten_lie_in_their_range(spark):
    orders = deliveries(spark).cache()
    got = {r.order_id: r for r in predict_delivery_days(orders).collect()}
    assert got.keys() == {r.order_id for r in orders.where(F.col("ordered_at") >= F.lit(CUTOFF)).collect()}
    assert all(r.low_days <= r.expected_days <= r.high_days for r in got.values())
    assert got["open"].actual_days is None and got["elsewhere"].expected_days is not None
    arrived = [r for r in got.values() if r.actual_days is not None]
    for part in (arrived, [r for r in arrived if r.expected_days > 20], [r for r in arrived if r.expected_days < 20]):
        assert 0.86 <= sum(r.low_days <= r.actual_days <= r.high_days for r in part) / len(part) <= 0.94


def test_later_deliveries_and_orders_change_no_estimate(spark):
    orders = deliveries(spark).cache()
    end = F.lit(CUTOFF)
    changed = orders.withColumn("delivered_at", F.when(F.col("delivered_at") < end, F.col("delivered_at")))
    fewer = changed.where((F.col("ordered_at") < end) | (F.substring("order_id", -1, 1) == "1"))

    def estimates(df):
        return {r[0]: tuple(r)[1:4] for r in predict_delivery_days(df.repartition(3)).collect()}

    want, got = estimates(orders), estimates(fewer)
    assert 0 < len(got) < len(want) and all(want[order] == figures for order, figures in got.items())


def test_delivery_times_without_settled_or_any_history(spark):
    day = dt.timedelta(days=1)
    rows = [("early", CUTOFF - 9 * day, CUTOFF - 4 * day, "A", "x"), ("new", CUTOFF, CUTOFF + 2 * day, "A", "x")]
    orders = spark.createDataFrame(rows, DELIVERY)
    result = predict_delivery_days(orders)
    assert types(result) == types(output_schema("predict_delivery_days"))
    assert [tuple(r) for r in result.collect()] == [("new", 5.0, 5.0, 5.0, 2)]
    assert [tuple(r) for r in predict_delivery_days(orders.where("order_id = 'new'")).collect()] == [("new", None, None, None, 2)]
    assert predict_delivery_days(orders.limit(0)).count() == 0
