"""The chance of another order: learned from earlier dates only, and close to what happens."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from retail_marts.operators.repeat_orders import predict_repeat_orders

CUTOFF = dt.datetime(2023, 8, 1)
SCHEMA = "customer_id string, ordered_at timestamp_ntz"


def orders(spark, days):
    """One row per (customer, days before the cutoff); negative days lie after it."""
    return spark.createDataFrame([(c, None if d is None else CUTOFF - dt.timedelta(days=d)) for c, d in days], SCHEMA)


def test_probabilities_follow_habits_and_not_later_orders(spark):
    rng, days = random.Random(4), []
    for i in range(3000):  # a tenth of the customers order every few weeks, the others once
        days += [(f"c{i}", d) for d in (range(-100, 600, rng.randint(20, 60)) if i % 10 == 0 else [rng.randint(-90, 600)])]
    rows = orders(spark, [*days, (None, 5), ("dateless", None), ("new", -3)])
    got = predict_repeat_orders(rows).collect()
    assert {r.customer_id for r in got} == {c for c, d in days if d > 0} and len(got) == len({r.customer_id for r in got})
    assert all(r.ordered == any(c == r.customer_id and -90 < d <= 0 for c, d in days) for r in got[:100])
    came, stayed_away = ([r.probability for r in got if r.ordered is o] for o in (True, False))
    assert min(came + stayed_away) >= 0 and max(came) <= 1
    assert sum(came) / len(came) > 0.8 and sum(stayed_away) / len(stayed_away) < 0.1
    earlier = predict_repeat_orders(rows.where(F.col("ordered_at") < F.lit(CUTOFF)))
    assert {r.customer_id: r.probability for r in got} == {r.customer_id: r.probability for r in earlier.collect()}


def test_without_history_nobody_is_expected(spark):
    assert [tuple(r) for r in predict_repeat_orders(orders(spark, [("a", 1), ("a", 0)])).collect()] == [("a", 0.0, True)]
    assert predict_repeat_orders(orders(spark, [])).count() == 0
