"""A six-order fixture with expected values worked out by hand from the model definitions.

All rows below are made up for the test. They cover join fan-out, a midnight
crossing, an unknown product, the state code without a name, a null city, a
duplicate product row, half-cent rounding and an order without customer row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retail_marts.operators import kpis, quality, revenue
from retail_marts.operators.facts import order_facts
from retail_marts.plans.models import Models
from retail_marts.schemas import RAW_SCHEMAS
from retail_marts.sources.raw import RawTables

AS_OF = dt.date(2018, 4, 1)
T = dt.datetime


def _raw(spark, orders=None, customers=None, items=None, payments=None, products=None):
    def frame(name, rows):
        return spark.createDataFrame(rows or [], RAW_SCHEMAS[name])
    return RawTables(frame("raw_orders", orders), frame("raw_customers", customers),
                     frame("raw_order_items", items), frame("raw_payments", payments),
                     frame("raw_products", products))


@pytest.fixture(scope="module")
def models(spark):
    orders = [
        ("o1", "c1", "delivered", T(2018, 3, 1, 23, 59), None, T(2018, 3, 2, 0, 1), None),
        ("o2", "c1", "delivered", T(2018, 3, 20, 10), None, T(2018, 3, 25, 9), None),
        ("o3", "c2", "canceled", T(2018, 3, 1, 8), None, None, None),
        ("o4", "c3", None, T(2018, 2, 10, 12), None, T(2018, 2, 9, 12), None),
        ("o5", "c4", "shipped", T(2018, 1, 15, 9), None, None, None),
        ("o6", "c5", "delivered", T(2017, 12, 31, 23), None, T(2018, 1, 10, 1), None),
    ]
    customers = [("c1", None, "sao paulo", "SP"), ("c2", None, "campo grande", "MS"),
                 ("c3", None, None, "RJ"), ("c4", None, "curitiba", "PR")]
    items = [("o1", "p1", None, 60.0, 5.0), ("o1", "p2", None, 50.0, 5.0),
             ("o2", "p1", None, 50.0, None), ("o3", "p9", None, 75.0, 5.0),
             ("o4", "p3", None, 10.004, 5.004), ("o5", "p2", None, None, 1.005)]
    payments = [("o1", None, "credit_card", None, 100.0), ("o1", None, "voucher", None, 20.0),
                ("o2", None, "credit_card", None, 50.0), ("o3", None, "wallet", None, 80.0),
                ("o4", None, "debit_card", None, 15.0), ("o5", None, "credit_card", None, 40.0)]
    products = [("p1", "toys", None, None, None, None), ("p2", None, None, None, None, None),
                ("p3", "garden", None, None, None, None), ("p3", "garden", None, None, None, None)]
    return Models(_raw(spark, orders, customers, items, payments, products), AS_OF)


def _by(df, key):
    return {getattr(r, key): r for r in df.collect()}


def test_cleaning(models):
    orders = _by(models.stg_orders, "order_id")
    assert orders["o4"].order_status == "unknown"
    items = {(r.order_id, r.product_id): r for r in models.stg_order_items.collect()}
    o4 = items[("o4", "p3")]
    assert (o4.price, o4.shipping_charges, o4.total_item_amount) == \
        (Decimal("10.00"), Decimal("5.00"), Decimal("15.01"))
    o5 = items[("o5", "p2")]
    assert (o5.price, o5.total_item_amount) == (Decimal("0.00"), Decimal("1.00"))
    assert _by(models.stg_customers, "customer_id")["c3"].city_etat == " - RJ"
    assert {r.product_id: r.category for r in models.stg_products.collect()}["p2"] == "unknown"


def test_sales_fan_out(models):
    rows = models.int_sales.collect()
    assert len(rows) == 10
    per_order = {}
    for r in rows:
        per_order[r.order_id] = per_order.get(r.order_id, 0) + 1
    assert per_order == {"o1": 4, "o2": 1, "o3": 1, "o4": 2, "o5": 1, "o6": 1}
    assert [r.category for r in rows if r.order_id == "o3"] == [None]
    names = {r.customer_id: r.etat_1 for r in models.int_customers_orders.collect()}
    assert names["c1"] == "São Paulo" and names["c2"] == "MS"


def test_delivery(models):
    delivery = _by(models.int_delivery, "order_id")
    assert [delivery[o].delai_livraison for o in ("o1", "o2", "o3", "o4", "o5", "o6")] == \
        [1, 5, None, -1, None, 10]
    assert delivery["o6"].customer_id is None


def test_avgbasket(models):
    rows = models.mart_avgbasket.collect()
    assert len(rows) == 7
    assert sum(1 for r in rows if r.etat is None and r.city_etat is None and r.payment is None) == 1


def test_rollups(models):
    daily = {r.jour: r.ca for r in
             revenue.mart_daily_revenue(models.stg_orders, models.stg_payments).collect()}
    assert daily == {dt.date(2018, 1, 15): Decimal("40.00"), dt.date(2018, 2, 10): Decimal("15.00"),
                     dt.date(2018, 3, 1): Decimal("200.00"), dt.date(2018, 3, 20): Decimal("50.00")}
    monthly = {(r.annee, r.mois): r.ca for r in
               revenue.mart_monthly_revenue(models.stg_orders, models.stg_payments).collect()}
    assert monthly == {(2018, 1): Decimal("40.00"), (2018, 2): Decimal("15.00"),
                       (2018, 3): Decimal("250.00")}
    axe = [(r.mois_de_commande.month, r.nombre_de_commandes, r.ca_total, r.panier_moyen)
           for r in revenue.mart_axe1(models.stg_orders, models.stg_order_items).collect()]
    assert axe == [(1, 1, Decimal("1.00"), 1.0), (2, 1, Decimal("15.01"), 15.01),
                   (3, 3, Decimal("250.00"), 62.5)]


def test_rfm_reaches_all_segments(models):
    got = {r.customer_id: tuple(r)[1:] for r in models.mart_customer_rfm.collect()}
    assert got == {
        "c1": (12, 5, Decimal("290.00"), 1, 1, 1, "Perdu"),
        "c2": (31, 1, Decimal("80.00"), 2, 3, 2, "A risque"),
        "c3": (50, 2, Decimal("30.00"), 3, 2, 4, "En developpement"),
        "c4": (76, 1, Decimal("40.00"), 4, 4, 3, "Fidele"),
        "c5": (91, 1, None, 5, 5, 5, "Champion"),
    }


EXPECTED_FAILURES = {
    ("stg_customers", "city"): 1,
    ("int_sales", "city"): 3, ("int_sales", "etat"): 1, ("int_sales", "product_id"): 1,
    ("int_sales", "category"): 2, ("int_sales", "total_item_amount"): 1,
    ("int_sales", "payment"): 1,
    ("int_delivery", "customer_id"): 1, ("int_delivery", "delivered_at"): 2,
    ("int_delivery", "delai_livraison"): 2,
    ("int_customers_orders", "payment"): 1, ("int_customers_orders", "city"): 3,
    ("int_customers_orders", "etat"): 1,
    ("mart_avgbasket", "etat"): 1, ("mart_avgbasket", "city_etat"): 1,
    ("mart_avgbasket", "payment"): 1,
    ("mart_10category_winners", "product_id"): 1, ("mart_10category_winners", "category"): 2,
    ("mart_10category_winners", "total_item_amount"): 1,
    ("mart_ca", "total_item_amount"): 1, ("mart_ca", "payment"): 1,
    ("mart_customer_metrics", "customer_id", "unique"): 2,
    ("mart_customer_metrics", "payment"): 1,
    ("mart_customer_rfm", "monetary"): 1,
    ("mart_topcity", "city"): 3, ("mart_topcity", "etat"): 1, ("mart_topcity", "payment"): 1,
}


def test_quality_report(models):
    relations = {name: models.relation(name) for name in quality.REPORT_RELATIONS}
    rows = quality.quality_report(relations).collect()
    assert len(rows) == 66
    failing = {}
    for r in rows:
        assert r.should_warn == r.should_error == (r.failures > 0)
        if r.failures:
            key = (r.relation, r.column) if r.check == "not_null" else \
                (r.relation, r.column, r.check)
            failing[key] = r.failures
    assert failing == EXPECTED_FAILURES
    assert len(failing) == 27


def test_order_facts_and_overview(models):
    facts = order_facts(models.stg_orders, models.stg_customers, models.stg_payments)
    by_id = _by(facts, "order_id")
    assert by_id["o1"].paid == Decimal("120.00") and by_id["o1"].n_payments == 2
    assert by_id["o6"].paid is None and by_id["o6"].n_payments == 0
    assert by_id["o6"].city is None
    overview = kpis.kpi_overview(facts).first()
    assert overview.revenue == Decimal("305.00") and overview.orders == 6
    assert overview.customers == 5 and overview.aov == pytest.approx(305.0 / 5)


def test_unlisted_status_negative_amounts_and_null_time(spark):
    orders = [("a1", "c1", "Delivered", None, None, None, None),
              ("a2", "c1", "created", T(2020, 1, 1), None, None, None)]
    items = [("a1", "p1", None, -5.0, 1.0)]
    payments = [("a1", None, "voucher", None, -2.0)]
    m = Models(_raw(spark, orders, None, items, payments), AS_OF)
    bad = {r.value_field: r.n_records for r in
           quality.check_accepted_values(m.stg_orders, "order_status",
                                         quality.ORDER_STATUSES).collect()}
    assert bad == {"Delivered": 1, "created": 1}
    assert quality.check_expression(m.stg_order_items, "price >= 0").count() == 1
    assert quality.check_expression(m.stg_payments, "payment >= 0").count() == 1
    null_time = _by(m.stg_orders, "order_id")["a1"]
    assert null_time.annee_de_commande is None and null_time.mois_de_commande is None
    axe = revenue.mart_axe1(m.stg_orders, m.stg_order_items).collect()
    assert [(r.annee_de_commande, r.nombre_de_commandes) for r in axe] == [(None, 1)]


def test_empty_input(spark):
    m = Models(_raw(spark), AS_OF)
    facts = order_facts(m.stg_orders, m.stg_customers, m.stg_payments)
    assert tuple(kpis.kpi_overview(facts).first()) == (Decimal("0.00"), 0, 0, None)
    assert m.mart_customer_rfm.count() == 0
    relations = {name: m.relation(name) for name in quality.REPORT_RELATIONS}
    assert quality.quality_report(relations).where(F.col("failures") > 0).count() == 0


def test_fewer_customers_than_buckets(spark):
    orders = [("x1", "c1", "delivered", T(2018, 3, 1), None, None, None),
              ("x2", "c2", "delivered", T(2018, 3, 2), None, None, None)]
    m = Models(_raw(spark, orders), AS_OF)
    scores = sorted((r.customer_id, r.r_score) for r in m.rfm_scores.collect())
    assert scores == [("c1", 2), ("c2", 1)]


@pytest.mark.parametrize("amount", [float("nan"), 1e8, -1e8, float("inf")])
def test_unstorable_money_stops_the_job(spark, amount):
    m = Models(_raw(spark, items=[("z1", "p1", None, amount, 0.0)]), AS_OF)
    with pytest.raises(PySparkException):
        m.stg_order_items.collect()
    found = quality.validate_raw_amounts(m.raw.order_items, m.raw.payments).collect()
    assert {r.amount_name for r in found} == {"price", "total"}


def test_largest_storable_amount_passes(spark):
    m = Models(_raw(spark, items=[("z1", "p1", None, 99999999.99, 0.0)]), AS_OF)
    assert m.stg_order_items.first().price == Decimal("99999999.99")
    assert quality.validate_raw_amounts(m.raw.order_items, m.raw.payments).count() == 0
