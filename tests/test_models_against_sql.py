"""Each model and mart equals its DuckDB statement over the same raw tables."""

from __future__ import annotations

import pytest

from retail_marts.operators import cleaning, marts, revenue, rfm, sales
from retail_marts.plans import jobs
from retail_marts.schemas import output_schema

from conftest import assert_same_rows, data_dir, duck_for

AS_OF = "2024-01-01"

CASES = {
    "stg_orders": cleaning.STG_ORDERS_SQL,
    "stg_customers": cleaning.STG_CUSTOMERS_SQL,
    "stg_order_items": cleaning.STG_ORDER_ITEMS_SQL,
    "stg_payments": cleaning.STG_PAYMENTS_SQL,
    "stg_products": cleaning.STG_PRODUCTS_SQL,
    "int_sales": sales.INT_SALES_SQL,
    "int_customers_orders": sales.INT_CUSTOMERS_ORDERS_SQL,
    "int_delivery": sales.INT_DELIVERY_SQL,
    "mart_general": marts.MART_GENERAL_SQL,
    "mart_ca": marts.MART_CA_SQL,
    "mart_10category_winners": marts.MART_10CATEGORY_WINNERS_SQL,
    "mart_topcity": marts.MART_TOPCITY_SQL,
    "mart_avgbasket": marts.MART_AVGBASKET_SQL,
    "mart_customer_metrics": marts.MART_CUSTOMER_METRICS_SQL,
    "mart_delivery_delay": marts.MART_DELIVERY_DELAY_SQL,
    "mart_daily_revenue": revenue.MART_DAILY_REVENUE_SQL,
    "mart_monthly_revenue": revenue.MART_MONTHLY_REVENUE_SQL,
    "mart_axe1": revenue.MART_AXE1_SQL,
}

AS_OF_CASES = {
    "rfm_metrics": rfm.rfm_metrics_sql,
    "rfm_scores": rfm.rfm_scores_sql,
    "mart_customer_rfm": rfm.mart_customer_rfm_sql,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_relation_matches_sql(spark, folder, name):
    location = data_dir(folder)
    result = getattr(jobs, name)(spark, location)
    assert result.schema == output_schema(name) or \
        [(f.name, f.dataType) for f in result.schema] == \
        [(f.name, f.dataType) for f in output_schema(name)]
    assert_same_rows(result, duck_for(location).execute(CASES[name]).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(AS_OF_CASES))
def test_rfm_matches_sql(spark, folder, name):
    location = data_dir(folder)
    result = getattr(jobs, name)(spark, location, as_of=AS_OF)
    assert [(f.name, f.dataType) for f in result.schema] == \
        [(f.name, f.dataType) for f in output_schema(name)]
    assert_same_rows(result, duck_for(location).execute(AS_OF_CASES[name](AS_OF)).fetchall())


def test_axe1_is_sorted_by_month(spark):
    rows = jobs.mart_axe1(spark, data_dir("odd")).collect()
    keys = [(r.annee_de_commande is None, r.annee_de_commande, r.mois_de_commande) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2] or 0))
