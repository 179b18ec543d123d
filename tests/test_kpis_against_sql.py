"""Facts, KPIs and data tests equal their DuckDB statements over the same raw tables."""

from __future__ import annotations

import pytest

from retail_marts.operators import anomalies, baskets, facts, kpis, purchasing, quality, segment_moves
from retail_marts.plans import jobs
from retail_marts.schemas import output_schema

from conftest import assert_same_rows, data_dir, duck_for

AS_OF = "2024-01-01"

CASES = {
    "order_facts": facts.ORDER_FACTS_SQL,
    "item_facts": facts.ITEM_FACTS_SQL,
    "kpi_overview": kpis.KPI_OVERVIEW_SQL,
    "kpi_monthly_sales": kpis.KPI_MONTHLY_SALES_SQL,
    "kpi_mom_growth": kpis.KPI_MOM_GROWTH_SQL,
    "kpi_seasonality": kpis.KPI_SEASONALITY_SQL,
    "kpi_revenue_by_state": kpis.KPI_REVENUE_BY_STATE_SQL,
    "kpi_top_cities": kpis.KPI_TOP_CITIES_SQL,
    "kpi_basket_by_city": kpis.KPI_BASKET_BY_CITY_SQL,
    "kpi_delivery_by_state": kpis.KPI_DELIVERY_BY_STATE_SQL,
    "kpi_underperforming_states": kpis.KPI_UNDERPERFORMING_STATES_SQL,
    "kpi_delivery_lateness": kpis.KPI_DELIVERY_LATENESS_SQL,
    "kpi_freight_share": kpis.KPI_FREIGHT_SHARE_SQL,
    "kpi_sales_cube": kpis.KPI_SALES_CUBE_SQL,
    "kpi_bought_together": baskets.KPI_BOUGHT_TOGETHER_SQL,
    "kpi_top_categories": kpis.KPI_TOP_CATEGORIES_SQL,
    "kpi_price_vs_demand": kpis.KPI_PRICE_VS_DEMAND_SQL,
    "kpi_category_trend": kpis.KPI_CATEGORY_TREND_SQL,
    "kpi_payment_mix": kpis.KPI_PAYMENT_MIX_SQL,
    "kpi_basket_by_payment_type": kpis.KPI_BASKET_BY_PAYMENT_TYPE_SQL,
    "kpi_retention": kpis.KPI_RETENTION_SQL,
    "kpi_product_performance": purchasing.KPI_PRODUCT_PERFORMANCE_SQL,
    "kpi_installment_use": purchasing.KPI_INSTALLMENT_USE_SQL,
    "kpi_order_intervals": purchasing.KPI_ORDER_INTERVALS_SQL,
    "kpi_repeat_survival": purchasing.KPI_REPEAT_SURVIVAL_SQL,
    "kpi_revenue_anomalies": anomalies.KPI_REVENUE_ANOMALIES_SQL,
    "kpi_segment_moves": segment_moves.kpi_segment_moves_sql(),
    "reconcile_order_payments": purchasing.RECONCILE_ORDER_PAYMENTS_SQL,
    "validate_raw_amounts": quality.VALIDATE_RAW_AMOUNTS_SQL,
}

PLAIN_CASES = {
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "check_accepted_values": quality.CHECK_ACCEPTED_VALUES_SQL,
    "check_expression": quality.CHECK_EXPRESSION_SQL,
}

AS_OF_CASES = {
    "kpi_rfm_by_order": kpis.kpi_rfm_by_order_sql,
    "kpi_segment_summary": kpis.kpi_segment_summary_sql,
    "quality_report": quality.quality_report_sql,
}


def _schema(df):
    return [(f.name, f.dataType) for f in df.schema]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_kpi_matches_sql(spark, folder, name):
    location = data_dir(folder)
    result = getattr(jobs, name)(spark, location)
    assert _schema(result) == [(f.name, f.dataType) for f in output_schema(name)]
    assert_same_rows(result, duck_for(location).execute(CASES[name]).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(PLAIN_CASES))
def test_check_matches_sql(spark, folder, name):
    location = data_dir(folder)
    result = getattr(jobs, name)(spark, location)
    assert_same_rows(result, duck_for(location).execute(PLAIN_CASES[name]).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(AS_OF_CASES))
def test_dated_kpi_matches_sql(spark, folder, name):
    location = data_dir(folder)
    result = getattr(jobs, name)(spark, location, as_of=AS_OF)
    assert _schema(result) == [(f.name, f.dataType) for f in output_schema(name)]
    assert_same_rows(result, duck_for(location).execute(AS_OF_CASES[name](AS_OF)).fetchall())


def test_default_suite_has_66_tests():
    kinds = [t.check for t in quality.DEFAULT_SUITE]
    assert len(kinds) == 66
    assert kinds.count("not_null") == 58 and kinds.count("unique") == 4
    assert kinds.count("accepted_values") == 2 and kinds.count("expression") == 2
