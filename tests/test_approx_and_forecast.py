"""Approximate KPIs stay within their stated bounds; the forecast fit matches least squares."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from retail_marts.operators import approx, forecast
from retail_marts.plans import jobs

from conftest import data_dir

AS_OF = "2024-01-01"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_overview_within_two_percent(spark, folder):
    location = data_dir(folder)
    exact = jobs.kpi_overview(spark, location).first()
    est = jobs.approx_kpi_overview(spark, location).first()
    assert est.revenue == exact.revenue
    assert abs(est.orders - exact.orders) <= 0.02 * exact.orders
    assert abs(est.customers - exact.customers) <= 0.02 * exact.customers
    assert abs(est.aov - exact.aov) <= 0.02 * exact.aov


def test_approx_delivery_ranks_within_one_percent(spark):
    location = data_dir("sf0.01")
    delivery = jobs.int_delivery(spark, location)
    days = {}
    for r in delivery.where("delai_livraison IS NOT NULL").select("etat", "delai_livraison").collect():
        days.setdefault(r.etat, []).append(r.delai_livraison)
    exact = {r.etat: r for r in jobs.kpi_delivery_by_state(spark, location).collect()}
    for r in jobs.approx_delivery_by_state(spark, location).collect():
        assert (r.orders, r.delivered, r.max_days) == \
            (exact[r.etat].orders, exact[r.etat].delivered, exact[r.etat].max_days)
        values = np.sort(np.array(days.get(r.etat, [])))
        if len(values) == 0:
            assert r.median_days is None and r.p90_days is None
            continue
        n = len(values)
        for q, got in ((0.5, r.median_days), (0.9, r.p90_days)):
            low = np.searchsorted(values, got, "left")
            high = np.searchsorted(values, got, "right")
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1


def test_top_products_with_more_equal_products_than_places(spark):
    # Made-up lines: 3,000 products with 10 lines each in one partition.
    facts = spark.range(30_000).selectExpr("concat('p', lpad(id % 3000, 4, '0')) AS product_id",
                                           "'toys' AS category").coalesce(1)
    got = [tuple(r) for r in approx.top_products(facts, 20).collect()]
    assert got == [(f"p{i:04d}", "toys", 10.0) for i in range(20)]


def _decomposition(t, y, months, rounds=3):
    """Brute-force classical decomposition with numpy, the same steps as the job."""
    z = y.copy()
    for _ in range(rounds):
        slope, intercept = np.polyfit(t, z, 1)
        trend = intercept + slope * t
        raw = {m: np.mean((y / trend)[months == m]) for m in np.unique(months)}
        mean = np.mean(list(raw.values()))
        index = {m: v / mean for m, v in raw.items()}
        z = y / np.array([index[m] for m in months])
    return intercept, slope, index


def test_forecast_matches_brute_force_decomposition(spark):
    location = data_dir("sf0.01")
    monthly = jobs.kpi_monthly_sales(spark, location).orderBy("month").collect()
    t = np.array([(r.month.year - monthly[0].month.year) * 12 + r.month.month
                  - monthly[0].month.month for r in monthly], dtype=float)
    y = np.array([float(r.revenue) for r in monthly])
    months = np.array([r.month.month for r in monthly])
    intercept, slope, index = _decomposition(t, y, months)
    rows = jobs.revenue_forecast(spark, location, horizon=6).orderBy("month").collect()
    assert len(rows) == len(monthly) + 6
    assert [r.is_forecast for r in rows] == [False] * len(monthly) + [True] * 6
    for i, r in enumerate(rows[: len(monthly)]):
        assert r.trend == pytest.approx(intercept + slope * t[i], rel=1e-6)
        assert r.seasonal_index == pytest.approx(index[r.month.month], rel=1e-6)
    indices = {}
    for r in rows:
        indices.setdefault(r.month.month, r.seasonal_index)
        assert r.seasonal_index == pytest.approx(indices[r.month.month])
        assert r.forecast == pytest.approx(r.trend * r.seasonal_index)


def test_forecast_recovers_a_clean_seasonal_trend(spark):
    # Made-up monthly series for the test: exact linear trend times a fixed season.
    season = [0.8, 0.9, 1.0, 1.1, 1.2, 1.0, 0.9, 1.0, 1.1, 1.0, 0.95, 1.05]
    start = dt.date(2020, 1, 1)
    rows = []
    for i in range(36):
        month = dt.date(start.year + (i // 12), i % 12 + 1, 1)
        rows.append((month, Decimal(str(round((1000 + 10 * i) * season[i % 12], 2))), 1, 1.0))
    monthly = spark.createDataFrame(rows, "month date, revenue decimal(38,2), orders bigint, "
                                          "aov double")
    result = forecast.revenue_forecast(monthly, horizon=12).orderBy("month").collect()
    ahead = [r for r in result if r.is_forecast]
    assert len(ahead) == 12
    for i, r in enumerate(ahead):
        truth = (1000 + 10 * (36 + i)) * season[i % 12]
        assert r.forecast == pytest.approx(truth, rel=0.02)


def test_forecast_of_no_history_is_empty(spark):
    monthly = jobs.kpi_monthly_sales(spark, data_dir("odd"))
    result, full = forecast.revenue_forecast(monthly.limit(0)), forecast.revenue_forecast(monthly)
    assert result.count() == 0
    assert [(f.name, f.dataType) for f in result.schema] == [(f.name, f.dataType) for f in full.schema]
