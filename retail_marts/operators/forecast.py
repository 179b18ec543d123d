"""Revenue forecast from the monthly sales history.

A multiplicative trend-and-season model, fitted with Spark aggregates on the
monthly series (one row per month, so the fit itself is tiny):

* trend: least-squares line a + b·t over t = months since the first observed
  month (``regr_intercept`` / ``regr_slope``), fitted to the deseasonalised
  revenue;
* season: for each month of the year, the mean of revenue / trend over the
  observed months of that calendar month, rescaled so the indices average 1;
* the two are refined alternately a few times (classical decomposition), and
  the forecast is trend × season for the observed months (fitted values) and
  for the ``horizon`` calendar months after the last observed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.operators.kpis import ratio
from retail_marts.session import checkpoint_dir

REFINEMENTS = 3
FORECAST_SCHEMA = ("month date, revenue decimal(38,2), trend double, seasonal_index double, forecast double, "
                   "is_forecast boolean")


def _season(history: DataFrame, trend: Column) -> DataFrame:
    """Seasonal index per month of the year (column s_moy, seasonal_index)."""
    detrended = history.select(F.month("month").alias("moy"), ratio(F.col("y"), trend).alias("r"))
    raw = detrended.groupBy("moy").agg(F.avg("r").alias("raw"))
    mean_index = raw.agg(F.avg("raw")).first()[0]
    return raw.select(F.col("moy").alias("s_moy"),
                      ratio(F.col("raw"), F.lit(mean_index)).alias("seasonal_index"))


def revenue_forecast(monthly_sales: DataFrame, horizon: int = 6) -> DataFrame:
    """Fitted and forecast revenue per month: month, revenue (null ahead), trend,
    seasonal_index, forecast, is_forecast. Without any history there is nothing to forecast from, and no row."""
    checkpoint_dir(monthly_sales.sparkSession)
    # One row per calendar month: checkpointed once, then every later step reads it.
    sales = monthly_sales.select("month", "revenue", F.col("revenue").cast("double").alias("y")).checkpoint()
    span = sales.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span.first is None:
        return monthly_sales.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    t = F.months_between(F.col("month"), F.lit(span.first)).cast("double")
    history = sales.withColumn("t", t)
    adjusted = history.withColumn("z", F.col("y"))
    season = None
    for _ in range(REFINEMENTS):
        fit = adjusted.agg(F.regr_slope("z", "t"), F.regr_intercept("z", "t")).first()
        slope, intercept = fit[0] or 0.0, fit[1] or 0.0
        trend = F.lit(intercept) + F.lit(slope) * F.col("t")
        season = _season(history, trend)
        adjusted = (history.join(season, F.month("month") == F.col("s_moy"), "left")
                    .select("month", "t", "y",
                            ratio(F.col("y"), F.col("seasonal_index")).alias("z")))
    future = sales.agg(F.max("month").alias("last")).select(
        F.explode(F.sequence(F.add_months("last", 1), F.add_months("last", horizon),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    ahead = future.select("month", F.lit(None).cast("decimal(38,2)").alias("revenue"),
                          t.alias("t"))
    months = history.select("month", "revenue", "t").unionByName(ahead)
    joined = months.join(season, F.month("month") == F.col("s_moy"), "left")
    index = F.coalesce(F.col("seasonal_index"), F.lit(1.0))
    return joined.select(
        "month", "revenue", trend.alias("trend"), index.alias("seasonal_index"),
        (trend * index).alias("forecast"), (F.col("month") > F.lit(span.last)).alias("is_forecast"))
