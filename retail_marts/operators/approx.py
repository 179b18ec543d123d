"""Approximate KPIs for inputs where exact distinct counts, medians or orderings cost too much.

* ``approx_kpi_overview``: HyperLogLog distinct counts (relative standard
  error 0.4%, so a 2% error is five deviations) instead of exact distinct
  counts, which need a shuffle of every customer id.
* ``approx_delivery_by_state``: Greenwald-Khanna percentiles per state with
  rank error 1/accuracy, merged map-side like any partial aggregate.

``top_products`` is exact, because counting per task first already keeps its shuffle small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.money import SUM_OF_MONEY
from retail_marts.operators.kpis import ratio


def approx_kpi_overview(order_facts: DataFrame, lg_k: int = 16) -> DataFrame:
    """Exact revenue; approximate distinct orders, customers and paying orders.

    The distinct counts are HyperLogLog sketches with 2^lg_k buckets (relative
    standard error about 1.04 / 2^(lg_k/2), 0.4% for the default), merged
    map-side, so no id is shuffled.
    """
    revenue = F.coalesce(F.sum("paid"), F.lit(0)).cast(SUM_OF_MONEY)

    def distinct(col: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0))

    paying = distinct(F.when(F.col("paid").isNotNull(), F.col("order_id")))
    return order_facts.agg(
        revenue.alias("revenue"),
        distinct(F.col("order_id")).cast("double").alias("orders"),
        distinct(F.col("customer_id")).cast("double").alias("customers"),
        ratio(revenue, paying).alias("aov"))


def approx_delivery_by_state(delivery: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state: exact counts, mean and maximum; approximate median and 90th percentile."""
    days = F.col("delai_livraison")
    quantiles = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (delivery.groupBy("etat")
            .agg(F.count(F.lit(1)).alias("orders"), F.count(days).alias("delivered"),
                 F.avg(days).cast("double").alias("mean_days"),
                 F.max(days).cast("bigint").alias("max_days"), quantiles.alias("q"))
            .select("etat", "orders", "delivered", "mean_days", "max_days",
                    F.col("q")[0].cast("double").alias("median_days"),
                    F.col("q")[1].cast("double").alias("p90_days")))


def top_products(item_facts: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most item lines, ties by product id.

    Each task counts its lines first, so the shuffle has one row per product and task, and the k
    winners are picked without a global sort. Counts are exact at that price.
    """
    return (item_facts.where(F.col("product_id").isNotNull()).groupBy("product_id", "category")
            .agg(F.count(F.lit(1)).cast("double").alias("lines"))
            .orderBy(F.col("lines").desc(), "product_id").limit(k)
            .select("product_id", "category", "lines"))
