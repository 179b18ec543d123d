"""Keeping the stored order and item facts up to date as new raw rows arrive.

The facts are stored as Parquet, one partition per purchase month. A load recomputes only the
orders that its rows touch, and rewrites only the months that held or now hold one of them. Rows of
other orders in those months are taken over from the stored facts. The result equals a full build
over all rows that arrived, whatever the loads were.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.operators import facts
from retail_marts.plans.models import Models
from retail_marts.session import checkpoint_dir
from retail_marts.sources.raw import RawTables
from retail_marts.streaming.sources import is_directory

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # the folder of orders without a purchase time


def touched_orders(raw: RawTables, new: RawTables) -> DataFrame:
    """Ids of orders whose facts can change with the ``new`` rows; ``raw`` holds all rows, new ones too."""
    ids = [new.orders, new.order_items, new.payments,
           raw.orders.join(new.customers.select("customer_id"), "customer_id", "left_semi"),
           raw.order_items.join(new.products.select("product_id"), "product_id", "left_semi")]
    return reduce(DataFrame.union, [df.select("order_id") for df in ids]).dropna().distinct()


def _facts(raw: RawTables) -> dict[str, DataFrame]:
    m = Models(raw)
    return {"order_facts": facts.order_facts(m.stg_orders, m.stg_customers, m.stg_payments),
            "item_facts": facts.item_facts(m.stg_orders, m.stg_order_items, m.stg_products)}


def _in_months(months: set[dt.date | None]) -> Column:
    dated = F.col("month").isin([m for m in months if m is not None])
    return (dated | F.col("month").isNull()) if None in months else dated


def _replace_months(df: DataFrame, path: str, months: set[dt.date | None]) -> None:
    """Replace the partitions of ``months`` with the rows of ``df``; a month without rows becomes empty."""
    spark = df.sparkSession
    (df.repartition("month", F.pmod(F.xxhash64("order_id"), F.lit(16)))  # up to 16 files for each month
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    filled = {r.month for r in df.select("month").distinct().collect()}
    for month in months - filled:
        empty = spark.createDataFrame([], df.drop("month").schema)
        empty.write.mode("overwrite").parquet(f"{path}/month={month or NO_MONTH}")


def stored_facts(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The stored ``order_facts`` or ``item_facts``, with their usual columns."""
    empty = _facts(RawTables.empty(spark))[name]
    columns = [f for f in empty.schema if f.name != "month"] + [empty.schema["month"]]
    return spark.read.schema(type(empty.schema)(columns)).parquet(f"{location}/{name}").select(*empty.columns)


def apply_load(raw: RawTables, new: RawTables, location: str) -> set[dt.date | None]:
    """Bring the facts under ``location`` up to date with the ``new`` rows; returns the months rewritten.

    ``raw`` holds all rows that have arrived, the new ones included. The first load builds all months.
    """
    spark = raw.spark
    checkpoint_dir(spark)
    if not is_directory(spark, f"{location}/order_facts"):
        built = {name: df.checkpoint() for name, df in _facts(raw).items()}
        months = {r.month for r in built["order_facts"].select("month").distinct().collect()}
        for name, df in built.items():
            _replace_months(df, f"{location}/{name}", months)
        return months

    touched = touched_orders(raw, new).checkpoint()
    part = RawTables(*(df.join(touched, "order_id", "left_semi").select(*df.columns) if "order_id" in df.columns else df
                       for df in (raw.orders, raw.customers, raw.order_items, raw.payments, raw.products)))
    fresh = {name: df.checkpoint() for name, df in _facts(part).items()}
    stored = {name: stored_facts(spark, location, name) for name in fresh}
    changed = fresh["order_facts"].select("month").union(
        stored["order_facts"].join(touched, "order_id", "left_semi").select("month"))
    months = {r.month for r in changed.distinct().collect()}  # one row per calendar month at most
    for name, df in fresh.items():
        kept = stored[name].where(_in_months(months)).join(touched, "order_id", "left_anti").select(*df.columns)
        # Stored apart first: the months to replace are also read here.
        _replace_months(df.unionByName(kept).checkpoint(), f"{location}/{name}", months)
    return months


def monthly_summary(spark: SparkSession, location: str, rewritten: set[dt.date | None]) -> DataFrame:
    """Orders, revenue, item lines and item total of each stored month, and whether it was ``rewritten``."""
    orders = stored_facts(spark, location, "order_facts").select(
        "month", F.lit(1).alias("orders"), F.col("paid").alias("revenue"))
    items = stored_facts(spark, location, "item_facts").select(
        "month", F.lit(1).alias("lines"), F.col("total_item_amount").alias("item_total"))
    amounts = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("revenue", "item_total")]
    counts = [F.count(c).alias(c) for c in ("orders", "lines")]
    return (orders.unionByName(items, allowMissingColumns=True).groupBy("month")
            .agg(counts[0], amounts[0], counts[1], amounts[1])
            .withColumn("rewritten", F.coalesce(_in_months(rewritten), F.lit(False))))
