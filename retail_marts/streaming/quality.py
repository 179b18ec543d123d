"""The data tests of the five cleaning relations, kept current over raw file streams.

Every cleaned row is turned into test events (a null value, a false
predicate, an id to count, a status outside the list). One streaming
aggregation counts events per (test, value) in the state store, with partial
counts per batch before the shuffle, so a value held by a third of the rows
costs one row per task. In update mode each batch emits the keys it touched
with their running totals; those are appended to a log folder per batch id.
Running totals only grow, so a key's latest total is its maximum in the log,
and the report is computed from that:

* not-null and expression tests: the total of their single key;
* uniqueness: the number of values whose total reached 2 (only those are logged);
* accepted values: the number of distinct offending values ever seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_marts.operators import cleaning
from retail_marts.operators.quality import (
    DEFAULT_SUITE,
    EXPRESSION,
    NOT_NULL,
    UNIQUE,
    DataTest,
)
from retail_marts.schemas import columns
from retail_marts.streaming.rollups import read_changes
from retail_marts.streaming.sources import batch_folder, raw_stream, start

CLEANING = {
    "stg_orders": ("raw_orders", cleaning.stg_orders),
    "stg_customers": ("raw_customers", cleaning.stg_customers),
    "stg_products": ("raw_products", cleaning.stg_products),
    "stg_payments": ("raw_payments", cleaning.stg_payments),
    "stg_order_items": ("raw_order_items", cleaning.stg_order_items),
}
STREAM_SUITE = tuple(t for t in DEFAULT_SUITE if t.relation in CLEANING)
TOTALS = columns("relation string, check string, column string, value string, n bigint")


def _event(test: DataTest) -> Column:
    value = F.col(test.column)
    if test.check == NOT_NULL:
        condition, kept = value.isNull(), F.lit(None).cast("string")
    elif test.check == EXPRESSION:
        condition, kept = ~F.expr(test.predicate), F.lit(None).cast("string")
    elif test.check == UNIQUE:
        condition, kept = value.isNotNull(), value.cast("string")
    else:
        condition = value.isNotNull() & ~value.isin(*test.values)
        kept = value.cast("string")
    event = F.struct(F.lit(test.relation).alias("relation"), F.lit(test.check).alias("check"),
                     F.lit(test.column).alias("column"), kept.alias("value"))
    return F.when(condition, event)


def check_events(relation: str, cleaned: DataFrame,
                tests: tuple[DataTest, ...] = STREAM_SUITE) -> DataFrame:
    """(relation, check, column, value) events of one cleaned relation."""
    events = [_event(t) for t in tests if t.relation == relation]
    return cleaned.select(F.inline(F.array_compact(F.array(*events))))


def start_quality_counts(spark: SparkSession, source: str, state_dir: str, once: bool = True,
                         max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the query that keeps ``quality_counts(spark, state_dir)`` current."""
    streams = [check_events(rel, clean(raw_stream(spark, source, raw, max_files_per_trigger)))
               for rel, (raw, clean) in CLEANING.items()]
    events = reduce(DataFrame.unionByName, streams)
    totals = events.groupBy("relation", "check", "column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    log_root = f"{state_dir.rstrip('/')}/totals"

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        (batch.where((F.col("check") != UNIQUE) | (F.col("n") >= 2))
         .write.mode("overwrite").parquet(batch_folder(log_root, batch_id)))

    writer = totals.writeStream.outputMode("update").foreachBatch(write_totals)
    return start(writer, f"{state_dir.rstrip('/')}/checkpoint", once, processing_time)


def quality_counts(spark: SparkSession, state_dir: str,
                   tests: tuple[DataTest, ...] = STREAM_SUITE) -> DataFrame:
    """The current report rows of the cleaning-relation tests."""
    log = read_changes(spark, f"{state_dir.rstrip('/')}/totals", TOTALS)
    latest = log.groupBy("relation", "check", "column", "value").agg(F.max("n").alias("n"))
    counted = F.when(F.col("check").isin(NOT_NULL, EXPRESSION), F.col("n")).otherwise(F.lit(1))
    failures = latest.groupBy(F.col("relation").alias("r"), F.col("check").alias("k"),
                              F.col("column").alias("c")).agg(F.sum(counted).alias("failures"))
    suite = spark.createDataFrame([(t.relation, t.check, t.column) for t in tests],
                                  "relation string, check string, column string")
    joined = suite.join(failures, (suite["relation"] == failures["r"])
                        & (suite["check"] == failures["k"]) & (suite["column"] == failures["c"]),
                        "left")
    total = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return joined.select("relation", "check", "column", total.alias("failures"),
                         (total > 0).alias("should_warn"), (total > 0).alias("should_error"))
