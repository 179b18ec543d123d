"""Sales figures kept current while orders and payments arrive as streams.

No row is ever dropped for lateness: there is no watermark, so state is kept for every order
(in Spark's state store, on local disk in its RocksDB form). Each micro-batch writes its result into
a folder named after the batch id; a batch replayed after a failure rewrites its folder.

* Daily revenue is a stream-stream inner join: every order row meets every payment row of its order
  whichever arrives first, as in the batch rollup. A batch writes its change per day, and the
  current rollup is the sum of all changes.
* The headline figures and monthly sales must count each order once, with the order record that the
  batch ``order_facts`` would pick; a later record may change its month or customer. Here a batch
  writes the orders it touched as they now are. Readers take the last version of each order and
  apply the batch KPIs to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retail_marts.functions.money import SUM_OF_MONEY, sum_money
from retail_marts.operators import cleaning
from retail_marts.operators.facts import RECORD_ORDER, month_start
from retail_marts.schemas import columns
from retail_marts.streaming.sources import batch_folder, is_directory, raw_stream, start


def read_changes(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All committed per-batch changes under ``root`` (empty before the first batch)."""
    if not is_directory(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


# daily revenue
DAILY_CHANGE = columns("jour date, ca decimal(38,2)")


def start_daily_revenue(spark: SparkSession, source: str, state_dir: str, once: bool = True,
                        max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the query that keeps ``daily_revenue(spark, state_dir)`` current."""
    orders = cleaning.stg_orders(raw_stream(spark, source, "raw_orders", max_files_per_trigger))
    payments = cleaning.stg_payments(
        raw_stream(spark, source, "raw_payments", max_files_per_trigger))
    o = orders.select(F.col("order_id").alias("o_order_id"), "ordered_at")
    p = payments.select("order_id", "payment")
    pairs = o.join(p, o["o_order_id"] == p["order_id"], "inner")
    changes_root = f"{state_dir.rstrip('/')}/changes"

    def write_change(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.to_date("ordered_at").alias("jour"))
         .agg(F.sum("payment").cast(SUM_OF_MONEY).alias("ca"))
         .write.mode("overwrite").parquet(batch_folder(changes_root, batch_id)))

    writer = pairs.writeStream.outputMode("append").foreachBatch(write_change)
    return start(writer, f"{state_dir.rstrip('/')}/checkpoint", once, processing_time)


def daily_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily revenue: jour, ca."""
    changes = read_changes(spark, f"{state_dir.rstrip('/')}/changes", DAILY_CHANGE)
    return changes.groupBy("jour").agg(F.sum("ca").cast(SUM_OF_MONEY).alias("ca"))


# current orders, for the headline figures and monthly sales
ORDER_CHANGE = columns(
    "order_id string, customer_id string, month date, paid decimal(38,2), n_payments bigint, batch_id bigint")


def start_order_changes(spark: SparkSession, source: str, state_dir: str, once: bool = True,
                        max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the query that keeps ``current_orders(spark, state_dir)`` current.

    Order records and payments form one stream of rows. Its state is, per order id, the record that
    the batch facts would pick and what was paid, whichever came first.
    """
    orders = cleaning.stg_orders(raw_stream(spark, source, "raw_orders", max_files_per_trigger))
    payments = cleaning.stg_payments(raw_stream(spark, source, "raw_payments", max_files_per_trigger))
    rows = (orders.select("order_id", F.struct(*RECORD_ORDER).alias("record"))
            .unionByName(payments.select("order_id", "payment"), allowMissingColumns=True))
    state = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("record").alias("record"), sum_money(F.col("payment")).alias("paid"),
        F.count("payment").alias("n_payments"))
    changes_root = f"{state_dir.rstrip('/')}/changes"

    def write_change(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("record").isNotNull())  # payments wait in the state for their order
         .select("order_id", "record.customer_id", month_start("record.ordered_at").alias("month"), "paid",
                 "n_payments")
         .write.mode("overwrite").parquet(batch_folder(changes_root, batch_id)))

    writer = state.writeStream.outputMode("update").foreachBatch(write_change)
    return start(writer, f"{state_dir.rstrip('/')}/checkpoint", once, processing_time)


def current_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per order as last written: customer_id, month, paid and n_payments.

    Every batch writes its touched orders anew, so a changed customer or month replaces the old one.
    """
    changes = read_changes(spark, f"{state_dir.rstrip('/')}/changes", ORDER_CHANGE)
    last = F.max(F.struct("batch_id", "customer_id", "month", "paid", "n_payments")).alias("last")
    return changes.groupBy("order_id").agg(last).select("order_id", "last.*").drop("batch_id")
