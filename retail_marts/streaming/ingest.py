"""Landing the raw tables from file streams into append-only tables, exactly once.

Each raw table is one streaming query writing Parquet through Spark's file
sink. The sink records every committed batch in its own log and the query's
checkpoint records the files it has read, so after a stop at any point a
restart on the same folders neither loses nor doubles a row; readers of the
landing folder only see files of committed batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_marts.schemas import RAW_SCHEMAS, RAW_TABLES
from retail_marts.streaming.sources import raw_stream, start


def start_ingest(spark: SparkSession, source: str, landing_dir: str, checkpoint_dir: str,
                 once: bool = True, max_files_per_trigger: int | None = None,
                 processing_time: str | None = None) -> list[StreamingQuery]:
    """Start one query per raw table appending its arriving files to ``landing_dir/<table>``."""
    queries = []
    for name in RAW_TABLES:
        stream = raw_stream(spark, source, name, max_files_per_trigger)
        writer = stream.writeStream.format("parquet").outputMode("append") \
            .option("path", f"{landing_dir.rstrip('/')}/{name}")
        queries.append(start(writer, f"{checkpoint_dir.rstrip('/')}/{name}", once,
                             processing_time))
    return queries


def ingest_raw(spark: SparkSession, source: str, landing_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = None,
               database: str | None = None) -> DataFrame:
    """Land every file present now, then return (table_name, rows) of the landing tables.

    The landing folders are registered as tables of the same name (in
    ``database`` when given).
    """
    for query in start_ingest(spark, source, landing_dir, checkpoint_dir, True,
                              max_files_per_trigger):
        query.awaitTermination()
    return landed_counts(spark, landing_dir, database)


def landed_counts(spark: SparkSession, landing_dir: str,
                  database: str | None = None) -> DataFrame:
    """(table_name, rows) of the landing tables, reading committed files only."""
    counts = []
    for name in RAW_TABLES:
        path = f"{landing_dir.rstrip('/')}/{name}"
        qualified = f"{database}.{name}" if database else name
        # An external table: dropping it leaves the files of an earlier landing folder alone.
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
        landed = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
        counts.append(landed.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)
