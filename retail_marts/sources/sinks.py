"""Publishing relations: temporary views, replaced tables and Parquet exports.

Each write is one distributed job per relation. Tables and exports are
replaced as a whole (``mode("overwrite")``); a rerun never appends. Parquet
keeps decimal(p,s), dates and zone-less timestamps as typed columns (zone-less
timestamps are written as 64-bit microsecond values, never as legacy INT96).
Every function returns a small summary read back from what it published.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_marts.session import warehouse_dir

_switching = threading.Lock()


def _count_row(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "rows")


def row_counts(relations: dict[str, DataFrame], label: str) -> DataFrame:
    """(label, rows) for each relation."""
    return reduce(DataFrame.unionByName,
                  [_count_row(df, **{label: name}) for name, df in relations.items()])


def computed(summary: DataFrame) -> DataFrame:
    """A small summary worked out now, so that later builds cannot change it."""
    return summary.sparkSession.createDataFrame(summary.collect(), summary.schema)


def publish_views(spark: SparkSession, relations: dict[str, DataFrame]) -> DataFrame:
    """Register each relation as a temporary view of its name; nothing is stored.

    Returns (view_name, rows), counting each view queried by name.
    """
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    counts = [_count_row(spark.table(name), view_name=name) for name in relations]
    return reduce(DataFrame.unionByName, counts)


def table_name(name: str, database: str | None = None) -> str:
    return f"{database}.{name}" if database else name


class StoredTable(NamedTuple):
    """A table and the folder of the build that it was switched to."""

    name: str
    path: str


def write_table(df: DataFrame, name: str, database: str | None = None,
                location: str | None = None) -> StoredTable:
    """Replace the table ``name`` with ``df`` (Parquet).

    The build goes to a new folder under ``location`` (default: the warehouse), then the table is
    switched to it in one short step. So jobs that replace the same table side by side, or read
    an older build, never see each other's files. Folders of older builds stay.
    """
    spark, qualified = df.sparkSession, table_name(name, database)
    path = f"{(location or warehouse_dir(spark)).rstrip('/')}/{name}/build-{uuid.uuid4().hex}"
    df.write.option("compression", "snappy").parquet(path)
    with _switching:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return StoredTable(qualified, path)


def write_routed(df: DataFrame, route: str, tables: dict[str, list[str]], name: str,
                 database: str | None = None, location: str | None = None) -> dict[str, int]:
    """Write ``df`` in one pass and replace one table per value of the column ``route``.

    ``tables`` gives the columns of each value's table, which is named ``<value>_<name>``. Returns
    the number of rows stored in each. Like ``write_table``, every build has a folder of its own.
    """
    spark = df.sparkSession
    path = f"{(location or warehouse_dir(spark)).rstrip('/')}/{name}/build-{uuid.uuid4().hex}"
    df.write.option("compression", "snappy").partitionBy(route).parquet(path)
    with _switching:
        for value, columns in tables.items():
            qualified = table_name(f"{value}_{name}", database)
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.catalog.createTable(qualified, f"{path}/{route}={value}", "parquet",
                                      StructType([df.schema[c] for c in columns]))
    stored = spark.read.schema(df.schema).parquet(path).groupBy(route).count().collect()
    return dict.fromkeys(tables, 0) | {r[route]: r["count"] for r in stored}


def write_tables(relations: dict[str, DataFrame], database: str | None = None,
                 location: str | None = None, parallel: int = 4) -> dict[str, StoredTable]:
    """Replace one table per relation, submitting up to ``parallel`` write jobs at a time.

    Spark runs jobs submitted from several threads side by side, so small
    tables do not leave the cluster idle while each one is written in turn.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_table, df, name, database, location)
                   for name, df in relations.items()}
        return {name: future.result() for name, future in futures.items()}


def materialize(spark: SparkSession, relations: dict[str, DataFrame], label: str,
                database: str | None = None, location: str | None = None) -> DataFrame:
    """Replace one table per relation; returns (label, rows) read back from the tables."""
    written = write_tables(relations, database, location)
    return computed(row_counts({name: spark.read.parquet(t.path) for name, t in written.items()}, label))


def materialize_marts(spark: SparkSession, marts: dict[str, DataFrame],
                      database: str | None = None, location: str | None = None) -> DataFrame:
    """Replace each mart's table; returns (mart, rows)."""
    return materialize(spark, marts, "mart", database, location)


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the folder ``path`` with ``df`` as Snappy Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def export_parquet(spark: SparkSession, relations: dict[str, DataFrame], out_dir: str,
                   label: str, parallel: int = 4) -> DataFrame:
    """Write each relation as Snappy Parquet to ``out_dir/<name>``, replacing the folder.

    Up to ``parallel`` relations are written at a time. Returns (label, path,
    rows) with rows counted from the files read back.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_parquet, df, f"{out_dir.rstrip('/')}/{name}")
                   for name, df in relations.items()}
        paths = {name: future.result() for name, future in futures.items()}
    counts = [_count_row(spark.read.parquet(path), **{label: name, "path": path})
              for name, path in paths.items()]
    return computed(reduce(DataFrame.unionByName, counts))


def export_marts(spark: SparkSession, marts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the marts as Snappy Parquet, one folder per mart; returns (mart, path, rows)."""
    return export_parquet(spark, marts, out_dir, "mart")
