"""Exact global NTILE without a single-partition window.

``ntile(k) OVER (ORDER BY ...)`` with no PARTITION BY makes Spark move every row
to one task. Here the global position is computed in parallel instead:

1. range-partition the rows on the full sort key (ties on the metric are split
   by the unique tie-breaker, so a value shared by many rows spreads over many
   partitions) and sort each partition;
2. tag each row with ``monotonically_increasing_id``, whose upper bits are the
   partition index and lower 33 bits the row's place in its partition, and
   checkpoint that frame so every later step sees the same range bounds;
3. count rows per partition (one row per partition), turn the counts into
   running offsets and broadcast them; that table has exactly as many rows as
   there are partitions, a bound chosen here, not one that grows with the data;
4. position = offset + place + 1, and the bucket follows NTILE's rule: with n
   rows and k buckets the first n mod k buckets hold n div k + 1 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.session import checkpoint_dir

_PLACE_BITS = 33


def ntile_bucket(position: Column, n: Column, k: int) -> Column:
    """NTILE(k) bucket of a 1-based position among n rows."""
    q = F.floor(n / F.lit(k)).cast("bigint")
    m = (n - q * F.lit(k)).cast("bigint")
    big_rows = m * (q + F.lit(1))
    first = F.floor((position - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    rest = m + F.floor((position - F.lit(1) - big_rows) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(position <= big_rows, first).otherwise(rest).cast("bigint")


def with_global_position(df: DataFrame, order: list[Column], name: str,
                         num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in one total order over ``order``.

    ``order`` must be a total order (end with a unique tie-breaker). Returns a
    frame with ``name`` (position) and ``<name>_n`` (row count).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = f"__{name}_tag"
    tagged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn(tag, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col(tag), _PLACE_BITS)
    place = F.col(tag).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__rows").over(running), F.lit(0)).alias("__offset"),
        F.sum("__rows").over(Window.partitionBy()).alias(f"{name}_n"),
    )
    ranked = tagged.join(F.broadcast(offsets), part == F.col("__part"), "inner")
    return ranked.withColumn(name, F.col("__offset") + place + F.lit(1)).drop(
        tag, "__part", "__offset")


def with_ntile(df: DataFrame, order: list[Column], k: int, name: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = NTILE(k) over the total order ``order``, computed in parallel."""
    pos = f"__{name}_pos"
    ranked = with_global_position(df, order, pos, num_partitions)
    return (ranked.withColumn(name, ntile_bucket(F.col(pos), F.col(f"{pos}_n"), k))
            .drop(pos, f"{pos}_n"))
