"""Left joins whose key may be very uneven.

Adaptive execution splits a skewed join partition only when both join inputs come straight
from a shuffle. A lookup side that was aggregated first (one row per key) blocks that, and all
rows of a hot key meet in one task. Here the hot keys are found by counting, and their rows are
joined to a broadcast of just those keys. A key is hot when it holds more than one row in
``HOT_SHARE``, so there are fewer than ``HOT_SHARE`` hot keys whatever the input size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def hot_keys(rows: DataFrame, on: list[str]) -> DataFrame:
    """The keys that hold more than one in ``HOT_SHARE`` of all rows; null keys never count."""
    total = rows.count()
    return (rows.dropna(subset=on).groupBy(*on).agg(F.count(F.lit(1)).alias("__rows"))
            .where(F.col("__rows") * HOT_SHARE > total).select(*on))


def left_join_hot(rows: DataFrame, lookup: DataFrame, on: list[str],
                  counted: DataFrame | None = None) -> DataFrame:
    """``rows`` left-joined to ``lookup`` (unique on ``on``) without gathering a hot key.

    Rows with a null key match nothing and skip the shuffle too. ``rows`` is read several
    times, so it should be stored or end in a shuffle that Spark can reuse. ``counted`` can name a
    cheaper frame with the same keys to find the hot ones in.
    """
    hot = F.broadcast(hot_keys(rows if counted is None else counted, on))
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in on])
    spread = rows.where(~no_key).join(hot, on, "left_semi").unionByName(rows.where(no_key))
    cold = rows.where(~no_key).join(hot, on, "left_anti")
    return (spread.join(F.broadcast(lookup.join(hot, on, "left_semi")), on, "left")
            .unionByName(cold.join(lookup, on, "left")))


def frequent_values(rows: DataFrame, column: str) -> list[str]:
    """Values that hold more than one in ``HOT_SHARE`` of all rows, found in one pass by a sketch.

    The sketch never misses such a value; one just below the share may come along.
    """
    tracked = F.expr(f"approx_top_k({column}, {HOT_SHARE}, {10 * HOT_SHARE})")
    total, top = rows.agg(F.count(F.lit(1)), tracked).first()
    return [value for value, count in top if value is not None and count * HOT_SHARE > total]


def left_join_spread(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str | Column,
                     hot: list[str]) -> DataFrame:
    """``rows`` left-joined to ``lookup`` (unique on ``key``) in one shuffle without gathering a hot key.

    Rows whose text ``key`` is null or among the ``hot`` values travel under a key of their own
    made from ``spread_by``, which matches nothing. Hot values are looked up in a broadcast of at
    most as many rows as there are hot values.
    """
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    own = F.concat(F.lit("\0"), (F.col(spread_by) if isinstance(spread_by, str) else spread_by).cast("string"))
    values = F.struct(*[c for c in lookup.columns if c != key])
    found = lookup.select(F.col(key).alias("__key"), values.alias("__found"))
    keyed = rows.withColumn("__key", F.when(F.col(key).isNull() | is_hot, own).otherwise(F.col(key)))
    joined = keyed.join(found, "__key", "left").drop("__key")
    if hot:
        few = lookup.where(is_hot).select(key, values.alias("__hot"))
        joined = (joined.join(F.broadcast(few), key, "left")
                  .withColumn("__found", F.coalesce("__found", "__hot")).drop("__hot"))
    return joined.select(*rows.columns, "__found.*")
