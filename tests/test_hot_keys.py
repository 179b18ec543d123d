"""Left joins on keys that hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_marts.operators.hotkeys import frequent_values, hot_keys, left_join_hot, left_join_spread


def test_hot_and_null_keys_join_like_any_other(spark):
    rows = spark.range(6000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id")).alias("key"))
    lookup = spark.range(3000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    assert [r.key for r in hot_keys(rows, ["key"]).collect()] == [0]
    got = left_join_hot(rows, lookup, ["key"]).select("id", "value")
    want = rows.join(lookup, "key", "left").select("id", "value")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_hot_key_stays_out_of_the_shuffle(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"))
    lookup = spark.range(40_000).groupBy(F.col("id").alias("key")).agg(F.count(F.lit(1)).alias("value"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left_join_hot(rows.repartition(8, "id"), lookup, ["key"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(sizes) == 40_000
    assert max(sizes) < 10_000  # the hot key has 20,000 rows


def test_frequent_values_spread_over_tasks_in_one_join(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, "big")
                                    .when(F.col("id") % 5 > 0, F.col("id").cast("string")).alias("key"))
    lookup = rows.where("key IS NOT NULL AND id % 3 > 0").groupBy("key").agg(F.min("id").alias("value"))
    hot = frequent_values(rows, "key")
    assert hot == ["big"] and frequent_values(rows.limit(0), "key") == []
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = left_join_spread(rows, lookup, "key", "id", hot)
        parts = joined.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)), F.max("value"))
        sizes = [r[1] for r in parts.collect()]
        want = rows.join(lookup, "key", "left").select("id", "key", "value")
        assert sorted(map(str, joined.collect())) == sorted(map(str, want.collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 40_000 and max(sizes) < 10_000
