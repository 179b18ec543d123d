"""Mixing sources to target weights by entropy balancing, in DataFrame operations only.

Each source has a target number of words. Entropy balancing looks for document rates that meet it
and stay as close as possible, in relative entropy, to taking each document once, with at most
``most`` copies. The dual of that problem has one multiplier per source, and a document's rate is
the exponential of multiplier times size: long documents are taken more often where words are
short, and less often where there are too many. Newton steps find all multipliers at once. Each
step sums over the sizes of all documents, and falls back to halving the bracketed range where it
would leave it.

Rates become whole copies. Each document gets the rate rounded down, and some get one more.
How many do is settled per source and document size, from the largest size down, then corrected
so that the words taken come near the target. Sizes are counted per source first, so these steps
see one row per distinct size, however many documents a source has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.common import stored, whole_text

MOST_STEPS = 60  # about ten are needed
FAR = 1e9  # no multiplier lies beyond
CORRECTIONS = 4
BUCKETS = 1024  # parts that the documents of one source and size are dealt into

_SOURCE = ["no_source", "source"]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (no_source, source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn. They share ``share`` times
    all words by weight; no target exceeds ``most`` times the source's size, and what is over goes
    to the others by weight. A target is thus min(most * size, level * weight) for one level.
    """
    turn = F.row_number().over(Window.orderBy(*_SOURCE)) - 1
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                               (turn % len(weights) + 1).cast("int")))
    every = Window.partitionBy()
    full = Window.orderBy("fill", *_SOURCE).rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * float(most)
    return (weighted.withColumn("fill", cap / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(every) * float(share)
                        - F.coalesce(F.sum(cap).over(full), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(every)
                        - F.coalesce(F.sum("weight").over(full), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.col("open"))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level")))
                        .over(every)["level"])
            .withColumn("target", F.least(cap, F.coalesce("level", F.lit(float("inf"))) * F.col("weight")))
            .select(*_SOURCE, "source_size", "target"))


def balanced_rates(sizes: DataFrame, most: float) -> DataFrame:
    """Add ``rate`` to rows (no_source, source, size, n, source_size, target).

    The rates of a source sum to its target: n * size * rate, with rate = exp(multiplier * size),
    ``most`` at most. A target at its limit takes every document ``most`` times, a target of 0 none.
    """
    unit = F.col("size") * F.col("documents") / F.col("source_size")  # size in mean sizes of the source
    tilt = F.exp(F.least(F.col("multiplier") * unit, F.lit(math.log(most))))
    sources = (sizes.groupBy(*_SOURCE, "source_size", "target").agg(F.sum("n").alias("documents"))
               .where((F.col("target") > 0) & (F.col("target") < F.col("source_size") * most * (1 - 1e-12))))
    steps = sources.select("*", F.lit(0.0).alias("multiplier"), F.lit(-FAR).alias("low"), F.lit(FAR).alias("high"))
    words = F.col("n") * F.col("size") * tilt
    for _ in range(MOST_STEPS):
        taken = (sizes.select(*_SOURCE, "size", "n").join(steps, _SOURCE).groupBy(*_SOURCE)
                 .agg(F.sum(words).alias("words"), F.sum(F.when(tilt < most, words * unit)).alias("slope")))
        gap = F.col("target") - F.col("words")
        newton = F.col("multiplier") + F.try_divide(gap, "slope")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        solved = F.abs(gap) <= F.greatest(F.lit(0.5), F.col("target") * 1e-9)
        steps = stored(
            steps.join(taken, _SOURCE).withColumn("low", F.when(gap > 0, F.col("multiplier")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap < 0, F.col("multiplier")).otherwise(F.col("high")))
            .withColumn("solved", solved)
            .withColumn("multiplier", F.when(solved, F.col("multiplier")).when(inside, newton)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .drop("words", "slope"))
        if not steps.where("NOT solved").limit(1).count():
            break
        steps = steps.drop("solved")
    at_limit = F.when(F.col("target") > 0, F.lit(float(most))).otherwise(F.lit(0.0))
    rate = F.when(F.col("multiplier").isNull(), at_limit).otherwise(F.round(tilt, 9))
    return (sizes.join(steps.select(*_SOURCE, "documents", "multiplier"), _SOURCE, "left")
            .withColumn("rate", rate).drop("documents", "multiplier"))


def _extra_copies(sizes: DataFrame) -> DataFrame:
    """Per source and size, how many of its ``n`` documents get one copy more than ``copies``."""
    of_source = Window.partitionBy(*_SOURCE)
    up_to = of_source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    part = F.col("rate") - F.col("copies")
    share = F.col("n") * part
    upto = F.sum(share).over(up_to)
    sizes = sizes.withColumn("extra", F.least("n", (F.floor(upto + 0.5) - F.floor(upto - share + 0.5)).cast("long")))
    for _ in range(CORRECTIONS):
        gap = F.col("target") - F.sum(F.col("size") * (F.col("n") * F.col("copies") + F.col("extra"))
                                      ).over(of_source)
        room = F.when(F.col("gap") > 0, F.when(part > 0, F.col("n") - F.col("extra")).otherwise(F.lit(0))
                      ).otherwise(F.col("extra"))
        usable = F.when((F.col("size") > 0) & (F.col("size") <= F.abs("gap")), room).otherwise(F.lit(0))
        before = F.sum(F.col("room") * F.col("size")).over(up_to) - F.col("room") * F.col("size")
        change = F.least("room", F.greatest(F.lit(0), F.floor(
            (F.abs("gap") - F.col("before")) / F.greatest("size", F.lit(1)))))
        sizes = (sizes.withColumn("gap", gap).withColumn("room", usable).withColumn("before", before)
                 .withColumn("extra", (F.col("extra") + F.signum("gap") * change).cast("long")))
    return sizes.drop("gap", "room", "before")


def mix_sources(docs: DataFrame, columns: list[str], weights: list[float], share: float,
                most: int) -> DataFrame:
    """How many copies of each row a mix takes: row (struct of ``columns``), size, source_size,
    target, copies.

    ``share`` and ``most`` are as in ``source_targets``; no row gets more than ``most`` copies. A
    null or empty text has size 0 and is taken once, unless its source is taken fully or not at all. Rows with the same id are
    separate documents. The same rows give the same mix again.
    """
    rows = docs.select(
        F.struct(*columns).alias("row"), F.col("doc_id").alias("id"), F.col("source").isNull().alias("no_source"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        word_count(whole_text()).alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).alias("bucket"))
    cell = [*_SOURCE, "size"]
    dealt = stored(rows.groupBy(*cell, "bucket").agg(F.count(F.lit(1)).alias("in_bucket")))
    sizes = dealt.groupBy(*cell).agg(F.sum("in_bucket").alias("n"))
    sources = sizes.groupBy(*_SOURCE).agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sizes = stored(sizes.join(source_targets(sources, weights, share, most), _SOURCE))
    sizes = _extra_copies(balanced_rates(sizes, float(most)).withColumn("copies", F.floor("rate")))
    earlier = (Window.partitionBy(*cell).orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    chosen = (dealt.join(sizes, cell)
              .withColumn("extra", F.col("extra") - F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)))
              .select(*cell, "bucket", "source_size", "target", "copies", "extra"))
    place = F.row_number().over(Window.partitionBy(*cell, "bucket").orderBy("id", F.xxhash64("row")))
    return (rows.join(chosen, [*cell, "bucket"])
            .withColumn("copies", F.col("copies") + (place <= F.col("extra")).cast("long"))
            .select("row", "size", "source_size", "target", "copies"))
