"""Language-model scores of documents by stupid backoff over word pairs.

A document is scored by the rest of the corpus: what a pair adds to the counts in the document itself
is left out. A pair that other documents have scores its share of the first word's pairs. Any other
backs off to ``BACKOFF`` times the share of the second word alone, and a word seen nowhere else counts
as seen once.

Documents become their distinct word pairs. They cross the network once, packed into lists: one per slice
of text and bucket of pairs, where a pair costs little more than its hash. There are as many buckets as keep
each near ``BUCKET_PAIRS``, and one task at a time counts a bucket. The one word count that each needs comes from a broadcast of the
common words, those with more than one in ``COMMON_SHARE`` of all words, which bounds their number. Pairs
that need a rarer word stay open and are joined to the whole word table. Pairs with more than one in
``HOT_SHARE`` of all words stay open too: they are spread over all buckets and meet a small table of their
counts at the end. The scores are summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import new_folder, slices_by_bytes, whole_text

BACKOFF = 0.4
HOT_SHARE = 1000
SLICE_BYTES = 2 << 20
COMMON_SHARE = 2_000_000  # so fewer than 4 million words are broadcast
BUCKET_PAIRS = 1 << 20
OUTPUT_ROWS = 100_000  # per Arrow batch
WORD_BITS = 32  # two word hashes make one 64-bit pair
START = 0  # stands before the first word of a text


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal rows in sorted columns."""
    n = len(columns[0])
    change = np.zeros(max(0, n - 1), bool)
    for column in columns:
        change |= column[1:] != column[:-1]
    first = np.flatnonzero(np.append(True, change)[:n])
    return first, np.diff(np.append(first, n))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with the hashes of their words: for each word the place of its row, the word before it, itself."""
    import xxhash

    for batch in batches:
        for start, n in slices_by_bytes(batch["text"], SLICE_BYTES):
            part = batch.slice(start, n)
            lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(part["text"])))
            coded = lists.flatten().dictionary_encode()
            words = np.fromiter((xxhash.xxh64_intdigest(w) >> (64 - WORD_BITS) for w in coded.dictionary.to_pylist()),
                                np.int64, len(coded.dictionary))[coded.indices.to_numpy()]
            sizes = pc.list_value_length(lists).to_numpy()
            before = np.roll(words, 1)
            before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
            owner = np.repeat(np.arange(n), sizes)
            # A blank text splits into one empty word.
            full = np.asarray(pc.binary_length(pc.utf8_trim_whitespace(part["text"])))[owner] > 0
            yield part, owner[full], before[full], words[full]


def _pair_lists(batches: Iterator[pa.RecordBatch], hot: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each row and how often it has them, as one list per bucket and slice.

    Rows are numbered on from the slice's first. One list more, without pairs, carries their doc_ids.
    """
    names = ["bucket", "first_row", "place", "pair", "n", "doc_id"]
    for part, owner, before, words in _slices(batches):
        pairs, first_row = before << WORD_BITS | words, part["row"][0].as_py()
        order = np.lexsort((pairs, owner))
        first, n = _runs(owner[order], pairs[order])
        owner, pairs = owner[order][first], pairs[order][first]
        mixed = np.where(np.isin(pairs, hot), first_row + owner, pairs).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        start, _ = _runs(bucket[order])
        ends = pa.array(np.append(start, len(order)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(values[order], kind))
                 for values, kind in ((owner, pa.int32()), (pairs, pa.int64()), (n, pa.int32()))]
        none = pa.nulls(len(start), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[order][start]), pa.array(np.full(len(start), first_row)), *lists, none], names)
        ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["doc_id"])
        yield pa.RecordBatch.from_arrays([pa.array([first_row % buckets]), pa.array([first_row]),
                                          *[pa.nulls(1, column.type) for column in lists], ids], names)


def _with_counts(bucket: pa.Table, hot: np.ndarray) -> pa.Table:
    """A row per pair and document with the pair's count in all documents, if several have it.

    ``needed`` is the word whose count the score takes as well: the pair's first if other documents have
    the pair, else its second. Hot pairs have neither yet.
    """
    lists = bucket.filter(pc.is_null(bucket["doc_id"]))
    carriers = bucket.filter(pc.is_valid(bucket["doc_id"]))
    place, pairs, n = (pc.list_flatten(lists[c]).to_numpy() for c in ("place", "pair", "n"))
    row = np.repeat(lists["first_row"].to_numpy(), pc.list_value_length(lists["pair"]).to_numpy()) + place
    order = np.argsort(pairs, kind="stable")
    row, pairs, n = row[order], pairs[order], n[order].astype(np.int64)
    first, size = _runs(pairs)
    both = np.repeat(np.add.reduceat(n, first) if len(n) else n, size)
    is_hot = np.isin(pairs, hot)
    shared = np.repeat(size > 1, size) & ~is_hot
    word = np.where(shared, pairs >> WORD_BITS, pairs) & ((1 << WORD_BITS) - 1)
    counted = pa.table({"doc_id": pa.nulls(len(n), pa.int64()), "row": row, "n": n, "hot": pa.array(pairs, mask=~is_hot),
                        "both": pa.array(both, mask=~shared), "needed": pa.array(word, mask=is_hot)})
    ids = pc.list_flatten(carriers["doc_id"])
    sizes = pc.list_value_length(carriers["doc_id"]).to_pylist()
    rows = [np.arange(start, start + k) for start, k in zip(carriers["first_row"].to_pylist(), sizes)]
    none = pa.nulls(len(ids), pa.int64())
    named = pa.table({"doc_id": ids, "row": np.concatenate([np.empty(0, np.int64), *rows]),
                      "n": np.zeros(len(ids), np.int64), "hot": none, "both": none, "needed": none})
    return pa.Table.from_batches([b for t in (counted, named) for b in t.to_batches(max_chunksize=OUTPUT_ROWS)],
                                 counted.schema)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of single words (as first of a pair, and alone), and of the pairs that are frequent in a slice.

    Slices leave a pair out where it has no more than one in ``2 * HOT_SHARE`` of their words. So of a
    pair with more than one in ``HOT_SHARE`` of all words, more than half stays: no hot pair is missed.
    """
    for _, _, before, words in _slices(batches):
        pairs = before << WORD_BITS | words
        for name, column in (("leading", before), ("alone", words), ("together", pairs)):
            column = np.sort(column)
            first, n = _runs(column)
            if name == "together":
                often = n * 2 * HOT_SHARE > len(words)
                first, n = first[often], n[often]
            none = pa.nulls(len(n), pa.int64())
            found = {"pair": none, "word": none, "leading": none, "alone": none, "together": none, name: pa.array(n)}
            found["pair" if name == "together" else "word"] = pa.array(column[first])
            yield pa.RecordBatch.from_pydict(found)


def backoff_scores(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, and the mean log10 score of its words.

    Null, empty and blank texts have 0 words and a null score. Rows with equal ids are scored each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), whole_text().alias("text"))
    counted = _written(rows.mapInArrow(_word_counts, "pair long, word long, leading long, alone long, together long")
                       .groupBy("pair", "word").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                                      for c in ("leading", "alone", "together")]), "word-counts")
    words = counted.where("word IS NOT NULL").select(F.col("word").alias("known"), "leading", "alone")
    total = words.agg(F.sum("alone")).first()[0] or 0

    def log_score(own: str) -> Column:
        """Score of a pair that has its counts, times the document's own number of it."""
        n = F.col(own)
        share = F.when(F.col("both").isNotNull(), (F.col("both") - n) / (F.col("leading") - n)).otherwise(
            BACKOFF * F.greatest(F.col("alone") - n, F.lit(1)) / F.lit(float(max(total, 1))))
        return n * F.log10(share)

    def needed(pair: str) -> Column:
        """The word whose count a pair needs: its first if other documents have the pair, else its second."""
        word = F.col(pair).bitwiseAND((1 << WORD_BITS) - 1)
        return F.when(F.col("both").isNotNull(), F.shiftrightunsigned(pair, WORD_BITS)).otherwise(word)

    # All hot pairs and perhaps some near that share: fewer than 2 * HOT_SHARE in all.
    hot = np.array([r.pair for r in counted.where(F.col("together") * 2 * HOT_SHARE > total).select("pair").collect()], np.int64)
    lists = rows.mapInArrow(partial(_pair_lists, hot=hot, buckets=total // BUCKET_PAIRS + 1),
                            "bucket long, first_row long, place array<int>, pair array<long>, n array<int>, doc_id array<long>")

    def with_counts(bucket: pa.Table) -> pa.Table:
        return _with_counts(bucket, hot)

    met = lists.groupBy("bucket").applyInArrow(
        with_counts, "doc_id long, row long, n long, hot long, both long, needed long")
    common = words.where(F.greatest("leading", "alone") * COMMON_SHARE > total)
    is_open = F.col("known").isNull() & (F.col("n") > 0)
    summed = _written(
        met.join(F.broadcast(common), F.col("needed") == F.col("known"), "left")
        .groupBy("row", "hot", *[F.when(is_open, F.col(c)).alias(c) for c in ("needed", "both")],
                 F.when(is_open, F.col("n")).alias("own"))
        .agg(F.max("doc_id").alias("doc_id"), F.sum("n").alias("n_words"),
             F.sum(F.when(~is_open & (F.col("n") > 0), log_score("n"))).alias("sum")),
        "pair-scores")

    rare = summed.where("needed IS NOT NULL").join(words, F.col("needed") == F.col("known"))
    open_hot = summed.where("hot IS NOT NULL").select("row", "hot", "own", "n_words")
    hot_counts = (open_hot.groupBy("hot").agg(F.when(F.count(F.lit(1)) > 1, F.sum("own")).alias("both"))
                  .withColumn("needed", needed("hot")).join(words, F.col("needed") == F.col("known")))
    parts = [summed.where("needed IS NULL AND hot IS NULL").select("doc_id", "row", "n_words", "sum"),
             rare.select("row", "n_words", (log_score("own") * F.col("n_words") / F.col("own")).alias("sum")),
             open_hot.join(F.broadcast(hot_counts), "hot").select("row", "n_words", log_score("own").alias("sum"))]
    return (reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), F.sum("sum").alias("sum"))
            .select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_words")).alias("score")))


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """The frame as a compressed table on shared storage, which outlives lost executors."""
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
