"""Removing passages that already occurred, by winnowing over runs of words.

A passage is compared in windows of ``min_words`` words, wherever in a line they start or end. The
fingerprint of a window is the smallest hash among its runs of half as many words, so equal windows
always have the same one. Neighbouring windows mostly share the place of their fingerprint and form
one *stretch*. Stretches are far fewer than words, and only those whose fingerprint occurs more than
once can hold a repeated window.

1. Of equal stretches, all but the first repeat it from end to end.
2. Where different stretches share a fingerprint, a passage may begin or end inside them. The first
   of each kind is taken apart, and its windows are compared one by one. The windows of a repeated
   passage overlap and together cover it from its first word to its last, so matches extend both ways.

A word goes if it lies in a window that occurred before: in a document with a lower id, or further
up in the same one. Every word that goes has an equal word before it that stays; of a passage repeated
directly after itself, one copy is left. Words are compared as written, the space between them is not.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retail_marts.llm.common import stored, whole_text
from retail_marts.operators.hotkeys import left_join_hot

BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 1 << 64)
BROADCAST_ROWS = 1_000_000  # larger tables are joined by shuffle
WORD = re.compile(r"\S+")


@lru_cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``BASE`` and of its inverse, as many as numbers of so many bits."""
    up, down = (np.cumprod(np.full(1 << bits, factor, np.uint64)) for factor in (BASE, INVERSE))
    return up, down


def run_hashes(text: str) -> tuple[int, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """The number of words of a text, and a function that hashes its runs of words [first, stop)."""
    import xxhash

    words = np.frombuffer(b"".join(map(xxhash.xxh64_digest, text.split())), "<u8")
    up, down = _powers(len(words).bit_length())
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])

    def hashed(first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        value = (sums[stop] - sums[first]) * down[first]
        value = (value ^ value >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return value ^ value >> np.uint64(29)

    return len(words), hashed


def lowest_within(values: np.ndarray, size: int) -> np.ndarray:
    """For each ``size`` neighbouring values the place of the smallest, the first one if several are."""
    low, width = np.arange(len(values), dtype=np.int32), 1
    while width < size:
        step = min(width, size - width)
        left, right = values[:-step], values[step:]
        low = np.where(right < left, low[step:], low[:-step])
        values, width = np.minimum(left, right), width + step
    return low


def stretches(text: str, min_words: int) -> np.ndarray:
    """Rows of (first word, word after the last, hash of all words, fingerprint) that cover all windows."""
    n, hashed = run_hashes(text)
    if n < min_words:
        return np.empty((0, 4), np.int64)
    short = (min_words + 1) // 2
    at = np.arange(n - short + 1)
    runs = hashed(at, at + short)
    low = lowest_within(runs, min_words - short + 1)
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    stop = np.append(first[1:], len(low)) - 1 + min_words
    return np.stack([first, stop, hashed(first, stop).view(np.int64), runs[low[first]].view(np.int64)], axis=1)


def _stretches(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_ids(batch, [stretches(t.as_py(), min_words) for t in batch["text"]],
                            ["first", "stop", "content", "fingerprint"])

    return emit


def _windows(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The single windows of the stretches in ``parts``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, parts in zip(batch["text"], batch["parts"]):
                _, hashed = run_hashes(text.as_py())
                first = np.concatenate([np.arange(p["first"], p["stop"] - min_words + 1) for p in parts.as_py()])
                stop = first + min_words
                found.append(np.stack([first, stop, hashed(first, stop).view(np.int64)], axis=1))
            yield _with_ids(batch, found, ["first", "stop", "content"])

    return emit


def _with_ids(batch: pa.RecordBatch, found: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    owner = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
    columns = np.concatenate([np.empty((0, len(names)), np.int64), *found]).T
    return pa.RecordBatch.from_arrays([batch["doc_id"].take(owner), batch["row"].take(owner),
                                       *map(pa.array, columns)], ["doc_id", "row", *names])


def without_words(text: str, spans: list[dict[str, int]]) -> str:
    """The text without some runs of words. Of the space around each, the side with more line ends stays."""
    places = [word.span() for word in WORD.finditer(text)]
    gone = np.zeros(len(places) + 2, bool)
    for span in spans:
        gone[span["first"] + 1:span["stop"] + 1] = True
    out, done = [], 0
    for first, stop in np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist():
        before, start = places[first - 1][1] if first else 0, places[first][0]
        end, after = places[stop - 1][1], places[stop][0] if stop < len(places) else len(text)
        out.append(text[done:before])
        if first and stop < len(places):
            out.append(max(text[before:start], text[end:after], key=lambda space: space.count("\n")))
        done = after
    return "".join([*out, text[done:]])


@F.arrow_udf(StringType())
def _without_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([without_words(text.as_py(), gone.as_py()) if gone.is_valid else text.as_py()
                     for text, gone in zip(texts, spans)], pa.string())


def _place() -> Column:
    """Where a run of words stands. Documents without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "first", "stop")


def _found(runs: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """The runs whose key is in ``lookup``, a stored table that has each key once, with its columns."""
    if lookup.count() <= BROADCAST_ROWS:
        return runs.join(F.broadcast(lookup), key)
    return left_join_hot(runs, lookup.withColumn("found", F.lit(True)), [key]).where("found").drop("found")


def _repeats(runs: DataFrame) -> DataFrame:
    """The runs of words whose content has an earlier place."""
    sources = stored(runs.groupBy("content").agg(F.min(_place()).alias("source"), F.max(_place()).alias("latest"))
                     .where("source < latest").select("content", "source"))
    return _found(runs, sources, "content").where(_place() > F.col("source")).select("doc_id", "row", "first", "stop")


def _by_document(runs: DataFrame, name: str) -> DataFrame:
    lists = runs.groupBy("doc_id", "row").agg(F.collect_list(F.struct("first", "stop")).alias(name))
    return lists.select(F.struct("doc_id", "row").alias("key"), name)


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """One row per document: doc_id, text without repeated passages, and the number of characters cut.

    A null text comes back as empty. Rows with equal ids count as separate documents in an order
    that their texts fix; rows equal in both are one document that comes back as often as it was given.
    """
    text = whole_text()
    rows = docs.select("doc_id", F.xxhash64(text).alias("row"), text.alias("text"))
    same_row = F.struct("doc_id", "row").eqNullSafe(F.col("key"))
    covering = stored(rows.mapInArrow(_stretches(min_words), "doc_id long, row long, first long, stop long, "
                                                             "content long, fingerprint long"))
    repeated = stored(covering.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("times"), (F.min("content") < F.max("content")).alias("differ"))
        .where("times > 1").select("fingerprint", "differ"))
    likely = stored(_found(covering, repeated, "fingerprint").drop("fingerprint"))

    apart = stored(likely.where("differ").groupBy("content").agg(F.min(_place()).alias("source")).select("source.*"))
    parts = _by_document(apart, "parts")
    if apart.count() <= BROADCAST_ROWS:
        parts = F.broadcast(parts)
    windows = stored(rows.join(parts, same_row).select("doc_id", "row", "text", "parts")
                     .mapInArrow(_windows(min_words), "doc_id long, row long, first long, stop long, content long"))

    spans = _by_document(_repeats(likely).unionByName(_repeats(windows)), "spans")
    cleaned = rows.join(spans, same_row, "left").withColumn("cleaned", _without_words("text", "spans"))
    return cleaned.select("doc_id", F.col("cleaned").alias("text"),
                          (F.length("text") - F.length("cleaned")).cast("long").alias("removed_chars"))
