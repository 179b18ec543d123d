"""Runs of words that repeat periodically, such as looping generated text or stuck templates.

A run is a stretch of words in which every word equals the one ``period`` words before it, that
no neighbouring word extends, and that holds the period ``LEAST_REPEATS`` times at least.

The search reads words in order, as they would be appended. Whenever a block of a power of two
words is complete, a catcher remembers it. While the next block of that size fills, each further
word is tested for starting a recurrence of the remembered words, which would close a square of
that distance. A run of period p holds a whole block of the greatest power of two up to p twice,
p words apart, so its catcher cannot miss it. Caught squares grow both ways into runs. Each word
costs one comparison per block size. All catchers of one size, over all documents of an Arrow
batch, advance together as array operations.

Words are the stretches between ASCII white space; they are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import slices_by_bytes, whole_text

LEAST_WORDS = 24
LEAST_REPEATS = 3
LEAST_CATCH = 8  # words that must recur, also for shorter periods; a run of 24 words always has them
SLICE_BYTES = 1 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of word stretches from the hashes of their halves."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal, looking ahead in doubling steps."""
    done, step, n = 0, 64, min(len(a), len(b))
    a, b = a[:n], b[:n]
    while done < n:
        differ = a[done:done + step] != b[done:done + step]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + step, step * 2
    return n


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs among hashed words, by start and period.

    ``words`` can hold many documents if a value that occurs once follows each of them;
    ``longest`` is the length of the longest one.
    """
    found: dict[tuple[int, int], int] = {}
    run_at = np.full(len(words), -1, np.int32)  # the last run found over each word
    spans = np.zeros((0, 3), np.int64)  # start, end, period by run number
    stretch, size = words, 1
    while size < LEAST_CATCH:
        stretch, size = _joined(stretch[:-size], stretch[size:]), size * 2
    block = 1
    while block * LEAST_REPEATS <= longest and len(stretch) > block:
        remembered = np.repeat(stretch[:-block:block], block)[:len(stretch) - block]
        at = np.flatnonzero(stretch[block:] == remembered) + block
        distance = at % block + block
        if len(at) and len(spans):  # squares inside a known run whose period divides theirs
            start, end, period = spans[run_at[at]].T
            known = ((run_at[at] >= 0) & (start <= at - distance) & (end >= at + size)
                     & (distance % period == 0))
            at, distance = at[~known], distance[~known]
        new = []
        for p in np.unique(distance).tolist():
            caught, i = at[distance == p], 0
            while i < len(caught):
                t = int(caught[i])
                end = t + _matching(words[t:], words[t - p:])
                start = t - p - _matching(words[:t][::-1], words[:t - p][::-1])
                i = int(np.searchsorted(caught, end))
                if end - start >= max(LEAST_WORDS, LEAST_REPEATS * p):
                    if found.setdefault((start, end), p) == p:
                        run_at[start:end] = len(spans) + len(new)
                        new.append((start, end, p))
        spans = np.concatenate([spans, np.array(new, np.int64).reshape(-1, 3)])
        block *= 2
        if block > size:
            stretch, size = _joined(stretch[:-size], stretch[size:]), size * 2
    return sorted((a, b - a, p) for (a, b), p in found.items())


def _search(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without the repeats, joined by single spaces."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) + 1 for w in split])
    first = np.cumsum(sizes) - sizes
    words = np.empty(int(sizes.sum()), np.int64)
    for number, (a, own) in enumerate(zip(first.tolist(), split)):
        words[a:a + len(own)] = np.fromiter(map(hash, own), np.int64, len(own))
        words[a + len(own)] = -(number + 3) << 32  # ends the document
    runs: list[list[dict]] = [[] for _ in texts]
    repeated: dict[int, np.ndarray] = {}
    for start, length, period in find_runs(words.view(np.uint64), int(sizes.max(initial=1)) - 1):
        d = int(np.searchsorted(first, start, side="right")) - 1
        start -= int(first[d])
        runs[d].append({"start": start, "length": length, "period": period})
        repeated.setdefault(d, np.zeros(len(split[d]), bool))[start + period:start + length] = True
    for d, gone in repeated.items():
        split[d] = [w for w, g in zip(split[d], gone.tolist()) if not g]
    return runs, [b" ".join(w) for w in split]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For each row its id, its ``runs`` (word number, words, period) and the ``collapsed`` text.

    The collapsed text keeps the first period of every run and all words outside runs, joined by
    single spaces. Null and blank texts have no runs and collapse to an empty text. Repeated rows
    and null ids give a row each. Columns besides doc_id and text are ignored. A task holds the
    words of about 1 MB of text at a time, or of one longer text.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for start, n in slices_by_bytes(texts, SLICE_BYTES):
                runs, collapsed = _search(texts.slice(start, n).to_pylist())
                struct = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, n), pa.array(runs, pa.list_(struct)),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """A row per document with its number of runs, its most repeated run and two checksums.

    That run has the greatest length / period, then the smallest start, then the smallest period;
    ``exponent_milli`` is a thousandth part of that ratio, rounded down. ``runs_sha256`` covers the
    lines ``start,length,period`` of all runs, ``collapsed_sha256`` the collapsed text.
    """
    most = F.expr("""aggregate(runs, runs[0], (best, run) ->
        CASE WHEN run.length * best.period > best.length * run.period THEN run ELSE best END)""")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (found.withColumn("most", F.when(F.size("runs") > 0, most))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256)
                    .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
