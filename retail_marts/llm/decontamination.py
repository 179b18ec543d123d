"""Finding benchmark items that leaked into documents, also when some words were edited.

Edit distance is counted in words, in lower case without surrounding punctuation. A document is
searched in windows as long as an item:

1. A window goes on if enough of its word pairs occur in items of its length. An edit breaks at most two
   pairs, so no window within the allowed distance is lost here.
2. The CGK embedding walks along a window and along each item with the same random steps. Where
   words were inserted, dropped or changed, the two walks soon fall into step again, so a small
   edit distance becomes a small Hamming distance. Samples of a few walk places are looked up in
   hash tables; ``WALKS`` * ``SAMPLES`` repetitions reach the target recall.
3. Items found that way are aligned with the text around the window, and the exact edit distance
   decides.

Items of fewer than ``SHORTEST`` words must stand in a text word for word. Those of fewer than
``SHORTEST_PART`` words occur in any prose, so they only match a text that holds nothing else.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from retail_marts.llm.common import slices_by_bytes, whole_text

EDITS = 0.2  # allowed edit distance as a share of the item's words
SHORTEST, SHORTEST_PART = 8, 4
WALKS, SAMPLES, PLACES = 8, 4, 2
BLOCK_BYTES = 4 << 20  # item text that is searched for in one go
WINDOW_WORDS = 4_000_000  # words of all windows looked up in one go
SLICE_BYTES = 4 << 20

MATCHES = ArrayType(StructType([StructField("item_id", LongType()), StructField("distance", IntegerType())]))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Words in lower case, without ASCII punctuation around them."""
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    return type(lists).from_arrays(lists.offsets, pc.utf8_trim(lists.values, characters=string.punctuation))


def allowed_edits(length: int) -> int:
    return int(EDITS * length) if length >= SHORTEST else 0


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> int:
    """The smallest edit distance between the item and any stretch of the text."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for done, word in enumerate(item, 1):
        best = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[done], best]) - steps) + steps
    return int(row.min())


def window_starts(pairs: np.ndarray, length: int, needed: int) -> np.ndarray:
    """Starts of all windows of ``length`` words that hold ``needed`` of the word pairs (sorted places)."""
    last = pairs[needed - 1:]
    first = pairs[:len(last)]
    close = last - first <= length - 2
    low = np.maximum(last[close] - (length - 2), 0)
    size = first[close] - low + 1
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.unique(np.repeat(low, size) + offset)


@dataclass
class ItemIndex:
    """Hash tables over the items of one block. Word code 0 stands for words in no item."""

    ids: list[int | None]
    items: list[np.ndarray]
    vocabulary: pa.Array
    pairs: np.ndarray
    of_length: dict[int, np.ndarray]
    steps: np.ndarray
    places: np.ndarray
    tables: dict[int, tuple[np.ndarray, np.ndarray]]
    whole: dict[bytes, list[int]]

    @staticmethod
    def build(ids: list[int | None], texts: list[str]) -> ItemIndex:
        lists = split_words(pa.array(texts, pa.string()))
        coded = lists.values.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64) + 1
        blank = (pc.index(coded.dictionary, "").as_py() + 1) or -1  # a word of punctuation only
        items = [w if (w != blank).any() else w[:0] for w in np.split(codes, lists.offsets.to_numpy()[1:-1])]
        parts = [w for w in items if len(w) >= SHORTEST_PART]
        whole: dict[bytes, list[int]] = {}
        for i, w in enumerate(items):
            if 0 < len(w) < SHORTEST_PART:
                whole.setdefault(w.tobytes(), []).append(i)
        size = len(coded.dictionary) + 1
        pairs = np.unique(np.concatenate([w[:-1] * size + w[1:] for w in parts] or [codes[:0]]))
        of_length = {n: np.zeros(len(pairs), bool) for n in {len(w) for w in parts}}
        for w in parts:
            of_length[len(w)][np.searchsorted(pairs, w[:-1] * size + w[1:])] = True
        rng = np.random.default_rng(11)
        steps = rng.integers(1 << 63, size=(WALKS, size), dtype=np.uint64)  # one random bit for each of 63 steps
        places = rng.random((WALKS, SAMPLES, PLACES))
        index = ItemIndex(ids, items, coded.dictionary, pairs, of_length, steps, places, {}, whole)
        for length in of_length:
            same = np.array([i for i, w in enumerate(items) if len(w) == length])
            keys = index.samples(np.stack([items[i] for i in same]))
            order = np.argsort(keys.ravel(), kind="stable")
            index.tables[length] = keys.ravel()[order], np.repeat(same, keys.shape[1])[order]
        return index

    def samples(self, windows: np.ndarray) -> np.ndarray:
        """One hash per repetition for each window (rows of word codes)."""
        n, length = windows.shape
        padded = np.concatenate([windows, np.full((n, 1), -1)], axis=1)
        keys = np.empty((n, WALKS * SAMPLES), np.uint64)
        for walk in range(WALKS):
            wanted = (self.places[walk] * 2 * length).astype(int)  # a walk ends after about 2 * length steps
            at, rows, seen = np.zeros(n, np.int64), np.arange(n), {}
            for step in range(wanted.max() + 1):
                word = padded[rows, at]
                if step in wanted:
                    seen[step] = word
                move = (self.steps[walk, word] >> np.uint64(step % 63)) & np.uint64(1)
                at = np.minimum(at + move.astype(np.int64), length)
            for k, steps in enumerate(wanted):
                key = np.full(n, walk * SAMPLES + k, np.uint64)
                for step in steps:
                    key = (key ^ seen[step].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(31)
                keys[:, walk * SAMPLES + k] = key
        return keys

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items in it, each with its smallest distance."""
        lists = split_words(texts)
        size = len(self.vocabulary) + 1
        words = pc.index_in(lists.values, value_set=self.vocabulary).fill_null(-1).to_numpy().astype(np.int64) + 1
        offsets = lists.offsets.to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        known = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0) & (owner[:-1] == owner[1:]))
        code = words[known] * size + words[known + 1]
        pair = np.minimum(np.searchsorted(self.pairs, code), max(0, len(self.pairs) - 1))
        hit = self.pairs[pair] == code if len(self.pairs) else np.zeros(len(code), bool)
        known, pair = known[hit], pair[hit]
        beyond = max(self.of_length, default=0)  # room for windows that reach past the last text
        words, owner = np.append(words, np.zeros(beyond, np.int64)), np.append(owner, np.full(beyond, -1))
        found: dict[tuple[int, int], list[int]] = {}
        for length, (keys, items) in self.tables.items():
            needed = length - 1 - 2 * allowed_edits(length)
            starts = window_starts(known[self.of_length[length][pair]], length, needed)
            for at in np.array_split(starts, len(starts) * length // WINDOW_WORDS + 1):
                window = at[:, None] + np.arange(length)
                inside = owner[at][:, None] == owner[window]
                sampled = self.samples(np.where(inside, words[window], 0)).ravel()
                low, high = np.searchsorted(keys, sampled), np.searchsorted(keys, sampled, side="right")
                for i in np.flatnonzero(high > low):
                    start = int(at[i // (WALKS * SAMPLES)])
                    for item in set(items[low[i]:high[i]].tolist()):
                        found.setdefault((int(owner[start]), item), []).append(start)
        result: list[list[dict]] = [[] for _ in range(len(texts))]
        for (text, item), starts in found.items():
            length = best = len(self.items[item])
            starts = np.unique(starts)
            for near in np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1):
                a = max(offsets[text], near[0] - length)
                b = min(offsets[text + 1], near[-1] + 2 * length)
                best = min(best, edit_distance_within(self.items[item], words[a:b]))
            if best <= allowed_edits(length):
                result[text].append({"item_id": self.ids[item], "distance": best})
        if self.whole:
            for text in np.flatnonzero(np.diff(offsets) < SHORTEST_PART).tolist():
                same = self.whole.get(words[offsets[text]:offsets[text + 1]].tobytes(), [])
                result[text] += [{"item_id": self.ids[item], "distance": 0} for item in same]
        return [sorted(r, key=lambda m: (m["item_id"] is None, m["item_id"])) for r in result]


def _finder(index: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        rows = [m for start, n in slices_by_bytes(texts, SLICE_BYTES)
                for m in index.value.find(texts.slice(start, n))]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))

    return find


def item_finder(benchmark: DataFrame) -> Callable[[Column], Column]:
    """A column function: the benchmark items in a text, as an array of (item_id, distance).

    Items are searched in blocks of about ``BLOCK_BYTES``, whose hash tables are broadcast one by
    one. Null and empty items match nothing, and no item matches a null or empty text. Repeated items
    are reported by each of their ids, and an item without an id by a null.
    """
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", whole_text().alias("text"))
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(volume / BLOCK_BYTES) or 1
    finders = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(ItemIndex.build([r.item_id for r in own], [r.text for r in own]))

        finders.append(_finder(shared))
    return lambda text: F.concat(*[f(text) for f in finders])


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and edit distance of each benchmark item found in a document."""
    found = docs.select("doc_id", F.explode(item_finder(benchmark)("text")).alias("match"))
    return found.select("doc_id", "match.item_id", "match.distance")
