"""Similarity join of texts by the Jaccard similarity of their word n-grams.

1. Every text becomes its set of hashed word n-grams. Texts with equal sets are one *entry*, so
   exact copies are compared once, however many there are.
2. MinHash bands bring entries together that may be similar.
3. Their MinHash values are compared a few at a time. A pair is dropped as soon as the
   probability that it reaches the threshold, given the matches so far, falls below ``TOLERANCE``.
4. Entries that are still linked, directly or by others, form a candidate group. Within it every
   pair is verified on the full n-gram sets.

Pairs are counted where they are compared and never written out, and groups of any size are
dealt into blocks of bounded size. A pair at the threshold is missed by the bands with a chance
of 5 in 100,000, and by the pruning with about ``TOLERANCE`` per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import slices_by_bytes, stored, whole_text
from retail_marts.llm.components import components
from retail_marts.llm.runs import Forest, by_block_pairs, whole_groups
from retail_marts.operators.hotkeys import left_join_hot

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5
STEP = 25  # MinHash values compared at once
TOLERANCE = 1e-4
SLICE_BYTES = 4 << 20
COLUMNS = 4096  # n-grams counted at once when sets are verified
SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())  # what stands between words

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def ngram_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams, in lower case.

    A text with fewer words has one n-gram of all its words; one without words has none.
    """
    import xxhash

    for start, n in slices_by_bytes(texts, SLICE_BYTES):
        lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts.slice(start, n))))
        coded = lists.flatten().dictionary_encode()
        distinct = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()),
                               np.uint64, len(coded.dictionary))
        hashes = distinct[coded.indices.to_numpy()]
        stops = np.cumsum(pc.list_value_length(lists).to_numpy())
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            rolled = (rolled ^ hashes[i:i + len(rolled)]) * np.uint64(0x9E3779B97F4A7C15)
            rolled ^= rolled >> np.uint64(29)
        for a, b in zip(np.concatenate([[0], stops[:-1]]), stops):
            own = hashes[a:b]
            if not 0 < len(own) < words:
                yield np.unique(rolled[a:max(a, b - words + 1)])
            elif len(own) == 1 and own[0] == np.uint64(xxhash.xxh64_intdigest("")):
                yield own[:0]  # a blank text splits into one empty word
            else:
                yield np.array([xxhash.xxh64_intdigest(own.tobytes())], np.uint64)


def is_blank(text: Column) -> Column:
    """Whether a text has no words, and so no n-grams."""
    return F.ltrim(text, F.lit(SPACES)) == ""


def min_hashes(ngrams: np.ndarray) -> np.ndarray:
    """One 32-bit MinHash value per hash function."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(ngrams), 4096):
        mixed = ngrams[i:i + 4096, None] * _FACTORS
        lowest = np.minimum(lowest, (mixed >> np.uint64(32)).astype(np.uint32).min(axis=0))
    return lowest


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair may go on.

    With all similarities equally likely beforehand, the chance that a pair with m matches of n
    reaches threshold t is that of at most m successes in n + 1 trials of probability t.
    """
    least = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        chance = np.cumsum([comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i)
                            for i in range(n + 1)])
        least[n] = int(np.argmax(chance >= tolerance))
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        keys, signatures, bands = [], [], []
        for ngrams in ngram_sets(batch["text"]):
            if not len(ngrams):
                keys.append(None), signatures.append(None), bands.append(None)
                continue
            low = min_hashes(ngrams)
            keys.append(xxhash.xxh128_digest(ngrams.tobytes()))
            signatures.append(low.astype(np.uint8).tobytes())
            bands.append([xxhash.xxh64_intdigest(b.tobytes(), i) >> 1
                          for i, b in enumerate(low.reshape(BANDS, ROWS))])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row"], batch["text_key"], pa.array(keys, pa.binary()),
             pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "row", "text_key", "ngram_key", "signature", "bands"])


def _link_likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the entries of each band group and link those that stay likely to be similar."""
    least = least_matches()
    for table, first in whole_groups(batches, ["band", "low", "high"]):
        n = len(table)
        end = np.repeat(np.append(first[1:], n), np.diff(np.append(first, n)))
        block, across = table["block"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(n, -1)
        forest, left, ahead = Forest(n), np.arange(n), 1
        while len(left := left[left + ahead < end[left]]):
            a = left[~across[left] | (block[left] != block[left + ahead])]
            top = forest.flatten()
            a = a[top[a] != top[a + ahead]]  # already linked by others
            matches = np.zeros(len(a), int)
            for done, needed in least.items():
                matches += (values[a, done - STEP:done] == values[a + ahead, done - STEP:done]).sum(axis=1)
                a, matches = a[matches >= needed], matches[matches >= needed]
            forest.join(a, a + ahead)
            ahead += 1
        entry, root = table["entry"].to_numpy(), forest.flatten()
        member = root != np.arange(n)  # entries are sorted, so the root is the lowest
        yield pa.RecordBatch.from_arrays([pa.array(entry[member]), pa.array(entry[root[member]])], ["node", "to"])


def similar_pairs(sets: list[np.ndarray], threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Places (a < b) of all pairs of sets whose Jaccard similarity reaches the threshold."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[code]
    owner, column = owner[shared[code]], column[shared[code]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    size = np.array([len(s) for s in sets], np.float64)
    a, b = np.nonzero(np.triu(common, 1))
    inner = common[a, b].astype(np.float64)
    similar = inner >= threshold * (size[a] + size[b] - inner) - 1e-9
    return a[similar], b[similar]


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per entry of a candidate group: its verified links here and the lowest entry it is linked with."""
    for table, first in whole_groups(batches, ["component", "low", "high"]):
        entries, blocks = table["entry"].to_numpy(), table["block"].to_numpy()
        across, variants = table["low"].to_numpy() != table["high"].to_numpy(), table["variants"].to_numpy()
        out_entry, out_links, out_root = [], [], []
        for start, stop in zip(first, np.append(first[1:], len(table))):
            entry, place = np.unique(entries[start:stop], return_index=True)
            whole = table["text"].slice(start, stop - start).take(place).combine_chunks()
            sets = list(ngram_sets(whole.chunk(0) if isinstance(whole, pa.ChunkedArray) else whole))
            a, b = similar_pairs(sets)
            if across[start]:
                block = blocks[start:stop][place]
                a, b = a[block[a] != block[b]], b[block[a] != block[b]]
            forest = Forest(len(entry))
            forest.join(a, b)
            out_entry.append(entry)
            texts = variants[start:stop][place]
            out_links.append((np.bincount(a, texts[b], len(entry)) + np.bincount(b, texts[a], len(entry))).astype(int))
            out_root.append(entry[forest.flatten()])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (out_entry, out_links, out_root)],
                                         ["entry", "links", "root"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, class_size, links, kept.

    Documents are in one class if a chain of pairs with similarity ``THRESHOLD`` or more joins
    them. ``class_id`` is the lowest doc_id of the class (null ids only if there is no other),
    ``links`` the number of different texts that this one is similar to, not counting its copies.
    Exactly one row of a class has ``kept``: the lowest id. Null, empty and blank texts are each a
    class of their own and all stay. ``text_key`` (MD5 of the text) tells rows with equal ids apart.
    """
    text = whole_text()
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                       F.unhex(F.md5(text)).alias("text_key"), text.alias("text"))
    signed = stored(rows.mapInArrow(_sign, "doc_id long, row long, text_key binary, ngram_key binary, "
                                           "signature binary, bands array<long>"))
    entries = stored(signed.where("ngram_key IS NOT NULL").groupBy("ngram_key").agg(
        F.min("row").alias("entry"), F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("doc_id", "text_key", "signature", "bands"), "row").alias("one"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("lowest")))

    # Different texts with equal sets, such as the same words in capitals, are linked to each other too.
    variants = (signed.select("ngram_key", "text_key").distinct().groupBy("ngram_key")
                .agg(F.count(F.lit(1)).alias("variants")).where("variants > 1"))

    banded = stored(entries.select("entry", F.explode("one.bands").alias("band")))
    crowded = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = (left_join_hot(banded, crowded, ["band"]).where("size IS NOT NULL")
           .join(entries.select("entry", "one.signature"), "entry"))
    likely = (by_block_pairs(met, "band", "size", "entry")
              .mapInArrow(_link_likely, "node long, to long"))
    grouped = components(likely)

    members = stored(grouped.select(F.col("node").alias("entry"), "component")
                     .unionByName(grouped.select(F.col("component").alias("entry"), "component").distinct()))
    sized = left_join_hot(members, members.groupBy("component").agg(F.count(F.lit(1)).alias("size")),
                          ["component"])
    wanted = (sized.join(entries.select("entry", "ngram_key", "one.doc_id", "one.text_key"), "entry")
              .join(variants, "ngram_key", "left").withColumn("variants", F.coalesce("variants", F.lit(1))))
    texts = docs.select(F.col("doc_id").alias("id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    found = wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    verified = stored(by_block_pairs(found.select("entry", "component", "size", "text", "variants"),
                                     "component", "size", "entry")
                      .mapInArrow(_verify, "entry long, links long, root long"))
    classes = components(verified.where("root < entry").select(F.col("entry").alias("node"),
                                                               F.col("root").alias("to")))

    links = verified.groupBy("entry").agg(F.sum("links").alias("links"))
    placed = stored(entries.join(classes.withColumnRenamed("node", "entry"), "entry", "left")
                    .join(links, "entry", "left").join(variants, "ngram_key", "left")
                    .select("ngram_key", F.coalesce("component", "entry").alias("class"), "copies", "lowest",
                            (F.coalesce("links", F.lit(0)) + F.coalesce("variants", F.lit(1)) - 1).alias("links")))
    heads = placed.groupBy("class").agg(F.min("lowest").alias("head"), F.sum("copies").alias("class_size"))
    by_key = left_join_hot(placed.select("ngram_key", "class", "links"), heads, ["class"])
    alone = F.col("head").isNull()
    return left_join_hot(signed.select("doc_id", "row", "text_key", "ngram_key"), by_key, ["ngram_key"]).select(
        "doc_id", "text_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("links", F.lit(0)).alias("links"),
        (alone | (F.col("head.row") == F.col("row"))).alias("kept"))
