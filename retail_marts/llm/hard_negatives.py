"""Hard negatives for contrastive training, mined with a packed R-tree over the vectors.

For an anchor, its positives are the rows of its own label that score highest against it. A
negative is hard for a positive when it has another label and scores almost as high as the
positive, but not higher. Scores are inner products of vectors cut to integers, so they are exact
and ties are real ties.

The rows are dealt into tiles by label and first coordinate, and each tile becomes an R-tree
packed in sort-tile-recursive order. A box bounds every coordinate, so it bounds the inner product
with an anchor from both sides. An anchor only travels to tiles whose bounds meet what it looks
for. There the most promising boxes are opened first, and a box is skipped once its bounds lie
outside the wanted scores or strictly below the last score already held.

The number of tiles grows with the square root of the rows: so do their outlines, which every task
gets, and the rows of a tile, which one task holds in memory.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.common import stored
from retail_marts.llm.vectors import is_usable, matrix

LEAF = 256  # rows of a leaf
FANOUT = 8  # boxes in a larger box
TILE_ROOTS = 16  # n rows make sqrt(n) / TILE_ROOTS tiles
ANCHORS_AT_ONCE = 512
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Boxes(NamedTuple):
    """Bounds of groups of rows in every coordinate, and of their labels."""

    low: np.ndarray
    high: np.ndarray
    low_label: np.ndarray
    high_label: np.ndarray

    def grouped(self, size: int) -> Boxes:
        """The boxes around each ``size`` neighbours."""
        starts = np.arange(0, len(self.low), size)
        return Boxes(*(f.reduceat(part, starts) for f, part in zip((np.minimum, np.maximum) * 2, self)))

    def part(self, rows: slice) -> Boxes:
        return Boxes(*(p[rows] for p in self))


class Anchors(NamedTuple):
    """Rows to search for, and the score ranges that each of them looks in."""

    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def bounds(self, boxes: Boxes) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each anchor with any vector in each box."""
        up, down = np.maximum(self.vector, 0), np.minimum(self.vector, 0)
        return up @ boxes.low.T + down @ boxes.high.T, up @ boxes.high.T + down @ boxes.low.T

    def may_meet(self, boxes: Boxes, same_label: bool) -> np.ndarray:
        """Whether a box can hold a row of the anchor's own label, or one of another label."""
        own = self.label[:, None]
        if same_label:
            return (boxes.low_label <= own) & (own <= boxes.high_label)
        return (boxes.low_label != own) | (boxes.high_label != own)


def packing_order(labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order: equal slabs by label, each cut into slabs by one more coordinate."""
    axes = [labels, *vectors[:, np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:2]].T]
    slabs = max(1, math.ceil((len(labels) / LEAF) ** (1 / len(axes))))
    order, slab = np.arange(len(labels)), np.zeros(len(labels), np.int64)
    for depth, axis in enumerate(axes, start=1):
        order = order[np.lexsort((axis[order], slab))]
        slab = np.arange(len(labels)) // (LEAF * slabs ** (len(axes) - depth))
    return order


class Tree:
    """An R-tree over rows held in memory."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = packing_order(labels, vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels = [Boxes(self.vectors, self.vectors, self.labels, self.labels).grouped(LEAF)]
        while len(self.levels[-1].low) > 1:
            self.levels.append(self.levels[-1].grouped(FANOUT))

    def best(self, anchors: Anchors, same_label: bool, k: int) -> tuple[np.ndarray, ...]:
        """(anchor, range, id, score) of the k best rows in each score range, ties by id."""
        ranges = anchors.low.shape[1]
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]  # range number, id, score
        last = np.full(anchors.low.shape, -np.inf)  # score of the k-th row held
        queue: list = []

        def push(level: int, nodes: slice) -> None:
            boxes = self.levels[level].part(nodes)
            least, most = anchors.bounds(boxes)
            most[~anchors.may_meet(boxes, same_label)] = -np.inf
            for i in range(len(boxes.low)):
                heapq.heappush(queue, (-most[:, i].max(), level, nodes.start + i, least[:, i], most[:, i]))

        push(len(self.levels) - 1, slice(0, 1))
        while queue:
            _, level, node, least, most = heapq.heappop(queue)
            reach = np.minimum(most[:, None], anchors.high)
            useful = ((most > -np.inf)[:, None] & (least[:, None] <= anchors.high) & (most[:, None] >= anchors.low)
                      & (reach >= last))
            who = np.flatnonzero(useful.any(axis=1))
            if not len(who):
                continue
            if level:
                push(level - 1, slice(node * FANOUT, (node + 1) * FANOUT))
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            scores = anchors.vector[who] @ self.vectors[rows].T
            fits = (self.labels[rows] == anchors.label[who, None]) == same_label
            fits &= self.ids[rows] != anchors.id[who, None]
            wide = scores[:, None, :]
            a, r, j = np.nonzero(fits[:, None, :] & (wide >= np.maximum(anchors.low, last)[who, :, None])
                                 & (wide <= anchors.high[who, :, None]))
            if not len(a):
                continue
            number, ids, score = (np.concatenate(x) for x in zip(
                held, (who[a] * ranges + r, self.ids[rows][j], scores[a, j])))
            order = np.lexsort((ids, -score, number))
            number = number[order]
            place = np.arange(len(number)) - np.searchsorted(number, number)
            held = [number[place < k], ids[order][place < k], score[order][place < k]]
            full = place == k - 1
            last.flat[number[full]] = score[order][full]
        return held[0] // ranges, held[0] % ranges, held[1], held[2]


def _tiles(rows: DataFrame, size: int) -> DataFrame:
    """Rows with the number of their tile: neighbours by label and first coordinate."""
    tiles = math.ceil(math.sqrt(size) / TILE_ROOTS)
    dealt = rows.repartitionByRange(tiles, "label", F.get("vector", F.lit(0)), "id")
    return stored(dealt.withColumn("tile", F.spark_partition_id()))


def _outlines(rows: DataFrame, width: int, scale: int) -> tuple[np.ndarray, Boxes]:
    """Number and bounds of every tile; each partition of ``rows`` is one tile."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, box = None, None
        for batch in filter(len, batches):
            vectors, labels = _cut(batch["vector"], width, scale), batch["label"].to_numpy()
            new = Boxes(vectors, vectors, labels, labels)
            if box is not None:
                new = Boxes(*(np.concatenate(pair) for pair in zip(box, new)))
            tile, box = batch["tile"][0].as_py(), new.grouped(len(new.low))
        if box is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([tile], pa.int32()), *(pa.array(p.tolist()) for p in box)], ["tile", *Boxes._fields])

    found = rows.mapInArrow(
        outline, "tile int, low array<double>, high array<double>, low_label long, high_label long").collect()
    return (np.array([r.tile for r in found], np.int32),
            Boxes(*(np.array([r[name] for r in found]) for name in Boxes._fields)))


def _cut(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    return np.floor(matrix(vectors, width) * scale)


def _anchors(batch: pa.RecordBatch, width: int, scale: int) -> Anchors:
    low = matrix(batch["low"], len(batch["low"][0]))
    return Anchors(batch["id"].to_numpy(), batch["label"].to_numpy(), _cut(batch["vector"], width, scale),
                   low, matrix(batch["high"], low.shape[1]))


def _search(tiles: DataFrame, anchors: DataFrame, outlines: tuple[np.ndarray, Boxes], width: int, scale: int,
            same_label: bool, k: int) -> DataFrame:
    """(anchor_id, wanted, id, score): the k best rows in each of the anchor's score ranges.

    ``anchors`` has id, label, vector, and the ranges as equally long arrays ``low`` and ``high``.
    """
    numbers, boxes = outlines

    def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), ANCHORS_AT_ONCE):
            yield batch.slice(start, ANCHORS_AT_ONCE)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch)):
            own = _anchors(block, width, scale)
            least, most = own.bounds(boxes)
            meets = ((least[:, :, None] <= own.high[:, None]) & (most[:, :, None] >= own.low[:, None])).any(axis=2)
            row, tile = np.nonzero(meets & own.may_meet(boxes, same_label))
            sent = block.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(numbers[tile]), *sent.columns], ["tile", *sent.schema.names])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        tree = None
        for batch in batches:
            is_row = batch["low"].is_null()
            rows = batch.filter(is_row)
            if len(rows):
                held.append((rows["id"].to_numpy(), rows["label"].to_numpy(), _cut(rows["vector"], width, scale)))
            for block in blocks(batch.filter(pc.invert(is_row))):
                tree = tree or Tree(*(np.concatenate(part) for part in zip(*held)))
                anchor, wanted, ids, score = tree.best(_anchors(block, width, scale), same_label, k)
                yield pa.RecordBatch.from_arrays(
                    [block["id"].take(pa.array(anchor)), pa.array(wanted.astype(np.int32)), pa.array(ids),
                     pa.array(score.astype(np.int64))], ["anchor_id", "wanted", "id", "score"])

    fields = ["tile", "id", "label", "vector", "low", "high"]
    kinds = dict(tiles.dtypes)
    sent = anchors.select(*fields[1:]).mapInArrow(
        route, f"tile int, id long, label long, vector {kinds['vector']}, low array<double>, high array<double>")
    both = tiles.select(*fields[:4]).unionByName(sent, allowMissingColumns=True)
    # A tile's own rows come first in its group, so the tree is complete before an anchor arrives.
    found = (both.repartition("tile").sortWithinPartitions("tile", F.col("low").isNotNull()).groupBy("tile")
             .applyInArrow(search, "anchor_id long, wanted int, id long, score long"))
    best = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """The best negatives for each positive of each anchor.

    ``rows`` has id, label and vector; ``is_anchor`` tells from the id whether a row is an anchor.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score, where the
    negative's score is at least ``least_percent`` of the positive's and not above it. Vectors are
    multiplied by ``scale`` and rounded down before scoring; scores are exact below 2**53.

    Rows with a null id or label, or a vector that is null or not finite throughout, take no part.
    Rows that share an id count as the least of them. Shorter vectors end in zeros. Further columns
    are ignored. An empty table gives no rows.
    """
    usable = (rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector")
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable("vector")))
    size, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not width:
        return rows.sparkSession.createDataFrame([], NEGATIVES)
    single = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    tiles = _tiles(single, size)
    outlines = _outlines(tiles, width, scale)
    anchors = tiles.where(is_anchor).select("id", "label", "vector")

    anywhere = [F.array(F.lit(x)).alias(name) for name, x in (("low", -math.inf), ("high", math.inf))]
    positive = stored(_search(tiles, anchors.select("*", *anywhere), outlines, width, scale, True, positives))
    found = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("found", i)["score"])
    ranges = (positive.groupBy(F.col("anchor_id").alias("id"))
              .agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))  # at most ``positives``
              .withColumn("found", found)  # null where an anchor has fewer: an empty range
              .select("id", F.transform("found", lambda s: F.coalesce(s * least_percent / 100, F.lit(math.inf)))
                      .alias("low"),
                      F.transform("found", lambda s: F.coalesce(s.cast("double"), F.lit(-math.inf))).alias("high")))
    negative = _search(tiles, anchors.join(ranges, "id"), outlines, width, scale, False, negatives)
    return (negative.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            .join(positive.select("anchor_id", (F.col("rank") - 1).alias("wanted"), F.col("id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), ["anchor_id", "wanted"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
