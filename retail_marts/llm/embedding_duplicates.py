"""Near copies among embedding vectors, found by hashing random projections.

Each vector is scaled to length 1 and projected on random directions. A projection is shifted,
divided by ``WIDTH`` and rounded down, and the numbers from several directions together name a
bucket. Vectors close to each other often share a bucket, others rarely, and several independent
tables of buckets make a close pair meet in one of them almost surely. Vectors that meet are
compared by their exact cosine.

The pairs found this way only have to connect each group of near copies. Within a group all
vectors are then compared exactly, so the number of links is that of a full comparison.

Equal vectors are stored once and counted, so many copies cost no more than one. Large buckets
and groups are dealt into blocks over many tasks. Exact link counts still take a comparison for
each two different vectors of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import stored
from retail_marts.llm.components import components
from retail_marts.llm.runs import Forest, by_block_pairs, whole_groups
from retail_marts.llm.vectors import is_usable, matrix
from retail_marts.operators.hotkeys import left_join_hot

WIDTH = 2.0
COMPANIONS = 128  # unrelated vectors that share a bucket with a vector, about
RECALL = 0.99  # share of pairs just at the limit that meet in a bucket
BLOCK = 2048  # vectors that meet in one place; more are dealt into blocks
STRIP = 512
SEED = 17


def collision_rate(distance: float) -> float:
    """How often two vectors at this distance get the same number from one random projection."""
    ratio = WIDTH / distance
    return (math.erf(ratio / math.sqrt(2))
            - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2)))


def table_plan(size: int, least_cosine: float) -> tuple[int, int]:
    """(projections of a bucket, tables) for so many vectors; unrelated ones are at right angles."""
    projections = max(1, math.ceil(math.log(max(1, size / COMPANIONS)) / -math.log(collision_rate(math.sqrt(2)))))
    meet = collision_rate(math.sqrt(2 - 2 * least_cosine)) ** projections
    return projections, math.ceil(math.log(1 - RECALL) / math.log(1 - meet))


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    rows = matrix(vectors, width)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # first, so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _in_buckets(vectors: DataFrame, width: int, projections: int, tables: int) -> DataFrame:
    """Each vector once per table, with the number of its bucket."""
    rng = np.random.default_rng(SEED)
    shift = rng.uniform(0, WIDTH, (tables, projections))
    mixer = rng.integers(1 << 62, size=(tables, projections + 1)) * 2 + 1
    directions = rng.standard_normal((width, tables * projections))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = (_unit(batch["vector"], width) @ directions).reshape(-1, tables, projections) + shift
            numbers = np.floor(places / WIDTH).astype(np.int64)
            buckets = (numbers * mixer[:, 1:]).sum(axis=2) + mixer[:, 0]
            for table in range(tables):
                yield pa.RecordBatch.from_arrays([pa.array(buckets[:, table]), *batch.columns],
                                                 ["bucket", *batch.schema.names])

    return vectors.mapInArrow(deal, f"bucket long, id long, vector {dict(vectors.dtypes)['vector']}")


def _similar(table: pa.Table, width: int, least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (a, b) of similar vectors in a group of block pairs, each pair once."""
    units = _unit(table["vector"].combine_chunks(), width)
    second = table["block"].to_numpy() == table["high"][0].as_py()
    within = table["low"][0].as_py() == table["high"][0].as_py()
    others = np.flatnonzero(second)
    mine = others if within else np.flatnonzero(~second)
    for start in range(0, len(mine), STRIP):
        strip = mine[start:start + STRIP]
        a, b = np.nonzero(units[strip] @ units[others].T >= least_cosine)
        a, b = strip[a], others[b]
        yield (a[a < b], b[a < b]) if within else (a, b)


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of block pairs that hold more than one row, one at a time."""
    for table, first in whole_groups(batches, [key, "low", "high"]):
        sizes = np.diff(np.append(first, len(table)))
        for start, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            yield table.slice(start, size)


def _edges(vectors: DataFrame, size: int, width: int, least_cosine: float) -> DataFrame:
    """Similar vectors (node, to) with to < node that connect all those sharing a bucket."""
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "bucket"):
            forest = Forest(len(table))
            for a, b in _similar(table, width, least_cosine):
                forest.join(a, b)
            root, ids = forest.flatten(), table["id"].to_numpy()
            linked = ids[root] < ids
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root][linked])], ["node", "to"])

    dealt = _in_buckets(vectors, width, *table_plan(size, least_cosine))
    large = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK)
    sized = dealt.join(large, "bucket", "left").withColumn("size", F.coalesce("size", F.lit(1)))
    return by_block_pairs(sized, "bucket", "size", "id", BLOCK).mapInArrow(connect, "node long, to long")


def _link_counts(groups: DataFrame, width: int, least_cosine: float) -> DataFrame:
    """(key1, key2, links) for the vectors of each component, counting the copies of the others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "component"):
            copies, links = table["copies"].to_numpy(), np.zeros(len(table), np.int64)
            for a, b in _similar(table, width, least_cosine):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
            yield pa.RecordBatch.from_arrays(
                [*(table[k].combine_chunks() for k in ("key1", "key2")), pa.array(links)], ["key1", "key2", "links"])

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    sized = left_join_hot(groups, sizes, ["component"])
    return (by_block_pairs(sized, "component", "size", "id", BLOCK)
            .mapInArrow(count, "key1 long, key2 long, links long").groupBy("key1", "key2").agg(F.sum("links").alias("links")))


def embedding_duplicates(rows: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """For each row its id, n_links, component_id and whether it is ``kept``.

    ``rows`` has id and vector. Two rows link when the cosine of their vectors is ``least_cosine``
    or more. ``n_links`` counts the other rows a row links with, ``component_id`` is the smallest id
    reachable by links, and the row of that id is kept. Vectors that are null, zero, empty or not
    finite throughout, and rows without an id, link with nothing and are kept. Repeated rows count
    each. Shorter vectors end in zeros. Further columns are ignored.
    """
    usable = F.col("id").isNotNull() & is_usable("vector") & F.exists("vector", lambda x: x != 0)
    keyed = rows.select(F.col("id").cast("long").alias("id"), "vector", F.coalesce(usable, F.lit(False)).alias("usable"))
    hashes = [F.when(F.col("usable"), F.xxhash64(F.lit(seed), "vector")).alias(f"key{seed}") for seed in (1, 2)]
    keyed = keyed.select("*", *hashes)
    vectors = stored(keyed.where("usable").groupBy("key1", "key2")
                     .agg(F.min(F.struct("id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies"))
                     .select("key1", "key2", "copies", "first.*"))
    size, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    linked = components(_edges(vectors.select("id", "vector"), size, width or 0, least_cosine))
    members = linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
    groups = stored(vectors.join(members, F.col("id") == F.col("node")).drop("node"))
    links = _link_counts(groups, width or 0, least_cosine)
    found = (vectors.select("key1", "key2", "copies", "id")
             .join(groups.select("key1", "key2", "component"), ["key1", "key2"], "left")
             .join(links, ["key1", "key2"], "left")
             .select("key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (left_join_hot(keyed.select("id", "key1", "key2"), stored(found), ["key1", "key2"])
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))
