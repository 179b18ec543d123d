"""Working on groups of rows inside Arrow batches, without one Python call per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512  # rows of a group that meet in one place; larger groups are dealt into blocks


def by_block_pairs(rows: DataFrame, key: str, size: str, member: str, block: int = BLOCK) -> DataFrame:
    """Bring each two members of a group together exactly once, about ``2 * block`` at a time.

    ``size`` holds the number of members of the group. A larger group is dealt into blocks, and
    every pair of blocks becomes a group of its own (key, low, high), so its comparisons spread
    over many tasks. A member's own block is in ``block``. Rows come back sorted by group.
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    paired = (rows.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
              .drop("other"))
    group = [key, "low", "high"]
    return paired.repartition(*group).sortWithinPartitions(*group, member)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from rows sorted by ``keys``, with the first row of each group."""
    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, len(table) - 1), bool)
        for k in keys:
            values = table[k].to_numpy()
            new |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if len(held) > 1 and all(batch[k][-1].as_py() == held[0][k][-1].as_py() for k in keys):
            continue  # one group fills all batches so far
        table = pa.Table.from_batches(held).combine_chunks()
        first = starts(table)
        if first[-1]:
            yield table.slice(0, int(first[-1])), first[:-1]
        held = table.slice(int(first[-1])).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, starts(table)


class Forest:
    """Connected rows of a table; the root of a tree is its first row."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def flatten(self) -> np.ndarray:
        while True:
            up = self.root[self.root]
            if np.array_equal(up, self.root):
                return up
            self.root = up

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect each a to its b. Repeats until all pairs agree, halving what is left."""
        while len(a):
            top = self.flatten()
            ra, rb = top[a], top[b]
            apart = ra != rb
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
