"""Token ids of a corpus in ORC files, ready for training jobs to read in parallel.

Documents are range-partitioned on their id, encoded and written in ascending order, one file
per partition. ORC run-length-encodes the integer columns and cuts the file into stripes that
tasks read independently. Row indexes and a Bloom filter on ``doc_id`` let a reader that filters
on ids skip stripes and row groups by their metadata.

Columns: doc_id, part (number of the file), place (ids before the document in that file),
n_tokens, ids. Null ids come first. A null or empty text holds just the end id. Repeated rows
are written each, next to one another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from retail_marts.llm.common import slices_by_bytes, whole_text
from retail_marts.llm.pieces import encoder

SCHEMA = "doc_id long, part int, place long, n_tokens long, ids array<int>"
SLICE_BYTES = 1 << 20
# Stripes of 64 MB, an index entry for every 1,000 documents, false positives in one of 100 look-ups.
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``folder``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, place = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, n in slices_by_bytes(batch["text"], SLICE_BYTES):
                flat, counts = own.encode(batch["text"].slice(start, n))
                stop = np.cumsum(counts + 1)
                ids = np.full(int(stop[-1]), end_id, np.int32)
                inner = np.ones(len(ids), bool)
                inner[stop - 1] = False
                ids[inner] = flat
                offsets = np.concatenate([[0], stop]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, n), pa.array(np.full(n, part, np.int32)),
                     pa.array(place + offsets[:-1].astype(np.int64)), pa.array(counts + 1),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                    ["doc_id", "part", "place", "n_tokens", "ids"])
                place += len(ids)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The written rows plus ``start``, the number of ids in all documents before each."""
    rows = spark.read.schema(SCHEMA).orc(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per file
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    return (rows.join(F.broadcast(files), "part")  # as many rows as the writing job had partitions
            .select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids"))


@F.arrow_udf(LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids, as little-endian unsigned 32-bit integers."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
    stop = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    starts = np.concatenate([[0], stop[:-1]]).astype(int)
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(starts, stop)], pa.int64())
