"""Token counts of whole texts.

The texts are encoded in Arrow batches on the executors and only the counts come back. A batch
is worked off in slices of equal bytes, not equal rows, so long texts do not pile up in memory;
within a slice texts are cut where no token can span the cut (see ``pieces``).

A null or empty text has 0 tokens. Repeated rows are counted each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from retail_marts.llm.common import slices_by_bytes, whole_text
from retail_marts.llm.pieces import encoder

SLICE_BYTES = 8 << 20


def token_counter(tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function that counts the tokens of a text, without added special tokens."""

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(tokenizer_file)
        for texts in batches:
            parts = [pa.array(own.count(texts.slice(start, n)), pa.int64())
                     for start, n in slices_by_bytes(texts, SLICE_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.int64())

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and whether the count is over ``limit``; one row per row."""
    text = whole_text()
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_counter(tokenizer_file)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
