"""Reading columns of vectors in Spark and in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers; never null."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & F.coalesce(whole, F.lit(False))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of doubles; those with fewer than ``width`` components end in zeros."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    if len(flat) == len(vectors) * width:
        return flat.reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows
