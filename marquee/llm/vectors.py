"""Checks and packing that the vector operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is neither null nor empty and has only finite components."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(ok & (F.size(vector) > 0), F.lit(False))


def padded_matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """List column as a matrix; shorter vectors are filled up with zeros."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks else pa.array([], lists.type)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    out = np.zeros((len(lists), dims))
    out[np.arange(dims) < lengths[:, None]] = values
    return out
