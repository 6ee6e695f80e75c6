"""Embeddings as whole numbers, so that sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components are at most so large either way; then sums of 64 squares still fit 64 bits.
LARGEST = 1 << 27


def usable(name: str = "embedding") -> Column:
    """Whether a vector has components, all of them finite (never null)."""
    finite = F.forall(name, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce((F.size(name) > 0) & finite, F.lit(False))


def whole(column: pa.Array, scale: int = 256) -> np.ndarray:
    """The usable vectors of an Arrow column as rows of floor(scale * x).

    They must have one length, or the job fails.
    """
    lengths = np.unique(column.value_lengths().to_numpy())
    if len(lengths) > 1:
        raise ValueError(f"vectors have {lengths.min()} to {lengths.max()} components, not one length")
    values = np.floor(column.flatten().to_numpy().astype(float) * scale)
    return np.clip(values, -LARGEST, LARGEST).astype(np.int32).reshape(len(column), -1)


def rows_of(column: pa.Array, kind: str) -> np.ndarray:
    """Equally long binaries as the rows of one array of numbers."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, kind).reshape(len(column), -1)


def binaries(rows: np.ndarray) -> pa.Array:
    """The rows of an array as Arrow binaries."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two arrays of whole numbers."""
    largest = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * max(a.shape[1], 1) < 1 << 52:  # doubles hold all sums
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T
