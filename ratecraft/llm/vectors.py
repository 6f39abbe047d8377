"""Vectors of whole numbers from float arrays, and sums over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components are held to this magnitude, so that squared distances of 64 of them fit 64 bits.
LARGEST = 1 << 27


def complete(vector: str, size: int) -> Column:
    """Whether a vector is there, has `size` components, and all are finite numbers."""
    return (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def whole(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64).reshape(-1, size)


def integers(column: pa.Array, size: int) -> np.ndarray:
    """A list column of whole numbers, one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a list column."""
    offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), kind))


def add_up(sums: DataFrame, size: int) -> np.ndarray:
    """Add the arrays `sums` (of `size` numbers, a row per task) place by place, as Python integers."""
    places = sums.select(F.posexplode("sums").alias("place", "part"))
    found = places.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    total = np.zeros(size, object)
    for row in found:
        total[row["place"]] = int(row["total"])
    return total
