"""Vectors of whole numbers, so that sums of products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole components stay below this, so that sums over up to 128 of them are exact as 64-bit floats.
LARGEST = 1 << 22


def complete(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def common_length(rows: DataFrame, vector: str, key: str) -> int:
    """The length of the vector with the smallest ``key``; 0 for an empty table."""
    order = F.struct(F.col(key).isNull(), key, F.size(vector))
    return rows.agg(F.min_by(F.size(vector), order)).head()[0] or 0


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; fails for components of ``LARGEST`` and more."""
    whole = lambda x: F.floor(x.cast("double") * scale)
    fits = lambda x: F.abs(whole(x)) < LARGEST
    return F.transform(vector, lambda x: F.when(fits(x), whole(x)).otherwise(F.raise_error(F.lit("a vector component is too large"))).cast("int"))


def matrix(lists: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


def list_array(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).reshape(-1), kind))
