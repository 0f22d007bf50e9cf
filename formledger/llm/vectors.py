"""Choosing usable vectors, and moving them between Arrow and numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is an array of finite numbers, as long as most of them are."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    known = vectors.where(finite & (F.size(column) > 0))
    common = known.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return known.where(F.size(column) == (common["size"] if common else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of arrays of equal length as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1 if len(flat) else 0)


def arrays(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    rows = np.ascontiguousarray(rows)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
