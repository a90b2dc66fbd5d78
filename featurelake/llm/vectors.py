"""Helpers for steps over embedding tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_length(rows: DataFrame, vector_col: str) -> int:
    """The number of components that most vectors have (the greater one in a tie); 1 without any vector."""
    sizes = rows.filter(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return top["size"] if top else 1


def finite_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``length`` finite components, and those rows' vectors as a matrix."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # NULL components become NaN
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    ends = np.cumsum(sizes)
    good = (sizes == length) & (bad[ends] == bad[ends - sizes])
    return good, flat[np.repeat(good, sizes)].reshape(-1, length)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow list column without NULLs, whose lists have equal lengths, as a matrix of doubles or integers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64 if flat.dtype.kind == "f" else np.int64).reshape(len(column), -1)
