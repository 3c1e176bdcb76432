"""Vectors with whole-number components, in DataFrames and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``rows`` whose vector isn't null and has only finite components, each replaced by the floor of ``scale`` times it.

    Components beyond the range of a long become its limits.
    """
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(vector).isNotNull() & finite).withColumn(
        vector, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of longs as the rows of a matrix of ``width`` columns; shorter lists end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    result = np.zeros((len(vectors), width), dtype=np.int64)
    result[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return result
