"""Embedding helpers for Spark DataFrames and for float64 NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_embedding(dimension: int | None = None) -> Column:
    """Check for a non-null ``vec_id`` and a finite, non-zero ``embedding`` of the right length."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    if dimension is not None:
        is_valid &= F.size("embedding") == dimension
    return F.coalesce(is_valid & F.col("vec_id").isNotNull(), F.lit(False))


def count_by_dimension(df: DataFrame) -> dict[int, int]:
    """Count valid embeddings by dimension."""
    counts_df = (
        df.where(is_valid_embedding())
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    return dict(sorted(counts_df.collect()))


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors into a float64 matrix."""
    values = pa.chunked_array(embeddings).combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(len(embeddings), -1)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike matmul, rounding is independent of row position."""
    return (left * right).sum(axis=1)


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms of non-zero rows, avoiding overflow and underflow."""
    _, exponent = np.frexp(np.abs(matrix).max(axis=1))
    scaled = np.ldexp(matrix, -exponent[:, None])
    norms = np.sqrt(rowwise_dot(scaled, scaled))
    return scaled / norms[:, None], np.ldexp(norms, exponent)
