"""Embedding helpers: validation, deduplication, and fixed-point and matrix conversion."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Return whether no component is null, infinite or NaN, or null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component x to the integer ``floor(scale * x)`` so that sums are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean norm without intermediate overflow."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return the smallest finite ``embedding`` for each ``vec_id``, dropping null ids."""
    non_null = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna()
    finite = non_null.filter(is_finite("embedding"))
    return finite.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def as_matrix(
    vectors: pa.ListArray, dimension: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dimension``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(dimension, lengths.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :dimension])
