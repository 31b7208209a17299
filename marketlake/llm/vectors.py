"""Helpers to prepare vector columns for search and convert them to matrices within tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    forall,
    greatest,
    lit,
    size,
    transform,
    when,
)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(``scale`` * x).

    Return null if the vector is not finite or its squared norm could overflow a 64-bit integer.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return when(squared_norm_bound < 2.0**63, transform(scaled, lambda x: floor(x)))


def vectors_by_id(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Deduplicate by integer ``id``, keeping the greatest finite ``vector``, or null if none."""
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    finite_vector = when(is_finite(col("vector")), col("vector"))
    return (
        df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max(finite_vector).alias("vector"))
    )


def count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` dimension, which is at least 1."""
    return tuple(
        vectors.agg(count("*"), greatest(F.max(size("vector")), lit(1))).first()
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype=np.float64
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding shorter ones to ``dim``."""
    matrix = np.zeros((len(vectors), dim), dtype)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
