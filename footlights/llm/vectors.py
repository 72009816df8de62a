"""Helpers for (vec_id, vector, dimension) rows as Spark DataFrames and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the rows with a non-null id and a finite, nonzero embedding."""
    vector = F.col("embedding").cast("array<double>").alias("vector")
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return (
        vectors.select(F.col("vec_id").cast("long"), vector)
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("vector", lambda x: x != 0)
        )
        .withColumn("dimension", F.size("vector"))
    )


def lookup_by_dimension(mapping: dict[int, int]) -> Column:
    """Look up each row's dimension in a map literal to avoid joining on a low-cardinality key."""
    map_col = F.create_map(
        *(F.lit(value).cast("long") for pair in mapping.items() for value in pair)
    )
    return map_col.cast("map<int, long>")[F.col("dimension")]


def batch_by_dimension(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches by dimension, yielding (dimension, batch) pairs of at most `max_rows` rows."""
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions).tolist():
            rows = batch.filter(dimensions == dimension)
            yield from (
                (dimension, rows.slice(i, max_rows))
                for i in range(0, len(rows), max_rows)
            )


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as matrix rows, each scaled losslessly by a power of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=-1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm and cast to float32."""
    return (matrix / row_norms(matrix)[:, None]).astype(np.float32)
