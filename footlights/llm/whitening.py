"""PCA whitening of embeddings using shifted CholeskyQR.

Forming a covariance matrix squares the condition number, so low-variance components are lost to
rounding error. Instead, the centred rows X are factored as QR. Each pass sums the Gram matrix of
the current Q across tasks, and its Cholesky factor brings the next Q closer to orthonormal. A small
diagonal shift prevents breakdown in the early factorisations. The accumulated R has the same
singular values and right singular vectors as X.

Q is never materialised: each pass recomputes the triangular solves on the rows it reads. Input rows
are never shuffled, and the driver only holds matrices sized by the embedding dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each shifted pass cuts the condition number by about 100,000x, so three cover double precision.
_SHIFTED_PASSES = 3
# Below this condition number, unshifted Cholesky factors the Gram matrix without losing accuracy.
_CONDITION_THRESHOLD = 4
_EPSILON = np.finfo(float).eps


@dataclass(frozen=True)
class WhiteningModel:
    """PCA of `count` vectors centred on `mean`. Components are unit rows by descending variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to all dimensions."""
        return self.variances / (self.total_variance or 1)


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select vec_id and `embedding` (as doubles), dropping null, empty and non-finite vectors."""
    df = vectors.selectExpr("vec_id", "CAST(embedding AS array<double>) AS embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return df.filter((F.size("embedding") > 0) & is_finite)


def fit_whitening(
    vectors: DataFrame, num_components: int | None = None
) -> WhiteningModel:
    """Fit the leading principal components, using population variance (divisor n).

    Uses only the vectors that pass `filter_finite_vectors` and have the most common dimension (the
    larger on a tie). Rows are not deduplicated. Zero-variance directions cannot be whitened and are
    dropped, so empty input or identical vectors yield no components. Components with equal variance
    get an arbitrary orthonormal basis. Each component's largest-magnitude entry is positive.
    """
    df = filter_finite_vectors(vectors).select("embedding")
    dimension_counts = df.groupBy(F.size("embedding").alias("size")).count()
    dimension, count = dimension_counts.orderBy(
        F.desc("count"), F.desc("size")
    ).first() or (0, 0)
    if not count:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    df = df.filter(F.size("embedding") == dimension)
    mean = _sum_over_blocks(df, _column_sums) / count
    _, singular_values, axes = np.linalg.svd(_r_factor(df, mean))

    # Centring adds rounding error proportional to the mean, which must not count as variance.
    tolerance = (
        4
        * dimension
        * _EPSILON
        * (singular_values[0] + np.sqrt(count) * np.abs(mean).max())
    )
    axes = axes[singular_values > tolerance][:num_components]
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    variances = singular_values**2 / count
    return WhiteningModel(
        count, mean, axes * signs[:, None], variances[: len(axes)], variances.sum()
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return vec_id, embedding and `whitened`, its unit-variance projection onto the components.

    Returns one row per vector that passes `filter_finite_vectors` and matches the model's
    dimension. Ids may be duplicated or null, and other columns are ignored.
    """
    df = filter_finite_vectors(vectors).filter(F.size("embedding") == len(model.mean))
    projection = model.components.T / np.sqrt(model.variances)
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(
        (model.mean, projection)
    )
    schema = df.withColumn("whitened", F.lit(None).cast("array<double>")).schema
    return df.mapInArrow(partial(_project_batches, broadcast_params), schema)


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute entry of (covariance - I) for the whitened training rows."""
    if not len(model.components):
        return 0.0
    df = whitened.select(F.col("whitened").alias("embedding"))
    mean = _sum_over_blocks(df, _column_sums) / model.count
    return float(
        np.abs(_gram_matrix(df, mean, []) / model.count - np.eye(len(mean))).max()
    )


def _r_factor(df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Compute a square matrix with the centred data's singular values and right singular vectors."""
    factors: list[np.ndarray] = []
    while True:
        gram = _gram_matrix(df, mean, factors)
        eigvals, eigvecs = np.linalg.eigh(gram)
        if factors and eigvals[0] * _CONDITION_THRESHOLD > eigvals[-1]:
            final_factor = np.linalg.cholesky(gram, upper=True)
        elif len(factors) == _SHIFTED_PASSES or eigvals[-1] <= 0:
            # The data is rank-deficient, so its Gram matrix has no Cholesky factor.
            final_factor = np.sqrt(eigvals.clip(0))[:, None] * eigvecs.T
        else:
            shift = 100 * len(gram) * _EPSILON * np.trace(gram) - 2 * min(0, eigvals[0])
            factors.append(
                np.linalg.cholesky(gram + shift * np.eye(len(gram)), upper=True)
            )
            continue
        return reduce(np.matmul, reversed(factors), final_factor)


def _gram_matrix(
    df: DataFrame, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    upper = np.zeros((len(mean), len(mean)))
    upper[np.triu_indices(len(mean))] = _sum_over_blocks(df, _block_gram, mean, factors)
    return upper + np.triu(upper, 1).T


def _sum_over_blocks(
    df: DataFrame, block_fn: Callable[..., np.ndarray], *args: object
) -> np.ndarray:
    """Sum the 1-D output of `block_fn` element-wise over all blocks, via per-task partial sums."""
    broadcast_args = df.sparkSession.sparkContext.broadcast(args)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(_batch_to_matrix(batch), *broadcast_args.value)
            for batch in batches
            if len(batch)
        )
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    by_cell = df.mapInArrow(sum_partition, "cell long, value double").groupBy("cell")
    sums = by_cell.agg(F.sum("value").alias("value")).toArrow()
    broadcast_args.destroy()
    return sums.sort_by("cell")["value"].to_numpy()


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)


def _column_sums(block: np.ndarray) -> np.ndarray:
    # NumPy uses pairwise summation along a contiguous axis, which keeps rounding error small.
    return np.ascontiguousarray(block.T).sum(axis=1)


def _block_gram(
    block: np.ndarray, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the upper triangle of Q'Q, where Q is the centred block times each factor's inverse."""
    q_transposed = np.ascontiguousarray((block - mean).T)
    for factor in factors:
        _solve_lower(factor.T, q_transposed)
    return (q_transposed @ q_transposed.T)[np.triu_indices(len(mean))]


def _solve_lower(lower: np.ndarray, rhs: np.ndarray) -> None:
    """Solve in place by forward substitution, recursing on blocks to use matrix multiplication."""
    if len(lower) == 1:
        rhs /= lower[0, 0]
        return
    mid = len(lower) // 2
    _solve_lower(lower[:mid, :mid], rhs[:mid])
    rhs[mid:] -= lower[mid:, :mid] @ rhs[:mid]
    _solve_lower(lower[mid:, mid:], rhs[mid:])


def _project_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    mean, projection = shared.value
    for batch in filter(len, batches):
        projected = (_batch_to_matrix(batch) - mean) @ projection
        offsets = np.arange(len(batch) + 1) * projection.shape[1]
        whitened = pa.ListArray.from_arrays(offsets, projected.ravel())
        yield batch.append_column("whitened", whitened)
