"""Cluster vectors into IVF cells so that a query need not scan every shard of an index.

Centroids are fitted with spherical k-means on a bounded sample. The number of cells to probe
depends on the data, so it is calibrated: held-out trial queries are answered by exact search over
all rows, and later queries probe as many cells as those trials needed. Clustered vectors need only
a few probes, while unstructured vectors need most of the cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footlights.llm.vectors import (
    batch_by_dimension,
    lookup_by_dimension,
    to_scaled_matrix,
    normalize_rows,
)

_SAMPLES_PER_CELL = 16
_K_MEANS_ITERATIONS = 10
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class RoutingConfig:
    """Query routing settings: `coverage` is the target recall of the `nearest` true neighbours.

    Cells are fitted on a sample of at most `sample_values` vector components (8 bytes each), from
    which up to `trials` vectors are held out. If a table needs more cells than the sample supports
    or `max_cells` allows, each cell gets several shards. With a coverage of 1, every query probes
    every cell.
    """

    coverage: float = 0.98
    nearest: int = 10
    trials: int = 512
    sample_values: int = 1 << 22
    max_cells: int = 4096


def fit_cells(
    vectors: DataFrame,
    row_counts: dict[int, int],
    target_cells: dict[int, int],
    routing: RoutingConfig,
) -> tuple[dict[int, np.ndarray], dict[int, int]]:
    """Return up to `target_cells` unit centroids and the probe count, both keyed by dimension.

    `row_counts` maps each dimension to its number of rows.
    """
    sample = _sample_vectors(vectors, row_counts, routing.sample_values)
    centroids = {}
    trials = {}
    for dimension in row_counts:
        rows = sample.filter(pc.field("dimension") == dimension)
        num_held_out = min(routing.trials, len(rows) // 4)
        max_supported_cells = (len(rows) - num_held_out) // _SAMPLES_PER_CELL
        if (
            num_cells := min(
                target_cells[dimension], max_supported_cells, routing.max_cells
            )
        ) > 1:
            points = normalize_rows(to_scaled_matrix(rows["vector"].combine_chunks()))
            centroids[dimension] = _fit_k_means(points[num_held_out:], num_cells)
            trials[dimension] = (
                rows["vec_id"].to_numpy()[:num_held_out],
                points[:num_held_out],
            )
        else:
            centroids[dimension] = np.zeros((1, dimension), np.float32)
    probe_counts = (
        _estimate_probe_counts(vectors, centroids, trials, routing)
        if routing.coverage < 1
        else {}
    )
    return (
        centroids,
        {dimension: len(points) for dimension, points in centroids.items()}
        | probe_counts,
    )


def assign_cells(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each unit vector."""
    chunks = np.array_split(points, math.ceil(len(points) / _BATCH_ROWS))
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def rank_cells_by_distance(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return all cell indices for each unit vector, sorted nearest first."""
    return np.argsort(-(points @ centroids.T), axis=1, kind="stable")


def _sample_vectors(
    vectors: DataFrame, row_counts: dict[int, int], max_values: int
) -> pa.Table:
    """Sample distinct rows in pseudorandom order, up to `max_values` vector components in total."""
    total_values = max(
        1, sum(dimension * count for dimension, count in row_counts.items())
    )
    hashed = vectors.withColumn("lot", F.xxhash64("vector", "vec_id"))
    sampled = hashed.filter(F.pmod("lot", F.lit(total_values)) < max_values).distinct()
    running_total = F.sum("dimension").over(
        Window.partitionBy("dimension").orderBy("lot")
    )
    budgets = {
        d: max_values * d * count // total_values for d, count in row_counts.items()
    }
    sampled = sampled.withColumn("so_far", running_total).filter(
        F.col("so_far") <= lookup_by_dimension(budgets)
    )
    return sampled.toArrow().sort_by("lot")


def _fit_k_means(points: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit `num_cells` unit centroids, or fewer if there are not enough distinct points."""
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[
        np.random.default_rng(0).permutation(len(unique_points))[:num_cells]
    ]
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros(centroids.shape)
        np.add.at(sums, assign_cells(points, centroids), points.astype(float))
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
    return centroids


def _estimate_probe_counts(
    vectors: DataFrame,
    centroids: dict[int, np.ndarray],
    trials: dict,
    routing: RoutingConfig,
) -> dict[int, int]:
    """Return the probe count per dimension that reaches the target recall on the trial queries."""
    if not trials:
        return {}
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, trials))
    candidates = vectors.filter(F.col("dimension").isin(list(trials))).mapInArrow(
        partial(_find_exact_neighbours, shared, routing.nearest),
        "dimension long, trial long, score float, probes long",
    )
    rank = F.row_number().over(
        Window.partitionBy("dimension", "trial").orderBy(F.desc("score"), "probes")
    )
    top_k = candidates.withColumn("rank", rank).filter(F.col("rank") <= routing.nearest)
    required_probes = F.ceil(F.percentile("probes", routing.coverage))
    return dict(top_k.groupBy("dimension").agg(required_probes).collect())


def _find_exact_neighbours(
    shared: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the score and required probe count of each trial's `k` nearest rows in this task."""
    centroids, trials = shared.value
    top_k = {}
    for dimension, rows in batch_by_dimension(batches, _BATCH_ROWS):
        (query_ids, queries), points = trials[dimension], normalize_rows(
            to_scaled_matrix(rows["vector"])
        )
        scores = np.where(
            query_ids[:, None] == rows["vec_id"].to_numpy(), -np.inf, queries @ points.T
        )
        candidates = scores, np.broadcast_to(
            assign_cells(points, centroids[dimension]), scores.shape
        )
        if dimension in top_k:
            candidates = [
                np.hstack(pair)
                for pair in zip(top_k[dimension], candidates, strict=True)
            ]
        nearest = np.argpartition(
            -candidates[0], min(k, candidates[0].shape[1]) - 1, axis=1
        )[:, :k]
        top_k[dimension] = [
            np.take_along_axis(values, nearest, axis=1) for values in candidates
        ]
    for dimension, (scores, cells) in top_k.items():
        cell_ranks = rank_cells_by_distance(
            trials[dimension][1], centroids[dimension]
        ).argsort(axis=1)
        valid_indices = trial_indices, _ = np.nonzero(np.isfinite(scores))
        yield pa.record_batch(
            {
                "dimension": np.full(len(trial_indices), dimension),
                "trial": trial_indices,
                "score": scores[valid_indices],
                "probes": cell_ranks[trial_indices, cells[valid_indices]] + 1,
            }
        )
