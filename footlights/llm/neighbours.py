"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Each row is assigned to the cell of its nearest centroid. A cell too large for one shard is hash
partitioned by id and vector, so a frequent vector or id does not cause skew. Within a shard,
identical vectors share a node. The index is a table with one row per shard, which can be saved and
reused. A query probes only the shards of its nearest cells, and the results are merged;
`cells.RoutingConfig` controls how many cells are probed.

A row is skipped if its vec_id is null, or its embedding is null, empty, zero, or contains a null or
non-finite component. Vectors are compared only with those of the same dimension.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footlights.llm.arrays import lengths_to_offsets, concat_ranges, runs
from footlights.llm.cells import (
    RoutingConfig,
    rank_cells_by_distance,
    fit_cells,
    assign_cells,
)
from footlights.llm.small_world import HnswGraph
from footlights.llm.vectors import (
    batch_by_dimension,
    row_norms,
    to_scaled_matrix,
    normalize_rows,
    filter_nonzero_vectors,
)

SHARD_SIZE = 8192
DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 96

_MAX_VALUES_PER_SHARD = 1 << 23
_QUERY_BATCH_SIZE = 512
_SHARD_KEY_COLUMNS = ("dimension", "cell", "part")
_VECTORS_SCHEMA = "vec_id long, vector array<double>, dimension int"
# The arrays are stored as raw bytes: vectors as float64, the centroid as float32, neighbours as
# int32 and the rest as int64. Node n maps to ids[id_offsets[n]:id_offsets[n + 1]].
_INDEX_SCHEMA = (
    "dimension int, cell long, part long, degree int, probes long, distinct_ids long, "
    "centroid binary, vectors binary, neighbours binary, ids binary, id_offsets binary"
)
_SEARCH_RESULTS_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame,
    shard_size: int = SHARD_SIZE,
    degree: int = DEGREE,
    beam: int = BUILD_BEAM,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Build an index over `vectors` (vec_id, embedding), with one row and graph per shard.

    Every row is indexed. A shard has up to about `shard_size` rows, or fewer if their vectors would
    exceed 64 MB. Other columns are ignored, duplicate rows are indexed once, and empty input
    produces no shards.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    spark = vectors.sparkSession
    valid_vectors = filter_nonzero_vectors(vectors)
    row_counts = dict(valid_vectors.groupBy("dimension").count().collect())

    def compute_num_shards(dimension: int, count: int) -> int:
        return math.ceil(
            max(count / shard_size, count * dimension / _MAX_VALUES_PER_SHARD)
        )

    shard_counts = {
        dimension: compute_num_shards(dimension, count)
        for dimension, count in row_counts.items()
    }
    fitted_centroids, probes = fit_cells(
        valid_vectors, row_counts, shard_counts, routing
    )
    centroids = spark.sparkContext.broadcast(fitted_centroids)
    assigned = valid_vectors.mapInArrow(
        partial(_placed, centroids), f"{_VECTORS_SCHEMA}, cell long"
    )
    # Safe to collect: there is one row per cell, and the sample size bounds the number of cells.
    cell_sizes = assigned.groupBy("dimension", "cell").count().collect()
    splits = [
        (dimension, cell, compute_num_shards(dimension, count))
        for dimension, cell, count in cell_sizes
    ]
    shard_layout = spark.createDataFrame(splits, "dimension int, cell long, parts long")
    sharded = assigned.join(F.broadcast(shard_layout), ["dimension", "cell"], "left")
    sharded = sharded.withColumn(
        "part", F.zeroifnull(F.pmod(F.xxhash64("vec_id", "vector"), "parts"))
    )

    def build_index_row(shard: pa.Table) -> pa.Table:
        dimension = shard["dimension"][0].as_py()
        cell = shard["cell"][0].as_py()
        centroid = centroids.value[dimension][cell]
        return _build_shard(shard, centroid, probes[dimension], degree, beam)

    num_partitions = max(1, sum(parts for *_, parts in splits))
    # Deduplicate before a shard is loaded into memory, without an extra shuffle.
    deduplicated = (
        sharded.drop("parts")
        .repartition(num_partitions, *_SHARD_KEY_COLUMNS)
        .distinct()
    )
    return deduplicated.groupBy(*_SHARD_KEY_COLUMNS).applyInArrow(
        build_index_row, _INDEX_SCHEMA
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int = SEARCH_BEAM
) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score of the top `k` neighbours found per query.

    The score is the cosine similarity of the original vectors in double precision, with ties broken
    by the smaller vec_id. A query never returns its own id, and returns all other rows if there are
    fewer than `k`. The index is read twice, so materialise it first.
    """
    # Sort each shard's graph before its queries, so a task can load it and then stream the queries.
    candidates = (
        index.unionByName(
            route_queries_to_shards(index, queries, k), allowMissingColumns=True
        )
        .repartition(*_SHARD_KEY_COLUMNS)
        .sortWithinPartitions(*_SHARD_KEY_COLUMNS, F.col("degree").isNull())
        .mapInArrow(
            partial(_search_shards, k, max(beam, k + 1)), _SEARCH_RESULTS_SCHEMA
        )
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def route_queries_to_shards(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return one row for each query and each shard (dimension, cell, part) it probes.

    If its nearest cells are small, a query probes up to the first cell that guarantees `k` results.
    """
    aggregations = (
        F.max(name).alias(name)
        for name in ("centroid", "probes", "distinct_ids", "part")
    )
    cells_by_dimension = defaultdict(list)
    for cell in sorted(index.groupBy("dimension", "cell").agg(*aggregations).collect()):
        cells_by_dimension[cell.dimension].append(cell.asDict())
    tables = {
        dimension: pa.Table.from_pylist(rows)
        for dimension, rows in cells_by_dimension.items()
    }
    route = partial(
        _route_query_batches, index.sparkSession.sparkContext.broadcast(tables), k
    )
    valid_queries = filter_nonzero_vectors(queries).filter(
        F.col("dimension").isin(list(tables))
    )
    routed = valid_queries.mapInArrow(
        route, f"{_VECTORS_SCHEMA}, visits array<struct<cell: long, last: long>>"
    )
    parts = F.explode(F.sequence(F.lit(0), "last")).alias("part")
    return routed.select("*", F.inline("visits")).select(
        *valid_queries.columns, "cell", parts
    )


def _placed(
    centroids: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for dimension, rows in batch_by_dimension(batches, SHARD_SIZE):
        cell_ids = assign_cells(
            normalize_rows(to_scaled_matrix(rows["vector"])), centroids.value[dimension]
        )
        yield rows.append_column("cell", pa.array(cell_ids))


def _route_query_batches(
    tables: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for dimension, rows in batch_by_dimension(batches, _QUERY_BATCH_SIZE):
        cells = tables.value[dimension]
        centroids = np.frombuffer(b"".join(cells["centroid"].to_pylist()), np.float32)
        queries = normalize_rows(to_scaled_matrix(rows["vector"]))
        ranked_cells = rank_cells_by_distance(queries, centroids.reshape(-1, dimension))
        has_enough_ids = cells["distinct_ids"].to_numpy()[ranked_cells] > k
        has_enough_ids[:, -1] = True
        probe_counts = np.clip(
            cells["probes"][0].as_py(), has_enough_ids.argmax(axis=1) + 1, len(cells)
        )
        probed_cells = ranked_cells[np.arange(len(cells)) < probe_counts[:, None]]
        fields = [cells[name].to_numpy()[probed_cells] for name in ("cell", "part")]
        probe_targets = pa.StructArray.from_arrays(fields, ["cell", "last"])
        yield rows.append_column(
            "visits",
            pa.ListArray.from_arrays(lengths_to_offsets(probe_counts), probe_targets),
        )


def _build_shard(
    rows: pa.Table, centroid: np.ndarray, probes: int, degree: int, beam: int
) -> pa.Table:
    matrix = to_scaled_matrix(rows["vector"].combine_chunks())
    unique_vectors, inverse_indices = np.unique(matrix, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    nodes = np.argsort(permutation)[inverse_indices.ravel()]
    nodes, ids = np.unique([nodes, rows["vec_id"].to_numpy()], axis=1)
    metadata = {
        "degree": pa.array([degree], pa.int32()),
        "probes": [probes],
        "distinct_ids": [len(np.unique(ids))],
    }
    arrays = {
        "centroid": centroid,
        "vectors": vectors,
        "neighbours": HnswGraph.build(normalize_rows(vectors), degree, beam).neighbours,
        "ids": ids,
        "id_offsets": lengths_to_offsets(runs(nodes)[1]),
    }
    binary_columns = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {name: rows[name][:1] for name in _SHARD_KEY_COLUMNS}
        | metadata
        | binary_columns
    )


class _Shard:
    """A searchable shard, deserialised from one row of the index."""

    def __init__(self, row: dict) -> None:
        self._vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dimension"])
        self._ids = np.frombuffer(row["ids"], np.int64)
        self._id_offsets = np.frombuffer(row["id_offsets"], np.int64)
        neighbours = np.frombuffer(row["neighbours"], np.int32)
        self._graph = HnswGraph(
            normalize_rows(self._vectors), neighbours, row["degree"]
        )

    def nearest(self, batch: pa.RecordBatch, k: int, beam: int) -> pa.RecordBatch:
        query_ids = batch["vec_id"].to_numpy()
        queries = to_scaled_matrix(batch["vector"])
        candidate_nodes = self._graph.search(normalize_rows(queries), beam)
        results = []
        for query_id, query, nodes in zip(
            query_ids, queries, candidate_nodes, strict=True
        ):
            nodes = nodes[nodes >= 0]
            candidates = self._vectors[nodes]
            cosines = (candidates * query).sum(axis=1) / (
                row_norms(candidates) * row_norms(query)
            )
            # All ids of a node have the same score, so only its smallest k + 1 can be in the top k.
            counts = np.minimum(
                self._id_offsets[nodes + 1] - self._id_offsets[nodes], k + 1
            )
            ids = self._ids[concat_ranges(self._id_offsets[nodes], counts)]
            scores = cosines.repeat(counts)
            order = np.lexsort([ids, -scores])
            top_k = order[ids[order] != query_id][:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        columns = [np.concatenate(column) for column in zip(*results, strict=True)]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _search_shards(
    k: int, beam: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = loaded_key = None
    for batch in filter(len, batches):
        is_index_row = batch["degree"].is_valid().to_numpy(zero_copy_only=False)
        keys = np.stack(
            [*(batch[name].to_numpy() for name in _SHARD_KEY_COLUMNS), is_index_row],
            axis=1,
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            rows = batch.slice(start, end - start)
            shard_key = keys[start, :-1].tolist()
            if is_index_row[start]:
                shard = _Shard(rows.to_pylist()[0])
                loaded_key = shard_key
            elif shard_key == loaded_key:
                for offset in range(0, len(rows), _QUERY_BATCH_SIZE):
                    yield shard.nearest(rows.slice(offset, _QUERY_BATCH_SIZE), k, beam)
