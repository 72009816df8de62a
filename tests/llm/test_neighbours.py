"""Test approximate nearest-neighbour search against brute force."""

import numpy as np
import pytest

from footlights.llm.cells import RoutingConfig
from footlights.llm.neighbours import build_index, search_index, route_queries_to_shards
from footlights.llm.queries import nearest_neighbours, table
from footlights.llm.scratch import stored
from footlights.llm.small_world import HnswGraph
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def search(spark, rows, query_ids, k, **options):
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 shard", "2 score", "3 vector"
    )
    index = stored(build_index(vectors, **options), "index")
    return search_index(index, vectors.filter(vectors.vec_id.isin(query_ids)), k)


def assert_close_to_brute_force(actual, matrix, k):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    assert len(actual) == k * len(unit_vectors[::50])
    assert [row.score for row in actual] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in actual], abs=1e-12
    )
    assert (
        np.mean(
            [row.vec_id in np.argsort(-cosines[row.query_id])[:k] for row in actual]
        )
        >= 0.95
    )


def test_hnsw_layers_shrink_and_edges_stay_within_each_layer():
    vectors = np.random.default_rng(1).normal(size=(700, 8)).astype(np.float32)
    graph = HnswGraph.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), degree=6, beam=24
    )
    assert [layer.shape for layer in graph.layers()] == [
        (700, 12),
        (116, 6),
        (19, 6),
        (3, 6),
    ]
    for layer in graph.layers():
        for node, row in enumerate(layer):
            neighbours = row[row >= 0]
            assert (
                0 < len(set(neighbours)) == len(neighbours) and node not in neighbours
            )
            assert neighbours.max() < len(layer)
    assert (graph.search(graph.vectors, 12)[:, 0] == np.arange(700)).all()


@pytest.mark.parametrize("spread", [0.05, 100])
def test_recall_across_shards_for_clustered_and_uniform_vectors(spark, spread):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    matrix += spread * rng.normal(size=matrix.shape)
    rows = list(enumerate(matrix.tolist()))
    actual = search(spark, rows, list(range(0, 3000, 50)), 5, shard_size=1100).collect()
    assert_close_to_brute_force(actual, matrix, 5)


def test_duplicate_vectors_break_ties_by_id_across_shards(spark):
    rows = [(n, [1.0, 2.0] if n % 3 else [1.0, -float(n)]) for n in range(600)]
    result_df = search(spark, rows, [2, 500], 3, shard_size=100)
    assert collect_sorted_tuples(result_df, "query_id", "rank", "vec_id") == [
        *[(2, 1, 1), (2, 2, 4), (2, 3, 5)],
        *[(500, 1, 1), (500, 2, 2), (500, 3, 4)],
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0],
    ]
    rows = [
        (10, [1.0, 0.0]),
        (11, [3e200, 4e200]),
        (12, [-1e-200, 0.0]),
        (12, [-1e-200, 0.0]),
    ]
    result_df = search(
        spark, [*rows, *enumerate(invalid), (None, [1.0, 0.0])], list(range(11)), 5
    )
    assert collect_sorted_tuples(result_df) == [
        (10, 1, 11, pytest.approx(0.6)),
        (10, 2, 12, -1.0),
    ]


def test_empty_table_returns_no_neighbours(spark):
    assert search(spark, [], [0], 5).collect() == []


def test_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    assert_close_to_brute_force(
        nearest_neighbours(spark, data_dir).collect(), matrix, 5
    )


def test_skewed_id_does_not_exceed_shard_size(spark):
    rows = [
        (1, vector)
        for vector in np.random.default_rng(3).normal(size=(600, 4)).tolist()
    ]
    vectors = spark.createDataFrame(rows * 2, SCHEMA)
    shard_sizes = [
        len(shard.ids) // 8 for shard in build_index(vectors, shard_size=200).collect()
    ]
    assert sum(shard_sizes) == 600 and max(shard_sizes) <= 200


def generate_clustered_vectors(clusters):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(clusters, 24))[
        rng.integers(clusters, size=60 * clusters)
    ]
    return centres + 0.1 * rng.normal(size=centres.shape)


@pytest.mark.parametrize("clusters", [30, 120])
def test_clustered_queries_probe_few_shards_regardless_of_shard_count(spark, clusters):
    matrix = generate_clustered_vectors(clusters)
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    index = stored(
        build_index(vectors, 300, routing=RoutingConfig(sample_values=40_000)), "index"
    )
    queries = vectors.filter("vec_id % 50 = 0")
    assert sum(shard.distinct_ids for shard in index.collect()) == len(matrix)
    assert index.count() >= clusters / 5
    assert route_queries_to_shards(index, queries, 5).count() <= 4 * queries.count()
    assert_close_to_brute_force(search_index(index, queries, 5).collect(), matrix, 5)


def test_full_coverage_probes_every_shard(spark):
    vectors = spark.createDataFrame(
        list(enumerate(generate_clustered_vectors(10).tolist())), SCHEMA
    )
    index = stored(
        build_index(vectors, 100, routing=RoutingConfig(coverage=1)), "index"
    )
    assert (
        route_queries_to_shards(index, vectors.filter("vec_id = 0"), 5).count()
        == index.count()
        >= 6
    )


def test_search_probes_more_cells_until_it_has_enough_results(spark):
    rows = [
        *enumerate(generate_clustered_vectors(5).tolist()),
        (900, [1.0, 0.0]),
        (901, [1.0, 1.0]),
    ]
    result_df = search(spark, rows, [0, 900], 400, shard_size=60)
    assert collect_sorted_tuples(result_df.groupBy("query_id").count()) == [
        (0, 299),
        (900, 1),
    ]
