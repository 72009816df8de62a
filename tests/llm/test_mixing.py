"""Tests for source mixing: target sizes, per-shard quota splitting and sampling."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from footlights.llm import mixing
from footlights.llm.queries import compute_mix_targets, source_mix
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_prose,
    split_words,
)


def test_excess_from_capped_sources_is_redistributed():
    sizes = {"a": 10, "b": 40, "c": 200, "d": 0, None: 50}
    targets = mixing.compute_capped_targets(
        sizes, {"a": 5, "b": 2, "c": 1, "d": 5}, 300, max_epochs=2
    )
    assert targets == {"a": 20, "b": 80, "c": 200, "d": 0, None: 0}
    assert compute_mix_targets({"a": 100, "b": 100, None: 100}) == pytest.approx(
        {"a": 200, "b": 500 / 3, None: 250 / 3}
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permute_slots_is_a_bijection(size):
    permuted = mixing.permute_slots(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 64 or (permuted != np.arange(size)).mean() > 0.9


def test_split_quotas_is_exact_and_matches_global_shuffle_variance():
    quotas = np.array([30_000, 0, 9_000, 1_001])
    num_shards = 400
    _, offsets, counts = map(
        np.array, zip(*mixing.split_quotas(quotas, num_shards, range(num_shards), 1))
    )
    assert (counts.sum(axis=0) == quotas).all() and set(counts.sum(axis=1)) == {
        100,
        101,
    }
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.2)
    [(_, offset, count)] = mixing.split_quotas(quotas, num_shards, range(123, 124), 1)
    assert (offset == offsets[123]).all() and (count == counts[123]).all()


def test_mix_meets_targets_with_balanced_shards_regardless_of_partitioning(spark):
    rng = random.Random(6)
    sources = rng.choices(["hot", "b", "c", None], weights=(6, 1, 2, 1), k=6000)
    rows = [
        (n, generate_prose(rng, rng.randrange(1, 20)), source)
        for n, source in enumerate(sources)
    ]
    doc_sizes_df = mixing.measure(create_documents_df(spark, rows))
    sizes = mixing.count_words_by_source(doc_sizes_df)
    sampling_rates = {"hot": 0.4, "b": 2, "c": 1.7, None: 1}
    targets = {source: rate * sizes[source] for source, rate in sampling_rates.items()}
    quotas = mixing.plan_quotas(doc_sizes_df, sizes, targets, seed=3, block_words=100)

    def collect_mix(partitions):
        sampled_df = mixing.sample_mix(
            create_documents_df(spark, rows, partitions), quotas, 3, shard_blocks=50
        )
        return sampled_df.select("shard", "order", "epoch", "row.doc_id").collect()

    sampled = collect_mix(2)
    words_by_source = Counter()
    for row in sampled:
        words_by_source[sources[row.doc_id]] += len(split_words(rows[row.doc_id][1]))
    assert words_by_source == pytest.approx(targets, abs=19 / 2)
    assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
    shard_sizes = Counter(row.shard for row in sampled)
    assert len(shard_sizes) > 8 and max(shard_sizes.values()) < 1.4 * min(
        shard_sizes.values()
    )
    assert all(
        a.order <= b.order for a, b in zip(sampled, sampled[1:]) if a.shard == b.shard
    )
    assert sampled == collect_mix(5)


def test_handles_edge_cases_and_empty_input(spark, edge_rows, tmp_path):
    create_documents_df(spark, edge_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = source_mix(spark, str(tmp_path)).collect()
    expected = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in edge_rows
    ]
    assert sort_rows((row.doc_id, row.size, row.source) for row in actual) == sort_rows(
        expected
    )
    assert_near_targets(actual)


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_with_same_id_are_sampled_individually_across_shards(spark, shared_id):
    docs_df = create_documents_df(
        spark, [(shared_id, f"text number {n}", "a") for n in range(3000)]
    )
    doc_sizes_df = mixing.measure(docs_df)
    quotas = mixing.plan_quotas(doc_sizes_df, {"a": 9000}, {"a": 4500}, block_words=90)
    sampled = mixing.sample_mix(docs_df, quotas, shard_blocks=10).drop("row").collect()
    assert (
        len(sampled) == 1500
        and max(Counter(row.shard for row in sampled).values()) < 400
    )
    sampled_from_sizes_df = mixing.sample_mix(
        doc_sizes_df, quotas, shard_blocks=10, measured=True
    )
    assert sampled_from_sizes_df.drop("row").collect() == sampled


def test_source_mix_samples_150_percent_of_corpus(spark, corpus_dir):
    actual = source_mix(spark, corpus_dir).collect()
    assert_near_targets(actual)
    assert sum(row.taken for row in actual) == pytest.approx(
        1.5 * sum(r.size for r in actual), 0.02
    )


def test_max_sources_is_enforced_and_configurable(spark):
    doc_sizes_df = spark.range(100_001).selectExpr("string(id) AS source", "1 AS size")
    assert (
        len(mixing.count_words_by_source(doc_sizes_df, max_sources=200_000)) == 100_001
    )
    with pytest.raises(ValueError, match="max_sources"):
        mixing.count_words_by_source(doc_sizes_df)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            s: 2 * sizes[s] for s, target in targets.items() if target > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_near_targets(actual):
    targets = reference_targets({row.source: row.source_size for row in actual})
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
