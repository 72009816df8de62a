"""Tests for exact deduplication against a Python reference, and for Misra-Gries error bounds."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footlights.llm.exact_copies import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from footlights.llm.queries import exact_dedup
from tests.llm.corpora import create_documents_df, sort_rows
from tests.support import get_query_plan


def brute_force_duplicates(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        ids_by_digest[hashlib.sha256(normalized.encode()).hexdigest()].append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


def test_handles_edge_cases_and_empty_input(spark, edge_rows):
    docs_df = create_documents_df(spark, edge_rows)
    expected = list(brute_force_duplicates(edge_rows))
    assert sort_rows(mark_exact_duplicates(docs_df).collect()) == sort_rows(expected)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        r[:1] for r in expected if r[3]
    )


@pytest.mark.parametrize("counters", [1, 8])
def test_frequent_and_rare_texts_match_reference(spark, counters):
    rng = random.Random(1)
    texts = ["a b", "a \t b", "a\nb"] * 60 + [" a b", "A b", "a b"]
    texts += [str(rng.randrange(90)) for _ in range(150)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (texts.index("a b"), "a b"), (None, "a b")]
    actual = mark_exact_duplicates(create_documents_df(spark, rows), counters).collect()
    assert sort_rows(actual) == sort_rows(brute_force_duplicates(rows))


def test_misra_gries_finds_all_heavy_hitters_without_overcounting(spark):
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id >= 160000 THEN -2 ELSE id DIV 50 END"
    )
    df = spark.range(200_000, numPartitions=2).select(key.alias("key"))
    counts = Counter(dict(df.groupBy("key").count().collect()))
    summary = dict(misra_gries(df, 9).collect())
    assert {-1, -2} <= summary.keys() and len(summary) <= 9
    assert all(
        0 <= counts[key] - estimate <= 200_000 / 10 for key, estimate in summary.items()
    )


def test_misra_gries_partially_aggregates_before_shuffle(spark):
    plan = get_query_plan(
        misra_gries(spark.range(9, numPartitions=2).selectExpr("id AS key"), 9)
    )
    assert plan.index("partial_approx_top_k") < plan.index("hashpartitioning")


@pytest.mark.parametrize("doc_id", [None, 7])
def test_hot_key_is_not_shuffled_to_a_single_partition(spark, doc_id):
    rows = [(doc_id, "same")] * 300 + [(8, "other")]
    marked_df = mark_exact_duplicates(create_documents_df(spark, rows))
    assert sort_rows(marked_df.collect()) == sort_rows(brute_force_duplicates(rows))
    partition_counts = Counter(
        marked_df.select(F.spark_partition_id(), "group_size").collect()
    )
    assert max(partition_counts.values()) < 300


def test_exact_dedup_matches_sql_without_python_udfs(
    spark, corpus_dir, assert_matches_sql
):
    marked_df = exact_dedup(spark, corpus_dir)
    assert_matches_sql(marked_df, "exact_copy_groups")
    assert "BroadcastHashJoin" in get_query_plan(marked_df)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(marked_df))
