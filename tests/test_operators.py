import random

import pytest
from pyspark.sql import functions as F

from footlights.operators.cities import canonical_city, decode_content_tags
from footlights.operators.components import connected_components
from footlights.operators.frames import constant_rows
from footlights.operators.joins import lookup
from footlights.operators.ranking import mark_top_n, number_rows
from footlights.operators.versions import (
    diff_snapshots,
    earliest_by,
    latest_by,
    latest_non_null,
    filter_new_keys,
)
from tests.support import brute_force_groups, collect_sorted_tuples

VERSIONS = [
    ("a", 1, "old"),
    ("a", 2, None),
    ("a", 2, None),
    (None, 1, "x"),
    (None, 3, "y"),
]


def test_deduplication_keeps_whole_rows_and_is_null_safe(spark):
    df = constant_rows(spark, "k string, v int, note string", VERSIONS)
    latest = latest_by(df, ["k"], ["v"])
    assert collect_sorted_tuples(latest) == [(None, 3, "y"), ("a", 2, None)]
    assert collect_sorted_tuples(
        latest_by(latest, ["k"], ["v"])
    ) == collect_sorted_tuples(latest)
    assert collect_sorted_tuples(earliest_by(df, ["k"], ["v"])) == [
        (None, 1, "x"),
        ("a", 1, "old"),
    ]
    assert collect_sorted_tuples(df.groupBy("k").agg(latest_non_null("note", "v"))) == [
        (None, "y"),
        ("a", "old"),
    ]
    assert collect_sorted_tuples(
        filter_new_keys(latest, df.filter("v = 1 AND k IS NULL"), ["k"]), "k"
    ) == [("a",)]


def test_diff_snapshots_returns_updated_inserted_and_deleted_keys(spark):
    old = constant_rows(
        spark, "k int, v string", [(1, "same"), (2, None), (3, "x"), (5, None)]
    )
    new = constant_rows(
        spark, "k int, v string", [(1, "same"), (2, "y"), (4, "z"), (5, None)]
    )
    expected = [(2, "y", False), (3, None, True), (4, "z", False)]
    assert collect_sorted_tuples(diff_snapshots(old, new, ["k"], "gone")) == expected


def test_mark_top_n_preserves_all_rows(spark):
    df = spark.range(20_000).withColumn("score", F.expr("id * 7919 % 1000"))
    ranked = mark_top_n(
        df, "place", 5, [F.desc("score"), "id"], ["id"], F.expr("id % 3 = 0")
    )
    top_ids = sorted(range(0, 20_000, 3), key=lambda i: (-(i * 7919 % 1000), i))[:5]
    assert collect_sorted_tuples(ranked.dropna(), "place", "id") == list(
        enumerate(top_ids, 1)
    )
    assert ranked.count() == 20_000


def test_alias_lookup_is_not_transitive_and_does_not_duplicate_rows(spark):
    entries = [
        (1, "ask", "Old"),
        (2, "ASK", " Аск "),
        (3, "аск", "Other"),
        (4, "", "Nowhere"),
    ]
    aliases = constant_rows(spark, "alias_id int, alias string, city string", entries)
    cities = constant_rows(spark, "city string", [("ask",), ("bersk",)])
    assert collect_sorted_tuples(canonical_city(cities, aliases)) == [
        ("bersk",),
        ("аск",),
    ]
    tags = constant_rows(
        spark, "utm_content string", [("Ask_31_02",), ("ask_32_01",), ("sale",)]
    )
    assert collect_sorted_tuples(decode_content_tags(tags, aliases)) == [
        ("Ask_31_02", "аск", 31, 2),
        ("ask_32_01", None, None, None),
        ("sale", "", 0, 0),
    ]


def test_lookup_enables_skew_join_optimization_unlike_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = session.range(0, 100_000, 1, 8).selectExpr("if(id % 5 > 0, 0, id) AS k", "id")
    key_counts = df.groupBy("k").count()

    def uses_skew_join(joined):
        result = joined.select(F.sum(F.col("id") * F.col("count")))
        assert result.collect()[0][0] > 0
        return "skew=true" in result._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(lookup(df, key_counts, "k"))
    assert not uses_skew_join(df.join(key_counts, "k", "left"))


def build_chain_graph(length):
    nodes = random.Random(0).sample(range(length), length)
    return [
        (node, index + offset) for index, node in enumerate(nodes) for offset in (0, 1)
    ]


def build_random_graph(size):
    randrange = random.Random(0).randrange
    return [(randrange(size), randrange(size)) for _ in range(size)] + [
        (n, -1) for n in range(0, size, 3)
    ]


@pytest.mark.parametrize(
    "memberships",
    [build_chain_graph(300), build_random_graph(2000), [(1, 1), (1, 1)], []],
)
def test_connected_components_match_brute_force_search(spark, memberships):
    df = constant_rows(spark, "node int, contact int", memberships)
    expected = sorted(
        pair for pair in brute_force_groups(memberships).items() if pair[0] != pair[1]
    )
    assert (
        collect_sorted_tuples(connected_components(df, "node", "contact")) == expected
    )


@pytest.mark.parametrize("count", [0, 50_000])
def test_rows_are_numbered_in_order_across_partitions(spark, count):
    df = spark.range(count, numPartitions=5).selectExpr("xxhash64(id) AS k")
    row_numbers = [
        n for _, n in collect_sorted_tuples(number_rows(df, ["k"], "n", first=10))
    ]
    assert row_numbers == list(range(10, 10 + count))
