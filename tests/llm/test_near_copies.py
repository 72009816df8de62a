"""Test near-duplicate groups against an all-pairs comparison, and MinHash signature accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest

from footlights.llm import near_copies
from footlights.llm.arrays import splitmix64
from footlights.llm.bitmaps import (
    symmetric_difference_lower_bound,
    build_parity_bitmaps,
)
from footlights.llm.minhash import compute_signatures
from footlights.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from footlights.llm.queries import minhash_dedup, table
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_prose,
    split_words,
)
from tests.support import brute_force_groups


def brute_force_near_duplicates(rows, width):
    def build_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(1, len(words) - width + 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    docs = [(doc_id, build_shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in docs
        if shingles and doc_id is not None
    ]
    roots = brute_force_groups(
        (node, (a, b))
        for (a, left), (b, right) in combinations(candidates, 2)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
        for node in (a, b)
    )
    return [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in docs
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["", f"new{rng.random()}"])
    return " ".join(words)


@pytest.mark.parametrize("size", [10, 2000])
def test_signatures_estimate_jaccard_similarity(size):
    hash_sets = []
    for trial in range(200):
        hashes = splitmix64(np.arange(size) + trial * size)
        hash_sets += hashes[: size * 8 // 10], hashes[size * 2 // 10 :]
    signatures = compute_signatures(hash_sets, 252)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.015)
    assert (compute_signatures(hash_sets[:1], 252) == signatures[:1]).all()


def test_handles_edge_case_rows_and_empty_tables(spark, edge_rows):
    docs = create_documents_df(spark, edge_rows)
    expected = brute_force_near_duplicates(edge_rows, 5)
    assert sort_rows(mark_near_duplicates(docs).collect()) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs)
    expected_ids = [row[:1] for row in set(expected) if row[3]]
    assert deduped_df.dtypes == docs.dtypes and sort_rows(
        deduped_df.select("doc_id").collect()
    ) == sort_rows(expected_ids)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        "a b c d e f",
        "A B C D E",
        "k l m n o",
        "k l m n",
        "Solo",
        "solo",
        "É x",
        "é x",
    ]
    actual = mark_near_duplicates(
        create_documents_df(spark, enumerate(texts)), SimilarityConfig(width=2)
    ).collect()
    assert [row.component_id for row in sorted(actual)] == [0, 0, 2, 3, 4, 4, 6, 7]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(width=2), SimilarityConfig(2, bands=8, band_size=1)]
)
def test_links_similar_pairs_when_bucket_centre_is_dissimilar(spark, similarity):
    rng = random.Random(4)
    base = generate_prose(rng, 150)
    passage = generate_prose(rng, 100)
    chain = [generate_prose(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 7))
    prefixed_texts = [
        f"{passage} {generate_prose(rng, rng.randrange(5, 70))}" for _ in range(80)
    ]
    texts = [
        *chain,
        *prefixed_texts,
        *(apply_random_edits(rng, text, 5) for text in prefixed_texts[:25]),
    ]
    texts += [apply_random_edits(rng, base, rng.randrange(3, 10)) for _ in range(80)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = mark_near_duplicates(
        create_documents_df(spark, rows), similarity
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_near_duplicates(rows, 2))


def test_query_matches_brute_force(spark, sample_dir):
    rows = table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert sort_rows(minhash_dedup(spark, sample_dir).collect()) == sort_rows(
        brute_force_near_duplicates(rows, 2)
    )


def test_bitmap_lower_bound_is_valid_and_usually_tight(spark):
    spans = [(0, end) for end in (0, 1, 30, 120, 2000)]
    spans += [(3, 34), (10, 135), (40, 160), (99, 2100)]
    bitmaps = build_parity_bitmaps(
        [splitmix64(np.arange(*span)) for span in spans]
    ).to_pylist()
    rows = [
        (len(set(range(*spans[a])) ^ set(range(*spans[b]))), bitmaps[a], bitmaps[b])
        for a in range(len(spans))
        for b in range(len(spans))
    ]
    pairs = spark.createDataFrame(rows, "difference long, a array<long>, b array<long>")
    actual = pairs.select(
        "difference", symmetric_difference_lower_bound(pairs.a, pairs.b)
    ).collect()
    assert all(bound <= difference for difference, bound in actual)
    assert all(
        bound >= 0.7 * difference
        for difference, bound in actual
        if difference in (25, 199)
    )


@pytest.mark.parametrize("size", [100, 400])
def test_exact_comparisons_are_bounded_and_unique_for_near_misses(
    spark, monkeypatch, size
):
    rng = random.Random(6)
    compared_pairs = []
    original_confirmed = near_copies._confirmed

    def record_comparisons(edges, *args):
        compared_pairs.extend(
            frozenset(row) for row in edges.select("node", "other").collect()
        )
        return original_confirmed(edges, *args)

    def generate_templated_text():
        return " ".join(
            f"w{n}" if n % 4 else f"w{n}{rng.choice('ab')}" for n in range(160)
        )

    monkeypatch.setattr(near_copies, "_confirmed", record_comparisons)
    rows = [(n, generate_templated_text()) for n in range(size)]
    actual = mark_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(width=2)
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_near_duplicates(rows, 2))
    assert len(set(compared_pairs)) == len(compared_pairs) <= 25 * size
