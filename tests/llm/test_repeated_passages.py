"""Test suffix arrays and repeated-passage removal against brute-force Python implementations."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footlights.llm.queries import suffix_array_dedup, table
from footlights.llm.repeated_passages import remove_repeated_passages
from footlights.llm.suffix_array import build_suffix_array
from tests.llm.corpora import create_documents_df, sort_rows, generate_prose


def brute_force_repeated_passages(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]

    def hash_windows(text):
        return (
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        )

    counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, flag in zip(text, removal_mask) if not flag
        )


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeated_passages(rows, length))
    return {doc_id: spans for doc_id, _, spans, _ in actual}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 1, 2, 3]), max_size=80), st.sampled_from([1, 1 << 22])
)
def test_suffix_array_is_sorted_lexicographically(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def test_handles_edge_case_rows_and_empty_tables(spark, edge_rows):
    assert_matches_brute_force(spark, edge_rows, 400)


def test_repeats_must_meet_min_length_within_document_boundaries(spark):
    rng = random.Random(2)
    long, short, intra_doc, split = (rng.randbytes(200).hex() for _ in range(4))
    texts = [
        f"<{long}>",
        f"[[{long}]",
        f"<{short[1:]}>",
        f"[{short[1:]}]",
        f"{intra_doc}-{intra_doc}",
    ]
    texts += [split, split[:200], split[200:], "z" * 400, "y" * 401]
    spans_by_doc = assert_matches_brute_force(spark, list(enumerate(texts)), 400)
    expected = {0: [(1, 401)], 1: [(2, 402)], 4: [(0, 400), (401, 801)], 9: [(0, 401)]}
    assert {
        doc_id: spans for doc_id, spans in spans_by_doc.items() if spans
    } == expected


@pytest.mark.parametrize("length", [9, 100])
def test_splitting_skewed_keys_does_not_change_result(spark, length):
    rng = random.Random(3)
    passage = generate_prose(rng, 40)
    texts = [
        generate_prose(rng, 20)
        + passage[rng.randrange(150) :]
        + generate_prose(rng, 20)
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("ab", weights=(20, 1), k=300)) for _ in range(20)]
    rows = [(n // 2, text) for n, text in enumerate(texts)]
    assert_matches_brute_force(spark, rows, length, pieces_per_key=3)


def test_query_hashes_deduplicated_text(spark, sample_dir):
    rows = table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_repeated_passages(rows, 400)
    ]
    assert sort_rows(suffix_array_dedup(spark, sample_dir).collect()) == sort_rows(
        expected
    )
