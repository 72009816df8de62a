"""Test PII detection against reference regexes, and the CRF against brute force and held-out labels.

All addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from footlights.llm.crf import PackedSequences, log_likelihood, viterbi
from footlights.llm.personal_data import find_personal_data
from footlights.llm.personal_formats import generate_synthetic_examples
from footlights.llm.queries import personal_data_scan, table
from footlights.llm.shape_tagger import SPAN_FIELDS, train_tagger
from tests.llm.corpora import create_documents_df, sort_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    doubled = [2 * n - 9 * (n > 4) for n in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda value: passes_luhn(extract_digits(value))),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def collect_pattern_spans(spark, rows, tagger):
    results = find_personal_data(create_documents_df(spark, rows), tagger).collect()
    return sort_rows(
        (r.doc_id, [f[:3] for f in r.findings if f.by_pattern]) for r in results
    )


def test_viterbi_and_gradients_match_exhaustive_path_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3, 2])
    emissions = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    labels = rng.integers(3, size=14)
    best_tags = []
    total_log_likelihood = 0
    emission_grad = np.zeros((14, 3))
    transition_grad = np.zeros((3, 3))
    for positions in filter(len, np.split(np.arange(14), np.cumsum(lengths))):
        paths = list(product(range(3), repeat=len(positions)))
        path_edges = [list(pairwise((0, *path, 0))) for path in paths]
        weights = np.exp([emissions[positions, path].sum() for path in paths])
        weights *= np.exp(
            [sum(transitions[edge] for edge in edges) for edges in path_edges]
        )
        best_tags += paths[weights.argmax()]
        total_log_likelihood += np.log(
            weights[paths.index(tuple(labels[positions]))] / weights.sum()
        )
        for path, edges, probability in zip(paths, path_edges, weights / weights.sum()):
            residual = (path == tuple(labels[positions])) - probability
            emission_grad[positions, path] += residual
            for edge in edges:
                transition_grad[edge] += residual
    assert (
        viterbi(emissions, transitions, PackedSequences(lengths)).tolist() == best_tags
    )
    actual = log_likelihood(emissions, transitions, PackedSequences(lengths), labels)
    assert list(actual) == list(
        map(pytest.approx, (total_log_likelihood, emission_grad, transition_grad))
    )


def test_tagger_has_high_precision_and_recall_on_held_out_spans(spark, tagger):
    rows = generate_synthetic_examples(spark, seed=99).collect()
    expected = {(index, *span) for index, row in enumerate(rows) for span in row.spans}
    predicted = set(tagger.spans([row.text for row in rows]))
    assert len(expected & predicted) > 0.97 * max(len(expected), len(predicted))


def test_masks_both_pattern_and_tagger_findings(spark, tagger):
    texts = {
        "Ёж 😀 call (212) 555-0147, or\nann[at]example.org.": "Ёж 😀 call <PHONE>, or\n<EMAIL>.",
        "Pay to DE00 1234 5678 9012 3456 78 by 2026-01-20.": "Pay to <IBAN> by 2026-01-20.",
        "id 000-12-3456 from 00:1b:44:11:3a:b7": "id <NATIONAL_ID> from <MAC>",
        "ann@example.org at 192.0.2.1 has +4222222222222": "<EMAIL> at <IP> has <PHONE>",
        "Issue 2.10.3 (1999) cost $1,250 at 10:30.": "Issue 2.10.3 (1999) cost $1,250 at 10:30.",
    }
    masked_df = find_personal_data(
        create_documents_df(spark, enumerate(texts)), tagger, mask=True
    )
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == list(
        texts.values()
    )


def test_patterns_match_reference_on_fuzzed_text(spark, tagger):
    rng = random.Random(2)
    parts = [
        *"@@..._+- ()aé😀",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    rows = [(n, "".join(rng.choices(parts, k=60))) for n in range(1500)]
    expected = sort_rows((n, reference_spans(text)) for n, text in rows)
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_PATTERNS
    )
    assert collect_pattern_spans(spark, rows, tagger) == expected


def test_handles_edge_case_rows_and_empty_tables(spark, tagger, edge_rows):
    expected = sort_rows((row[0], reference_spans(row[1])) for row in edge_rows)
    assert collect_pattern_spans(spark, edge_rows, tagger) == expected


def test_scans_long_repetitive_text_in_linear_time(spark, tagger):
    runs = [
        "a" * 2_000_000,
        "7" * 2_000_000 + ".1.1.1",
        "1-" * 500_000,
        " @a.b" * 50_000,
    ]
    rows = [(n, f"{run} x@y.z") for n, run in enumerate(runs)]
    expected = [(n, [("email", len(text) - 5, len(text))]) for n, text in rows]
    assert collect_pattern_spans(spark, rows, tagger) == expected


def test_tagger_learns_custom_entity_type_and_ignores_invalid_labels(spark):
    schema = f"text string, spans array<struct<{SPAN_FIELDS}>>"
    rows = [(f"badge K/{n} is lost", [("badge", 6, 11)]) for n in range(100, 130)]
    invalid_rows = [
        (None, None),
        ("", [("badge", 3, 99)]),
        ("so it is", [None, (None, 0, 2)]),
    ]
    custom_tagger = train_tagger(spark.createDataFrame(rows + invalid_rows, schema))
    assert list(custom_tagger.spans(["", "where Z/977 is kept"])) == [
        (1, "badge", 6, 11)
    ]
    assert not list(
        train_tagger(spark.createDataFrame([], schema)).spans(["Z/977", ""])
    )


def test_query_hashes_pattern_spans_and_rarely_flags_clean_documents(spark, corpus_dir):
    texts = dict(
        table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    rows = personal_data_scan(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert set(spans) <= set(row.spans.split(","))
    assert np.mean([bool(row.spans) for row in rows if not any(row[1:5])]) < 0.01
