"""Test secret scanning against Python's regular expressions. All credentials are synthetic."""

import hashlib
import random
import re

from footlights.llm.queries import secret_scan, table
from footlights.llm.scratch import stored
from footlights.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    read_ledger,
    scan_blobs,
    find_unscanned_blobs,
)
from tests.llm.corpora import create_documents_df, sort_rows
from tests.support import get_query_plan

# Synthetic test credentials; none of them grants access to anything.
ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
TEXTS = [
    f'😀 PassWord = "not-a-real-one" and {ACCESS}, {ACCESS[:15]}',
    f"token={HEX}\n{HEX[:31]} x{HEX}00",
    "token=secret: abcdefghij api_key':'12345678' apikey=1234567 paſſword=12345678",
    "-----BEGIN TEST PRIVATE KEY----- db://user:made-up@host",
    "eyJexample0.eyJexample1.signature-example-0",
    f"{ACCESS} " * 3000,
]


def brute_force(text, rules=RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def base_spans(text):
    """Return reference spans for the base rules: match greedily, then filter by minimum length."""
    key_pattern = "(?i)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def findings(df):
    return sort_rows((row[0], list(map(tuple, row.findings))) for row in df.collect())


def test_spans_use_code_point_offsets_and_rejected_matches_consume_input(spark):
    actual = dict(findings(find_secrets(create_documents_df(spark, enumerate(TEXTS)))))
    assert actual[0] == [("assign", 2, 28), ("access", 34, 54)]
    assert actual[2] == [("assign", 25, 43)]
    assert actual == dict(enumerate(map(brute_force, TEXTS)))
    assert {kind for spans in actual.values() for kind, *_ in spans} == {
        r.kind for r in RULES
    }


def test_base_rules_match_reference_on_fuzzed_text(spark):
    rng = random.Random(3)
    parts = [
        "TOKEN",
        "apikey",
        "AKIA",
        "EXAMPLE0",
        HEX[:16],
        HEX[:15],
        *" =:'\"é😀\nZ0",
    ]
    texts = [*TEXTS, *("".join(rng.choices(parts, k=60)) for _ in range(300))]
    result_df = find_secrets(
        create_documents_df(spark, enumerate(texts)), rules=BASE_RULES
    )
    assert dict(findings(result_df)) == dict(enumerate(map(base_spans, texts)))


def test_handles_edge_case_rows_and_empty_tables(spark, edge_rows):
    rows = [(doc_id, text and f"{text} {HEX}") for doc_id, text, _ in edge_rows]
    expected = sort_rows((doc_id, brute_force(text)) for doc_id, text in rows)
    assert findings(find_secrets(create_documents_df(spark, rows))) == expected


def test_only_new_blobs_and_new_rule_versions_are_scanned(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    texts = [TEXTS[0], TEXTS[1], TEXTS[0]]

    def scan_and_count_ledger_rows(texts, rules):
        actual = findings(
            find_secrets(
                create_documents_df(spark, enumerate(texts)), ledger_path, rules
            )
        )
        assert actual == sort_rows(
            (n, brute_force(text, rules)) for n, text in enumerate(texts)
        )
        return read_ledger(spark, ledger_path).count()

    assert scan_and_count_ledger_rows(texts, BASE_RULES) == 2 * 3
    assert scan_and_count_ledger_rows(texts, BASE_RULES) == 2 * 3
    assert scan_and_count_ledger_rows([*texts, TEXTS[2]], BASE_RULES) == 3 * 3
    stricter_rules = (*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{34,}"))
    assert scan_and_count_ledger_rows(texts, stricter_rules) == 3 * 3 + 2


def test_incremental_scan_shuffles_only_new_texts(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    docs = create_documents_df(spark, enumerate(TEXTS))
    find_secrets(docs.where("doc_id > 0"), ledger_path)
    blobs = docs.selectExpr("unhex(sha2(text, 256)) AS blob")
    unscanned_df = stored(
        find_unscanned_blobs(blobs, read_ledger(spark, ledger_path), RULES), "unseen"
    )
    new_blob = hashlib.sha256(TEXTS[0].encode()).digest()
    assert sort_rows(unscanned_df.collect()) == [
        (new_blob, [rule.version for rule in RULES])
    ]
    # The plan is printed with the final operator first and the scans last.
    plan = get_query_plan(scan_blobs(docs, unscanned_df, RULES)).split("\n\n")[0]
    assert plan.rindex("Aggregate") < plan.index("BroadcastHashJoin LeftSemi")


def test_query_hashes_base_spans_without_python_udfs(spark, corpus_dir):
    def build_expected_row(doc):
        spans = base_spans(doc.text)
        counts = (sum(kind == rule.kind for kind, *_ in spans) for rule in BASE_RULES)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )

    result_df = secret_scan(spark, corpus_dir)
    docs = table(spark, corpus_dir, "documents")
    assert sort_rows(result_df.drop("spans").collect()) == sort_rows(
        map(build_expected_row, docs.collect())
    )
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df))
