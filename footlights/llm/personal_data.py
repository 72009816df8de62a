"""Detect and mask personal data (PII).

Regexes with validation detect email addresses, IP addresses, card numbers and international phone
numbers. A word-shape tagger adds what they miss, such as national phone numbers and obfuscated
addresses. Both run map-side, so no shuffle is needed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from footlights.llm.shape_tagger import SPAN_FIELDS, ShapeTagger
from footlights.llm.texts import as_bytes, rebatch_by_bytes, select_id_and_text

_BATCH_BYTES = 1 << 20
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)

# The patterns are written to run in linear time on any input.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each domain and its local part, without overlapping the previous address."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            yield start, (cursor := domain.end())


def _find_valid_spans(
    pattern: re.Pattern, is_valid: Callable[[str], bool], text: str
) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


PATTERNS = {
    "email": _find_email_spans,
    "ip": partial(_find_valid_spans, _IP_PATTERN, _is_ip),
    "card": partial(_find_valid_spans, _CARD_PATTERN, _is_card),
    "phone": partial(_find_valid_spans, _PHONE_PATTERN, _is_phone),
}


def find_personal_data(
    docs: DataFrame, tagger: ShapeTagger, mask: bool = False
) -> DataFrame:
    """Return doc_id and `findings`, each with kind, start and end (in code points) and by_pattern.

    Findings are sorted by kind, those in PATTERNS first, and then by start. Pattern matches of
    different kinds may overlap; tagger spans that overlap a pattern match are dropped. If `mask` is
    set, a `text` column is added with each detected range replaced by <KIND>.

    Each input row produces one output row, including duplicates and rows with a null id. Null and
    empty texts have no findings, and long texts are not truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tagger))
    schema = f"doc_id long, findings array<struct<{SPAN_FIELDS}, by_pattern: boolean>>"
    scan = partial(_scan_batches, tagger_broadcast, mask)
    return select_id_and_text(docs).mapInArrow(
        scan, f"{schema}, text string" if mask else schema
    )


def _scan_batches(
    shared: Broadcast, mask: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tagger = ShapeTagger(**shared.value)
    kinds = [*PATTERNS, *tagger.kinds]
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        texts = [data.decode(errors="replace") for data in as_bytes(batch["text"])]
        tagger_spans = [[] for _ in texts]
        for text_index, *span in tagger.spans(texts):
            tagger_spans[text_index].append(span)
        findings = [
            _collect_findings(*pair, kinds)
            for pair in zip(texts, tagger_spans, strict=True)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "findings": pa.array(findings, pa.list_(_FINDING_TYPE)),
        }
        if mask:
            columns["text"] = pa.array(
                map(_mask_findings, texts, findings), pa.string()
            )
        yield pa.record_batch(columns)


def _collect_findings(
    text: str, tagger_spans: list[list], kinds: list[str]
) -> list[tuple]:
    findings = [
        (kind, *span, True)
        for kind, find_spans in PATTERNS.items()
        for span in find_spans(text)
    ]
    if tagger_spans:
        covered = bytearray(len(text))
        for _, start, end, _ in findings:
            covered[start:end] = b"\1" * (end - start)
        findings += [
            (kind, lo, hi, False)
            for kind, lo, hi in tagger_spans
            if not any(covered[lo:hi])
        ]
        findings.sort(key=lambda finding: (kinds.index(finding[0]), finding[1]))
    return findings


def _mask_findings(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(findings, key=lambda finding: finding[1]):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
