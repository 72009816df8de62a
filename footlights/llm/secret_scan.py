"""Incremental secret scanning across all text versions, scanning each distinct blob only once.

Texts are content-addressed by SHA-256. A ledger stores one row per scanned (blob, rule version)
pair, including those with no findings. Each run uses the hashes alone to identify pairs missing
from the ledger, scans and appends them, and joins the findings back to every row with that blob.
The ledger stores offsets, never the secrets themselves. All logic uses native column expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footlights.llm.scratch import ScratchDirectory, stored
from footlights.operators.frames import constant_rows
from footlights.operators.joins import lookup
from footlights.session import scratch_dir
from footlights.sources.folders import list_dir

LEDGER_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping matches are reported as findings.

    A match is dropped if capture group `secret_group` is shorter than `min_length`. The pattern
    must not match the empty string.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule, so that editing it triggers a rescan of existing blobs."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Password and token assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus private key headers, signed JWTs, and passwords embedded in URLs.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "link_password", r"://[^\s/:@]++:([^\s/@]++)@", secret_group=1, min_length=6
    ),
)


def find_secrets(
    versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `path_columns` and a `findings` array of (kind, start, end) for each row of `versions`.

    Offsets are zero-based, end-exclusive and measured in code points. Findings are sorted by start,
    then by rule order. If `ledger_dir` is omitted, a new ledger is created in shared storage.

    Null and empty texts have no findings, and long texts are scanned in full. Duplicate rows and
    rows with a null path each get their findings. Other columns are ignored, and empty input
    returns no rows. An interrupted run is safe to retry.
    """
    spark = versions.sparkSession
    ledger_dir = ledger_dir or scratch_dir(spark, "secret-ledger")
    paths = stored(
        versions.select(F.struct(*path_columns).alias("path"), _blob_hash()),
        "blob-paths",
    )
    with ScratchDirectory(spark, "secret-scan") as scratch:
        unscanned = scratch.keep(
            find_unscanned_blobs(paths, read_ledger(spark, ledger_dir), rules)
        )
        if not unscanned.isEmpty():
            scan_blobs(versions, unscanned, rules).write.mode("append").parquet(
                ledger_dir
            )
    joined = lookup(
        paths,
        _aggregate_findings_by_blob(read_ledger(spark, ledger_dir), rules),
        "blob",
    )
    return joined.select("path.*", F.coalesce("findings", F.array()).alias("findings"))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the scanned (blob, rule version) pairs and their matched spans."""
    if not list_dir(spark, ledger_dir):
        return constant_rows(spark, LEDGER_SCHEMA, [])
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def find_unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each `blob` in `paths` that still needs scanning, with its pending rule versions in `due`."""
    scanned = ledger.groupBy("blob").agg(F.collect_set("rule_version").alias("seen"))
    pending_rules = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    blobs = paths.select("blob").distinct().join(scanned, "blob", "left")
    return blobs.select("blob", pending_rules.alias("due")).filter(F.size("due") > 0)


def scan_blobs(
    versions: DataFrame, unscanned: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Scan the pending texts in `versions` and return the new ledger rows.

    `unscanned` is the materialised result of `find_unscanned_blobs`.
    """

    def apply_rule(rule: SecretRule) -> Column:
        is_pending = F.array_contains("due", rule.version)
        matches = _match_lengths(F.col("text"), rule).alias("matches")
        return F.when(
            is_pending, F.struct(F.lit(rule.version).alias("rule_version"), matches)
        )

    # If `unscanned` is small enough to broadcast, Spark pushes the semi-join down to the scan and
    # no other text is shuffled. Otherwise blobs are deduplicated first, which avoids join skew.
    scans = (
        versions.select(_blob_hash(), _text_or_empty().alias("text"))
        .dropDuplicates(["blob"])
        .join(unscanned.select("blob"), "blob", "left_semi")
        .join(unscanned, "blob")
        .select("blob", F.inline_outer(F.array(*map(apply_rule, rules))))
        .filter("rule_version IS NOT NULL")
    )
    # Spark has no function for the offsets of all matches, so use a running sum of lengths.
    exploded_matches = F.posexplode_outer("matches").alias("nth", "hit")
    matches = scans.select("blob", "rule_version", exploded_matches)
    running_window = Window.partitionBy("blob", "rule_version").orderBy("nth")
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("hit.gap") + F.col("hit.whole")).over(running_window)
    )
    span = F.struct((F.col("end") - F.col("hit.whole")).alias("start"), "end")
    spans = F.sort_array(F.collect_list(F.when(F.col("hit.passes"), span)))
    return with_offsets.groupBy("blob", "rule_version").agg(spans.alias("spans"))


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _blob_hash() -> Column:
    # Make the hash non-nullable; otherwise each join would rehash every text for its null check.
    return F.coalesce(F.unhex(F.sha2(_text_or_empty(), 256)), F.lit(b"")).alias("blob")


def _match_lengths(text: Column, rule: SecretRule) -> Column:
    """Return each match's gap from the previous match, its length, and whether it is a finding."""
    pattern = F.lit(rule.pattern)
    secrets = F.regexp_extract_all(text, pattern, rule.secret_group)
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, 0), F.length).alias("whole"),
        F.transform(secrets, lambda secret: F.length(secret) >= rule.min_length).alias(
            "passes"
        ),
    )
    return F.when(F.regexp_like(text, pattern), lengths)


def _aggregate_findings_by_blob(
    ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])
    spans = ledger.select(
        "blob", rule_position.alias("rule_no"), F.inline("spans")
    ).filter("rule_no > 0")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule_no", "end")))

    def to_finding(span: Column) -> Column:
        kind = kinds[span["rule_no"] - 1]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return spans.groupBy("blob").agg(
        F.transform(sorted_spans, to_finding).alias("findings")
    )
