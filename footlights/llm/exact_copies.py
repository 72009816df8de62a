"""Exact deduplication that resolves the most frequent texts without shuffling their rows.

Misra-Gries summaries find candidate heavy hitters, and an exact count verifies them. The row to
keep for each is broadcast, so their duplicates are resolved map-side. Only the remaining rows are
shuffled by digest, and no remaining digest accounts for more than 2 / (num_counters + 1) of all
rows. All logic uses native column expressions.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footlights.llm.scratch import stored

DEFAULT_NUM_COUNTERS = 4096

# Spark's summary of n rows overcounts by less than 3n / its size. With this many slots per
# counter, the error stays below half of the frequency threshold n / (num_counters + 1).
_SLOTS_PER_COUNTER = 6
# Match runs of whitespace, except single spaces, which need no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the whitespace-normalized text. Null is treated as empty."""
    non_null_text = F.coalesce(text.cast("string"), F.lit(""))
    return F.sha2(
        F.regexp_replace(non_null_text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def mark_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every row.

    Each duplicate group keeps exactly one row, the one with the lowest doc_id. Null ids sort last,
    and only one row is kept in a tie. Null texts equal empty ones, long texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    digests = _materialize_digests(docs)
    joined = _join_heavy_hitters(digests, find_heavy_hitters(digests, num_counters))
    heavy_hitter_rows = joined.filter("keep_row IS NOT NULL").withColumn(
        "kept", F.expr("row_no = keep_row")
    )
    group_window = _digest_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_rows = joined.filter("keep_row IS NULL").withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(_digest_window()) == 1,
        }
    )
    marked = heavy_hitter_rows.unionByName(remaining_rows)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all their columns unchanged."""
    heavy_hitters = find_heavy_hitters(_materialize_digests(docs), num_counters)
    candidates = _join_heavy_hitters(
        _compute_digests(docs, F.struct("*").alias("row")), heavy_hitters
    ).filter(~_is_heavy_hitter_duplicate())
    row_number = F.row_number().over(_digest_window())
    return candidates.withColumn("nth", row_number).filter("nth = 1").select("row.*")


def find_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return keep_id, keep_row and group_size for frequent duplicate digests.

    A digest qualifies if it accounts for more than 1 / (num_counters + 1) of the rows, so at most
    `num_counters` are returned. Digests at twice that threshold are never missed.
    """
    keyed = digests.withColumn("key", F.xxhash64("text_sha256"))
    candidates = keyed.join(
        F.broadcast(misra_gries(keyed, num_counters)), "key", "left_semi"
    )
    group_stats = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"),
        F.coalesce(F.min_by("row_no", "doc_id"), F.min("row_no")).alias("keep_row"),
        F.count("*").alias("group_size"),
    )
    threshold = max(1, digests.count() // (num_counters + 1))
    return stored(
        group_stats.filter(F.col("group_size") > threshold), "frequent-digests"
    )


def misra_gries(df: DataFrame, num_counters: int) -> DataFrame:
    """Return at most `num_counters` candidate heavy hitters from the `key` column.

    Every key that accounts for more than 2 / (num_counters + 1) of the rows is included.
    Each partition builds a Misra-Gries summary as it is read, so only summaries are shuffled. This
    uses Spark's `approx_top_k`, the variant of Anderson et al. (2017) that decrements all counters
    by their median. The summaries are then merged and pruned, as in Agarwal et al., "Mergeable
    Summaries" (2012). `tally` never exceeds the true count.
    """
    num_slots = _SLOTS_PER_COUNTER * (num_counters + 1)
    summaries = (
        df.select(F.spark_partition_id().alias("part"), "key")
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k(key, {num_slots}, {num_slots}) AS summary"),
            F.expr(f"count(*) DIV {2 * (num_counters + 1)} AS overcount"),
        )
        .select("overcount", F.inline("summary").alias("key", "estimate"))
        .filter("estimate > overcount")
    )
    merged = summaries.groupBy("key").agg(F.expr("sum(estimate - overcount) AS tally"))
    return merged.orderBy(F.desc("tally"), "key").limit(num_counters)


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return stored(
        _compute_digests(docs, F.monotonically_increasing_id().alias("row_no")),
        "digests",
    )


def _compute_digests(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    digest = text_digest(F.col("text")).alias("text_sha256")
    return docs.select(F.col("doc_id").cast("long"), digest, *extra_columns)


def _join_heavy_hitters(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    return digests.join(F.broadcast(heavy_hitters), "text_sha256", "left")


def _is_heavy_hitter_duplicate() -> Column:
    return F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )


def _digest_window() -> WindowSpec:
    return Window.partitionBy("text_sha256").orderBy(F.asc_nulls_last("doc_id"))
