"""Deduplication and change detection for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the row with the highest version for each key, treating null as a regular key."""
    return _first_per_key(rows, key, [f"{name} DESC" for name in version])


def earliest_by(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest version for each key."""
    return _first_per_key(rows, key, version)


def _first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Spark also applies the one-row limit before the shuffle, so even a heavily skewed key shuffles
    # only one row per input partition. Only the first sort column gets a cheap prefix comparison,
    # so prepending a composite key's hash avoids most full comparisons.
    key_sql = ", ".join(key)
    partition_by = f"xxhash64({key_sql}), {key_sql}" if len(key) > 1 else key_sql
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order_by)})"
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_non_null(column: str, version: str) -> Column:
    """Build an aggregate that returns the column's non-null value with the highest version."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col(version)))


def null_safe_join_condition(
    left_alias: str, right_alias: str, key: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition between two aliased DataFrames."""
    return F.expr(
        " AND ".join(f"{left_alias}.{name} <=> {right_alias}.{name}" for name in key)
    )


def filter_new_keys(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing`, using a null-safe anti join."""
    return rows.alias("new").join(
        existing.alias("known"),
        null_safe_join_condition("new", "known", key),
        "left_anti",
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], deleted_col: str
) -> DataFrame:
    """Return the inserts, updates and deletes from `old` to `new`; `deleted_col` flags deletes."""
    value_cols = [name for name in new.columns if name not in key]
    joined = old.alias("old").join(
        new.withColumn(deleted_col, F.lit(False)).alias("new"),
        null_safe_join_condition("old", "new", key),
        "full",
    )
    return joined.filter(
        F.isnull(deleted_col) | ~null_safe_join_condition("old", "new", new.columns)
    ).select(
        *(F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in key),
        *(f"new.{name}" for name in value_cols),
        F.isnull(deleted_col).alias(deleted_col),
    )
