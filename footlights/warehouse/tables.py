"""Table definitions: schema, key, version ordering and partitioning."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footlights.operators.versions import (
    earliest_by,
    latest_by,
    filter_new_keys,
    null_safe_join_condition,
)

# True on tombstones: rows that mark a key or a whole partition as deleted. Readers skip them.
DELETED = "_deleted"
# In a revised table, the zero-based revision number of a row's key.
REVISION = "_revision"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, clustering and sort order.

    Attributes:
        source: The table column that the partition value is derived from.
        name: The partition column.
        type: The partition column's type.
        expression: SQL that computes the partition column from `source`.
        cluster: SQL for a clustering key within a partition. Rows sharing it are written together.
        period: The partition granularity of a time-based layout.
        then_by: Additional sort columns within a file, after `source`, for data skipping.
    """

    source: str
    name: str
    type: str
    expression: str
    cluster: str | None = None
    period: Literal["day", "month"] | None = None
    then_by: tuple[str, ...] = ()

    def partition_of(self, day: date) -> str:
        """Return the partition value for `day`. Requires a time-based layout."""
        if self.period is None:
            raise ValueError(
                f"a table that is split by {self.name} cannot be addressed by day"
            )
        return (day.replace(day=1) if self.period == "month" else day).isoformat()


def by_day(column: str) -> Layout:
    """Partition by a date column."""
    return Layout(column, column, "date", column, period="day")


def by_load_day(column: str, partition_col: str = "load_day") -> Layout:
    """Partition by the date of a timestamp column."""
    return Layout(
        column, partition_col, "date", f"CAST({column} AS date)", period="day"
    )


def by_month(column: str, *then_by: str) -> Layout:
    """Partition by the month of a date or timestamp column, clustering files by day."""
    date_expr = f"CAST({column} AS date)"
    expression = f"trunc({date_expr}, 'month')"
    return Layout(column, "month", "date", expression, date_expr, "month", then_by)


def by_value(column: str) -> Layout:
    """Partition by a low-cardinality string column whose values are path-safe."""
    return Layout(column, column, "string", column)


def by_hash(column: str, num_buckets: int = 8) -> Layout:
    """Hash-partition into a fixed number of buckets, for keys without a date."""
    return Layout(
        column, "bucket", "bigint", f"pmod(xxhash64({column}), {num_buckets})"
    )


def by_id_block(column: str, block_size: int = 2**24, num_blocks: int = 256) -> Layout:
    """Partition by ID range so that a batch of recent IDs touches only a few partitions."""
    expression = f"pmod({column} div {block_size}, {num_blocks})"
    return Layout(
        column, "block", "bigint", expression, f"{column} div {block_size // 16}"
    )


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table.

    Attributes:
        name: The table's directory name within the warehouse.
        columns: The schema exposed to readers, as a DDL string.
        layout: The partitioning. Unless the table is `versioned`, a key must stay in one partition.
        key: The columns that identify a row.
        version: The columns that order the versions of a key.
        lineage: Additional stored columns, such as a row's source, as a DDL string.
        first_wins: Whether the lowest version takes precedence instead of the highest.
        versioned: Whether the table is merge-on-read: upserts append and readers resolve versions.
            Otherwise, upserts rewrite the affected partitions and reads are plain scans.
        identity: In a versioned table whose rows can change date, the key without the date column.
        revised: For derived rows, which have no version to order them by. Upserts and replacements
            append only the changed rows, and readers select the latest revision of each key.
    """

    name: str
    columns: str
    layout: Layout
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    lineage: str = ""
    first_wins: bool = False
    versioned: bool = False
    identity: tuple[str, ...] = ()
    revised: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The schema exposed to readers."""
        return StructType.fromDDL(self.columns)

    @cached_property
    def stored_schema(self) -> StructType:
        """The storage schema, excluding any derived partition column."""
        parts = (
            self.columns,
            self.lineage,
            f"{DELETED} boolean",
            self.revised and f"{REVISION} int",
        )
        return StructType.fromDDL(", ".join(filter(None, parts)))

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the storage schema, dropping all other columns, such as personal data."""
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        if self.revised:
            df = df.withColumn(REVISION, F.lit(0))
        return _cast_to_schema(df, self.stored_schema)

    def as_read(self, df: DataFrame) -> DataFrame:
        """Filter out tombstones and cast to the schema exposed to readers."""
        live_df = df.filter(f"NOT {DELETED}") if DELETED in df.columns else df
        return _cast_to_schema(live_df, self.schema)

    def one_per_key(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the highest-precedence version.

        Without version columns, rows that share a key are assumed to be identical.
        """
        if not self.version:
            return df.dropDuplicates(list(self.key))
        return (earliest_by if self.first_wins else latest_by)(
            df, self.key, self.version
        )

    def standing(self, stored_df: DataFrame) -> DataFrame:
        """Return the current stored row for each key, which may be a tombstone."""
        if self.revised:
            return latest_by(stored_df, self.key, [REVISION])
        if self.identity:
            # Deduplicate a moved row even if its previous date has no tombstone yet.
            return latest_by(
                stored_df, self.identity, [*self.version, f"NOT {DELETED}"]
            )
        return self.one_per_key(stored_df) if self.versioned else stored_df

    def revisions(
        self, current_df: DataFrame, new_df: DataFrame, delete_others: bool
    ) -> DataFrame:
        """Return the next revision of each key that is new or changed in `new_df`.

        With `delete_others`, also return tombstones for live keys missing from `new_df`.
        """
        join_type = "full" if delete_others else "right"
        joined_df = current_df.alias("old").join(
            new_df.alias("new"),
            null_safe_join_condition("old", "new", self.key),
            join_type,
        )
        value_cols = new_df.drop(*self.key, DELETED, REVISION).columns
        is_removed = F.when(F.isnull(f"new.{DELETED}"), ~F.col(f"old.{DELETED}"))
        is_changed = is_removed.otherwise(
            ~null_safe_join_condition("old", "new", [*value_cols, DELETED])
        )
        return joined_df.filter(is_changed).selectExpr(
            *(f"coalesce(new.{name}, old.{name}) AS {name}" for name in self.key),
            *(f"new.{name}" for name in value_cols),
            f"coalesce(new.{DELETED}, true) AS {DELETED}",
            f"coalesce(old.{REVISION} + 1, 0) AS {REVISION}",
        )

    def unbeaten(
        self, df: DataFrame, other_df: DataFrame, ties_lose: bool
    ) -> DataFrame:
        """Return the rows of `df` not superseded by a version of the same key in `other_df`.

        With `ties_lose`, an equal version also supersedes a row.
        """
        if not self.version:
            return filter_new_keys(df, other_df, self.key) if ties_lose else df
        version, other_version = (
            F.struct(*(f"{side}.{c}" for c in self.version))
            for side in ("own", "rival")
        )
        lhs, rhs = (
            (other_version, version) if self.first_wins else (version, other_version)
        )
        is_superseded = lhs <= rhs if ties_lose else lhs < rhs
        join_condition = (
            null_safe_join_condition("own", "rival", self.key) & is_superseded
        )
        return df.alias("own").join(
            other_df.alias("rival"), join_condition, "left_anti"
        )

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Return the rows a reader would see after upserting `versions_df` into an empty table."""
        return self.as_read(self.one_per_key(versions_df))


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    # Return the same DataFrame if its schema already matches, so that its cache is reused.
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )
