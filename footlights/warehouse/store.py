"""Read and write warehouse tables with Spark's Parquet reader and writer.

Every write is an append or a dynamic partition overwrite. Spark commits both only after all tasks
have succeeded, so lost executors and failed tasks leave a table unchanged, and every method except
`append` is idempotent. Overwrites of different partitions may run concurrently; otherwise, a table
supports only one writer at a time.

If the application crashes while Spark is committing files, a partial write may be visible. Writes
to versioned and revised tables are append-only, so each key is then in either its old or new state.
"""

from __future__ import annotations

import secrets
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footlights.functions.times import timestamp_ntz_lit, is_on_dates, is_between_dates
from footlights.operators.frames import constant_rows, union_by_name
from footlights.operators.versions import filter_new_keys
from footlights.session import cached
from footlights.sources import folders
from footlights.warehouse.tables import DELETED, Layout, Table


class Warehouse:
    """A root directory with one partitioned Parquet table per subdirectory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.rows_written: Counter[str] = Counter()

    def path(self, table: Table) -> str:
        """Return the path of the table's directory."""
        return f"{self.root}/{table.name}"

    def holds(self, table: Table) -> bool:
        """Return whether any rows have ever been written to the table."""
        return bool(self._partitions(table))

    def read(
        self,
        table: Table,
        days: Iterable[date] | None = None,
        lineage: bool = False,
        first_day: date | None = None,
    ) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        `days` and `first_day` filter the rows by date and prune the partitions that are read.
        """
        current_df = table.standing(self.stored(table, days, first_day))
        return (
            current_df.filter(f"NOT {DELETED}")
            if lineage
            else table.as_read(current_df)
        )

    def stored(
        self,
        table: Table,
        days: Iterable[date] | None = None,
        first_day: date | None = None,
    ) -> DataFrame:
        """Return the raw stored rows, including lineage columns, tombstones and older versions."""
        partitions, predicate = self._partitions(table), is_between_dates(
            table.layout.source, first_day
        )
        if first_day is not None:
            first_partition = table.layout.partition_of(first_day)
            partitions = {name for name in partitions if name >= first_partition}
        if days is not None:
            days = list(days)
            partitions &= _partitions_for_days(table, days)
            predicate &= is_on_dates(table.layout.source, days)
        return self._scan(table, partitions).filter(predicate)

    def stored_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the stored rows, pruned to the partitions and `layout.source` range of `df`."""
        layout = table.layout
        source_col = F.col(layout.source)
        partitions, lower, upper = df.select(
            F.collect_set(F.expr(layout.expression).cast("string")),
            F.min(source_col).cast("string"),
            F.max(source_col).cast("string"),
        ).first()
        data_type = df.schema[layout.source].dataType
        in_range = source_col.between(
            F.lit(lower).cast(data_type), F.lit(upper).cast(data_type)
        )
        return self._scan(table, set(partitions) & self._partitions(table)).filter(
            in_range
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append all rows without deduplicating."""
        self._write(table, table.as_stored(df), "append")

    def append_new(self, table: Table, df: DataFrame, unique: bool = False) -> None:
        """Insert one row for each key not yet in the table. Existing rows are never updated.

        Set `unique` if `df` is known to have no duplicate keys, which avoids a shuffle.
        """
        batch_df = (
            table.as_stored(df) if unique else table.one_per_key(table.as_stored(df))
        )
        if not self.holds(table):
            self._write(table, batch_df, "append")
            return
        with cached(batch_df):
            self._write(
                table,
                filter_new_keys(batch_df, self.stored_near(table, batch_df), table.key),
                "append",
            )

    def upsert(self, table: Table, df: DataFrame, unique: bool = False) -> None:
        """Merge rows by key, keeping the highest-precedence version regardless of arrival order.

        Set `unique` if `df` is known to have no duplicate keys, which avoids a shuffle.
        """
        batch_df = (
            table.as_stored(df) if unique else table.one_per_key(table.as_stored(df))
        )
        if not self.holds(table):
            self._write(
                table,
                batch_df,
                "append" if table.versioned or table.revised else "overwrite",
            )
            return
        with cached(batch_df):
            if table.versioned:
                self._append_versions(table, batch_df)
            elif table.revised:
                current_df = table.standing(self.stored_near(table, batch_df))
                updates_df = table.unbeaten(batch_df, current_df, ties_lose=False)
                self._write(
                    table,
                    table.revisions(current_df, updates_df, delete_others=False),
                    "append",
                )
            else:
                stored_df = self._scan(
                    table,
                    _partitions_for_rows(table, batch_df) & self._partitions(table),
                )
                retained_df = table.unbeaten(stored_df, batch_df, ties_lose=True)
                updates_df = table.unbeaten(batch_df, stored_df, ties_lose=False)
                self._write(table, retained_df.unionByName(updates_df), "overwrite")

    def replace(
        self, table: Table, df: DataFrame, days: Iterable[date] | None = None
    ) -> None:
        """Replace the given days (by default, the whole table) with `df`, preserving other days."""
        df = table.as_stored(df)
        partitions = self._partitions(table)
        replace_where = F.lit(True)
        if days is not None:
            days = list(days)
            partitions &= _partitions_for_days(table, days)
            replace_where = is_on_dates(table.layout.source, days)
            df = df.filter(replace_where)
        if table.revised:
            if partitions:
                current_df = table.standing(
                    self._scan(table, partitions).filter(replace_where)
                )
                df = table.revisions(current_df, df, delete_others=True)
            self._write(table, df, "append")
            return
        if days is not None and partitions and table.layout.name != table.layout.source:
            df = df.unionByName(self._scan(table, partitions).filter(~replace_where))
        self._overwrite(table, df, partitions)

    def compact(self, table: Table) -> None:
        """Rewrite a versioned or revised table, keeping only the current row for each key."""
        versions_df = self.stored(table).filter(F.isnotnull(table.layout.source))
        current_df = (
            table.standing(versions_df)
            if table.revised
            else table.one_per_key(versions_df)
        )
        self._overwrite(table, current_df, self._partitions(table))

    def expire(self, table: Table, cutoff: datetime) -> int:
        """Delete the rows whose `layout.source` is at or before `cutoff` and return their count."""
        is_expired = F.col(table.layout.source) <= timestamp_ntz_lit(cutoff)
        candidates = {
            name
            for name in self._partitions(table)
            if name <= cutoff.date().isoformat()
        }
        partition = F.expr(table.layout.expression).cast("string")
        counts = dict(
            self._scan(table, candidates)
            .filter(is_expired)
            .groupBy(partition)
            .count()
            .collect()
        )
        if counts:
            self._overwrite(
                table, self._scan(table, set(counts)).filter(~is_expired), set(counts)
            )
        return sum(counts.values())

    def _append_versions(self, table: Table, batch_df: DataFrame) -> None:
        stored_df = self.stored_near(table, batch_df)
        tombstones_df = batch_df.filter(DELETED)
        batches = [batch_df]
        if table.identity and not tombstones_df.isEmpty():
            # Write tombstones last: a moved row must exist on its new date before the old is deleted.
            batches = [batch_df.filter(f"NOT {DELETED}"), tombstones_df]
        for df in batches:
            self._write(table, table.unbeaten(df, stored_df, ties_lose=True), "append")

    def _partitions(self, table: Table) -> set[str]:
        prefix = f"{table.layout.name}="
        names = folders.list_dir(self.spark, self.path(table))
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _scan(self, table: Table, partitions: set[str]) -> DataFrame:
        layout = table.layout
        schema = table.stored_schema
        path = self.path(table)
        if not partitions:
            return self.spark.range(0).select().to(schema)
        if layout.name not in schema.names:
            partition_schema = StructType.fromDDL(f"{layout.name} {layout.type}")
            schema = StructType([*schema, *partition_schema])
        reader = self.spark.read.schema(schema).option("basePath", path)
        df = reader.parquet(
            *(f"{path}/{layout.name}={name}" for name in sorted(partitions))
        )
        return df.select(*table.stored_schema.names)

    def _overwrite(self, table: Table, df: DataFrame, partitions: set[str]) -> None:
        # Dynamic overwrite skips partitions that receive no rows. Any partition that still has its
        # old files should therefore be empty, so overwrite it with a single tombstone.
        partition_col = table.layout.name
        old_files = set(self._scan(table, partitions).inputFiles())
        self._write(table, df, "overwrite")
        stale_files = old_files.intersection(self._scan(table, partitions).inputFiles())
        if stale_partitions := {
            path.split("/")[-2].removeprefix(f"{partition_col}=")
            for path in stale_files
        }:
            tombstones = [(partition, True) for partition in sorted(stale_partitions)]
            tombstones_df = constant_rows(
                self.spark, f"{partition_col} string, {DELETED} boolean", tombstones
            )
            tombstones_df = union_by_name(
                [self._scan(table, set()).drop(partition_col), tombstones_df]
            )
            num_tasks = min(
                len(stale_partitions), self.spark.sparkContext.defaultParallelism
            )
            self._save(table, tombstones_df.repartition(num_tasks), "overwrite")

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        layout, observation = table.layout, Observation()
        # Sorting lets readers skip row groups within a partition.
        sorted_df = (
            _repartition_for_write(
                df.withColumn(layout.name, F.expr(layout.expression)), layout
            )
            .observe(observation, F.count("*").alias("rows"))
            .sortWithinPartitions(layout.name, layout.source, *layout.then_by)
        )
        self._save(table, sorted_df, mode)
        self.rows_written[table.name] += observation.get["rows"]

    def _save(self, table: Table, df: DataFrame, mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        # With the default attempt ID, this write would also commit files staged by a crashed one.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(table.layout.name).parquet(self.path(table))


def _repartition_for_write(df: DataFrame, layout: Layout) -> DataFrame:
    """Repartition by the clustering key to co-locate rows that belong in the same file."""
    # Rebalancing splits skewed groups across tasks and coalesces small ones into fewer files.
    clustered_df = df.withColumn("_cluster", F.expr(layout.cluster or layout.name))
    return clustered_df.hint("rebalance", "_cluster").drop("_cluster")


def _partitions_for_days(table: Table, days: Iterable[date]) -> set[str]:
    return {table.layout.partition_of(day) for day in days}


def _partitions_for_rows(table: Table, df: DataFrame) -> set[str]:
    partitions = df.select(F.collect_set(F.expr(table.layout.expression))).first()[0]
    return set(map(str, partitions))
