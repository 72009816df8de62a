"""Crash recovery check: interrupt the ticketing load mid-write and inspect what readers see.

The check uses a new warehouse in the shared checkpoint directory, so it can run against real input
and the cluster's actual file system before the load goes into production.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.operators.frames import constant_rows, union_by_name, union_with_label
from footlights.plans.ticketing.facts import SALES_DAILY
from footlights.plans.ticketing.full_load import TABLES, load_tables, ticketing_api_load
from footlights.session import scratch_dir
from footlights.sources.landing import Landing
from footlights.warehouse import Table, Warehouse, job_run

LAST_GOOD_LOAD = datetime(2025, 12, 1)


class SimulatedCrash(BaseException):
    """Simulates a killed process: bypasses exception handlers, so no run record is written."""


class CrashingWarehouse(Warehouse):
    """Commits only half the rows of the n-th write to a table, then crashes on every write."""

    def __init__(
        self, spark: SparkSession, root: str, table_name: str, write_no: int
    ) -> None:
        super().__init__(spark, root)
        self._table_name = table_name
        self._writes_left = write_no

    def _save(self, table: Table, rows: DataFrame, mode: str) -> None:
        if self._writes_left and table.name == self._table_name:
            self._writes_left -= 1
            if not self._writes_left:
                super()._save(table, rows.filter(F.hash(*table.key) % 2 == 0), mode)
        if not self._writes_left:
            raise SimulatedCrash
        super()._save(table, rows, mode)


def snapshot_visible_rows(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Eagerly materialise the `dataset`, `key` and `digest` of every row visible to readers."""

    def to_json_array(columns: Iterable[str]) -> Column:
        return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))

    def hash_rows(table: Table) -> DataFrame:
        key = to_json_array(table.identity or table.key)
        digest = F.xxhash64(to_json_array(table.schema.names))
        return warehouse.read(table).select(key.alias("key"), digest.alias("digest"))

    # Write to Parquet, as a checkpoint would compute every digest twice and serialise row by row.
    digests = union_with_label(
        "dataset", {table.name: hash_rows(table) for table in tables}
    )
    path = scratch_dir(warehouse.spark, "visible_rows")
    digests.write.parquet(path)
    return warehouse.spark.read.schema(digests.schema).parquet(path)


def summarise_update(
    before: DataFrame, during: DataFrame, after: DataFrame
) -> DataFrame:
    """Summarise an update per ticketing table from three `snapshot_visible_rows` results.

    A key present before and after the update counts as `survived` if it had exactly one row during
    the update, matching either the old or the new row.
    """
    snapshots = {"old": before, "meanwhile": during, "new": after}
    key_aggs = [f"count_if(state = '{name}') AS {name}_rows" for name in snapshots]
    key_aggs += [
        f"max(if(state = '{name}', digest, NULL)) AS {name}" for name in snapshots
    ]
    key_stats = (
        union_with_label("state", snapshots)
        .groupBy("dataset", "key")
        .agg(*map(F.expr, key_aggs))
    )
    all_datasets = constant_rows(
        before.sparkSession, "dataset string", [(t.name,) for t in TABLES]
    )
    dataset_aggs = (
        "coalesce(sum(old_rows), 0) AS rows_before",
        "coalesce(sum(new_rows), 0) AS rows_after",
        "count_if(old_rows = 0 AND new_rows > 0) AS added",
        "count_if(old_rows > 0 AND new_rows = 0) AS removed",
        "count_if(old <> new) AS changed",
        """count_if(old_rows > 0 AND new_rows > 0 AND meanwhile_rows = 1
            AND meanwhile IN (old, new)) AS survived""",
    )
    return (
        union_by_name([key_stats, all_datasets])
        .groupBy("dataset")
        .agg(*map(F.expr, dataset_aggs))
    )


def interrupted_load_recovery(
    spark: SparkSession,
    input_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    loaded_at: datetime = LAST_GOOD_LOAD,
    dies_in: str = SALES_DAILY.name,
    write_no: int = 1,
) -> DataFrame:
    """Crash an update of the ticketing tables mid-write, rerun it and summarise the changes.

    The tables are seeded with data that landed before `loaded_at`. The update crashes on its n-th
    write to the table `dies_in`. No data was lost if `survived` equals `rows_before - removed`.
    """
    warehouse = Warehouse(spark, scratch_dir(spark, "recovery_drill"))
    ticketing_api_load(
        spark, input_dir, warehouse.root, now=loaded_at, before=loaded_at
    )
    before_update = snapshot_visible_rows(warehouse, TABLES)
    with suppress(SimulatedCrash), job_run(
        "ticketing_api_load", spark, warehouse.root, now
    ) as run:
        run.warehouse = CrashingWarehouse(spark, warehouse.root, dies_in, write_no)
        load_tables(run, Landing(spark, input_dir))
        raise ValueError(
            f"the load has no write {write_no} to a table {dies_in} to die in"
        )
    after_crash = snapshot_visible_rows(warehouse, TABLES)
    ticketing_api_load(spark, input_dir, warehouse.root, now=now)
    return summarise_update(
        before_update, after_crash, snapshot_visible_rows(warehouse, TABLES)
    )
