from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footlights.operators.frames import constant_rows
from footlights.session import checkpoint_frame, scratch_dir
from footlights.warehouse import (
    DELETED,
    Table,
    Warehouse,
    by_day,
    by_hash,
    by_load_day,
    by_month,
    job_run,
)
from tests.inputs import at, jan
from tests.support import list_parquet_files, get_last_run, collect_sorted_tuples

NOTES = Table(
    "notes", "d date, k string, v int", by_month("d"), key=("d", "k"), version=("v",)
)
DECEMBER = date(2025, 12, 1)


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)


@pytest.fixture
def notes(spark):
    return lambda *rows: constant_rows(spark, NOTES.columns, rows)


def test_unwritten_table_reads_as_empty(warehouse, notes):
    warehouse.upsert(NOTES, notes())
    assert not warehouse.holds(NOTES)
    assert (
        warehouse.read(NOTES).dtypes == notes().dtypes
        and warehouse.read(NOTES).isEmpty()
    )


@pytest.mark.parametrize("versioned", [False, True])
def test_upsert_keeps_latest_version_and_preserves_other_partitions(
    warehouse, notes, versioned
):
    table = replace(NOTES, versioned=versioned)
    warehouse.upsert(
        table, notes((DECEMBER, "a", 1), (jan(1), "a", 5), (jan(2), None, 1))
    )
    december_files = list_parquet_files(f"{warehouse.path(table)}/month={DECEMBER}")
    for _ in range(2):
        warehouse.upsert(
            table, notes((jan(1), "a", 4), (jan(2), None, 2), (jan(2), None, 3))
        )
    assert collect_sorted_tuples(warehouse.read(table)) == [
        (DECEMBER, "a", 1),
        (jan(1), "a", 5),
        (jan(2), None, 3),
    ]
    assert warehouse.stored(table).count() == (4 if versioned else 3)
    assert december_files and december_files <= list_parquet_files(
        warehouse.path(table)
    )


def test_tombstone_supersedes_older_versions_after_compaction(warehouse, notes):
    table = replace(NOTES, layout=by_hash("k"), versioned=True)
    warehouse.upsert(table, notes((jan(1), "a", 1), (jan(1), "b", 1)))
    warehouse.upsert(table, notes((jan(1), "a", 3)).withColumn(DELETED, F.lit(True)))
    warehouse.compact(table)
    warehouse.upsert(table, notes((jan(1), "a", 2)))
    assert collect_sorted_tuples(warehouse.read(table), "k") == [("b",)]
    assert warehouse.stored(table).count() == 2


def test_append_new_does_not_update_existing_rows(warehouse, notes):
    table = replace(NOTES, first_wins=True)
    warehouse.append_new(table, notes((jan(1), "a", 5), (jan(1), "a", 6)))
    warehouse.append_new(table, notes((jan(1), "a", 1), (jan(1), "b", 1)))
    assert collect_sorted_tuples(warehouse.read(table), "k", "v") == [
        ("a", 5),
        ("b", 1),
    ]


@pytest.mark.parametrize(
    "layout", [by_day("d"), by_month("d")], ids=["by day", "by month"]
)
def test_replace_clears_target_days_without_rows_and_preserves_other_days(
    warehouse, notes, layout
):
    table = replace(NOTES, layout=layout)
    warehouse.replace(
        table, notes(*((day, "old", 1) for day in (DECEMBER, jan(1), jan(2), jan(3))))
    )
    replacement_df = notes((jan(2), "new", 1), (jan(3), "outside", 1))
    warehouse.replace(table, replacement_df, [DECEMBER, jan(1), jan(2)])
    assert collect_sorted_tuples(warehouse.read(table), "d", "k") == [
        (jan(2), "new"),
        (jan(3), "old"),
    ]
    warehouse.upsert(table, notes((DECEMBER, "back", 1)))
    assert collect_sorted_tuples(warehouse.read(table, [DECEMBER]), "k") == [("back",)]
    warehouse.replace(table, notes())
    assert warehouse.read(table).isEmpty()


def test_task_failure_during_write_leaves_table_unchanged(warehouse, notes):
    warehouse.replace(NOTES, notes((jan(1), "a", 1)))
    failing_df = notes((jan(1), "b", 1)).withColumn("v", F.raise_error("k"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace(NOTES, failing_df)
    assert collect_sorted_tuples(warehouse.read(NOTES), "k") == [("a",)]


def test_expire_purges_rows_even_from_partially_expired_partitions(spark, warehouse):
    table = Table("raw", "loaded timestamp_ntz", by_load_day("loaded"))
    load_times = [at(1), at(2, 11), at(2, 12), at(2, 13), at(2, 13), at(3)]
    warehouse.append(table, constant_rows(spark, table.columns, zip(load_times)))
    assert [warehouse.expire(table, at(2, 12)) for _ in range(2)] == [3, 0]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path(table)).dropna(), "loaded"
    ) == list(zip(load_times[3:]))


def test_run_log_records_row_count_and_counters(spark, output, notes):
    with job_run("load", spark, output, at(1)) as run:
        df = notes((jan(1), "a", 1), (jan(1), "b", 0)).withColumn(
            "accepted", F.col("v") > 0
        )
        run.warehouse.upsert(NOTES, run.accepted(df, "dropped"))
    record = get_last_run(spark, output)
    assert (record["status"], record["rows_processed"], record["dropped"]) == (
        "success",
        1,
        1,
    )


def test_rejects_are_counted_when_no_row_is_accepted(spark, output, notes):
    with job_run("load", spark, output, at(1)) as run:
        df = notes((jan(1), "a", 0), (jan(1), "b", 0)).withColumn(
            "accepted", F.col("v") > 0
        )
        run.warehouse.upsert(NOTES, run.accepted(df, "dropped"))
    assert get_last_run(spark, output)["dropped"] == 2


def test_failed_run_is_recorded_and_excluded_from_last_success(spark, output):
    with pytest.raises(KeyError), job_run("load", spark, output, at(1)):
        raise KeyError("it's broken")
    record = get_last_run(spark, output)
    assert record["status"] == "error" and "it's broken" in record["message"]
    for day, last_success in [(2, None), (2, None), (3, at(2))]:
        with job_run("load", spark, output, at(day)) as run:
            assert run.last_success() == last_success


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert scratch_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_uses_directory_configured_after_startup(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert checkpoint_frame(session.range(3)).count() == 3 and list(
        tmp_path.rglob("part-*")
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_revised_table_appends_only_changed_rows(warehouse, notes):
    table = replace(NOTES, version=(), revised=True)
    warehouse.replace(
        table, notes((DECEMBER, "a", 1), (jan(1), None, 5), (jan(2), "b", 5))
    )
    initial_files = list_parquet_files(warehouse.root)
    for _ in range(2):
        warehouse.replace(
            table, notes((jan(1), None, 5), (jan(1), "c", 1)), [jan(1), jan(2)]
        )
    assert warehouse.stored(table).count() == 5 and initial_files <= list_parquet_files(
        warehouse.root
    )
    warehouse.compact(table)
    warehouse.upsert(table, notes((jan(2), "b", 2), (jan(1), None, None)))
    assert collect_sorted_tuples(warehouse.read(table), "k", "v") == [
        (None, None),
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]


def test_files_staged_by_aborted_write_are_never_committed(warehouse, notes):
    staging_path = (
        f"{warehouse.path(NOTES)}/_temporary/0/task_0_0000_m_000000/month={DECEMBER}"
    )
    NOTES.as_stored(notes((DECEMBER, "ghost", 1))).write.parquet(staging_path)
    warehouse.append(NOTES, notes((jan(1), "a", 1)))
    assert collect_sorted_tuples(warehouse.read(NOTES), "k") == [("a",)]
