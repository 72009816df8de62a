"""Tests that no rows are lost when a load crashes mid-write."""

from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from footlights.plans.ads.export import AD_STAGING, social_ads_export
from footlights.plans.marts.report_lines import REPORT_LINES, sales_reports_compaction
from footlights.plans.ticketing.full_load import TABLES
from footlights.plans.ticketing.inventory import INVENTORY_LATEST, INVENTORY_SNAPSHOTS
from footlights.plans.ticketing.orders import SALES
from footlights.plans.ticketing.recovery import (
    LAST_GOOD_LOAD,
    CrashingWarehouse,
    SimulatedCrash,
    interrupted_load_recovery,
    summarise_update,
)
from footlights.plans.uploads.mail import MAIL_SALES, mail_sales_ingest
from footlights.warehouse import Warehouse, job_run
from tests.inputs import (
    ad_fetch,
    at,
    jan,
    append_landing_rows,
    mail_part,
    order_copy,
    report_line,
)
from tests.messy_inputs import MessyInputs
from tests.support import (
    Definitions,
    computed_ahead,
    list_parquet_files,
    get_selected_params,
    collect_sorted_tuples,
)

CRASH_POINTS = {
    "moved sales": (SALES.name, 1),
    "their delete marks": (SALES.name, 2),
    "daily facts": ("sales_daily_fact", 1),
    "latest stock": (INVENTORY_LATEST.name, 1),
}


def rows_by_key(reference_db, table):
    if table is INVENTORY_LATEST:
        rows = reference_db.result(INVENTORY_SNAPSHOTS.name).order("snapshot_ts")
    else:
        rows = reference_db.result(table.name)
    key_columns = table.identity or table.key
    return {
        tuple(map(row.get, key_columns)): row
        for row in rows.to_arrow_table().to_pylist()
    }


@pytest.fixture(scope="module")
def drills(request, spark, tmp_path_factory):
    messy = MessyInputs(6).tables()
    tables = {
        name: messy[name]
        for name in ("ticket_orders", "event_catalog", "api_responses")
    }
    for n in range(10**6, 10**6 + 40):
        moved_order = order_copy(n, n, fetched_at=at(19))
        old_fields = {
            "copy_id": -n,
            "fetched_at": datetime(2025, 11, 5),
            "payed_at": "2025-11-05",
        }
        tables["ticket_orders"] += moved_order, moved_order | old_fields
    baseline = {
        n: [r for r in rows if r["fetched_at"] < LAST_GOOD_LOAD]
        for n, rows in tables.items()
    }
    landing_dirs = [
        append_landing_rows(tmp_path_factory.mktemp("landing"), **state)
        for state in (baseline, tables)
    ]

    reference_dbs = list(map(Definitions, landing_dirs))
    expected = []
    for table in TABLES:
        old, new = (rows_by_key(db, table) for db in reference_dbs)
        common_keys = old.keys() & new.keys()
        counts = (
            len(old),
            len(new),
            len(new) - len(common_keys),
            len(old) - len(common_keys),
        )
        expected.append(
            (
                table.name,
                *counts,
                sum(old[k] != new[k] for k in common_keys),
                len(common_keys),
            )
        )
    run_recovery = partial(interrupted_load_recovery, spark, landing_dirs[1])
    crash_points = {
        label: CRASH_POINTS[label] for label in get_selected_params(request, "death")
    }
    tasks = {
        label: partial(run_recovery, dies_in=name, write_no=n)
        for label, (name, n) in crash_points.items()
    }
    with computed_ahead(tasks) as futures:
        yield futures, sorted(expected)


@pytest.mark.parametrize("death", CRASH_POINTS)
def test_crash_loses_no_rows_and_rerun_completes_the_update(drills, death):
    futures, expected = drills
    assert collect_sorted_tuples(futures[death].result()) == expected


def mailed(version, days):
    lines = [
        "date;city;event_name;revenue",
        *(f"{jan(day)};Аск;Шоу;{version}" for day in days),
    ]
    return {
        "mail_contents": [mail_part(version, "\n".join(lines).encode(), "sales.csv")]
    }


def reported(version, days):
    lines = [
        report_line(100 * version + day, jan(day), revenue=Decimal(version))
        for day in days
    ]
    return {"sales_reports": lines}


def advertised(version, days):
    return {
        "ad_stats": [
            ad_fetch(version, 5, {str(jan(day)): f"0.0{version}" for day in days})
        ]
    }


@pytest.mark.parametrize(
    ("job", "table", "landed", "figure"),
    [
        (mail_sales_ingest, MAIL_SALES, mailed, "revenue"),
        (sales_reports_compaction, REPORT_LINES, reported, "revenue"),
        (social_ads_export, AD_STAGING, advertised, "spend_minor"),
    ],
    ids=["mail", "reports", "ads"],
)
def test_interrupted_restatement_leaves_each_day_at_old_or_new_version(
    spark, inputs, output, monkeypatch, job, table, landed, figure
):
    def read_daily_values():
        return collect_sorted_tuples(
            Warehouse(spark, output).read(table), table.layout.source, figure
        )

    job(spark, append_landing_rows(inputs, **landed(1, range(1, 19))), output)
    initial_files = list_parquet_files(f"{output}/{table.name}")
    append_landing_rows(inputs, **landed(2, range(7, 19)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crashing_warehouse = partial(
            CrashingWarehouse, table_name=table.name, write_no=1
        )
        patch.setattr("footlights.warehouse.runs.Warehouse", crashing_warehouse)
        job(spark, inputs, output)
    days, versions = zip(*read_daily_values())
    assert days == tuple(map(jan, range(1, 19))) and set(versions[6:]) == {1, 2}
    job(spark, inputs, output)
    assert read_daily_values() == [
        (jan(day), 1 if day < 7 else 2) for day in range(1, 19)
    ]
    assert initial_files <= list_parquet_files(output)


def test_lost_duplicated_and_partially_updated_rows_are_not_counted_as_intact(spark):
    def make_snapshot(*rows):
        schema = "dataset string, key string, digest bigint"
        return spark.createDataFrame([(SALES.name, *row) for row in rows], schema)

    old = make_snapshot(*zip("abcde", [1] * 5))
    new = make_snapshot(*zip("abcdf", [2] * 5))
    after_crash = make_snapshot(("a", 2), ("b", 1), ("b", 2), ("c", 3))
    assert (SALES.name, 5, 5, 1, 1, 4, 1) in collect_sorted_tuples(
        summarise_update(old, after_crash, new)
    )


def test_crashed_run_writes_no_run_record(spark, output):
    with pytest.raises(SimulatedCrash), job_run("load", spark, output, at(1)):
        raise SimulatedCrash
    assert not Path(output).exists()
