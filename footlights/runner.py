"""Scheduler entry point for running jobs by name."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.catalog import JOBS
from footlights.clock import DEFAULT_NOW
from footlights.functions.times import timestamp_ntz_lit
from footlights.operators.versions import filter_new_keys
from footlights.plans.monitoring.alerts import FAILED_JOB, raise_alerts
from footlights.session import scratch_dir
from footlights.warehouse import JOB_RUNS, Warehouse, job_run
from footlights.warehouse.runs import FAILURE_STATUSES

log = logging.getLogger(__name__)

# Ingest both CDC feeds, refresh the live marts from the ingested data, then rebuild the last two
# days of the daily marts.
REFRESH_CYCLE = (
    "order_cdc_ingest",
    "ads_cdc_ingest",
    "refresh_sales_mart",
    "refresh_ads_mart",
    "rebuild_sales_mart",
    "rebuild_ads_mart",
)
SCHEDULED_OPTIONS = {
    "refresh_sales_mart": {"staged": True},
    "refresh_ads_mart": {"staged": True},
    "rebuild_sales_mart": {"days": 2},
    "rebuild_ads_mart": {"days": 2},
}


def _alert_on_failures(warehouse: Warehouse, runs: DataFrame, now: datetime) -> None:
    failed_runs = runs.filter(F.col("status").isin(*FAILURE_STATUSES))
    if not failed_runs.isEmpty():
        raise_alerts(
            warehouse,
            failed_runs,
            now,
            alert_type=F.lit(FAILED_JOB),
            subject=F.col("run_id"),
            severity=F.lit("critical"),
            message=F.format_string("job %s failed", "job"),
        )


def scheduled_job_runner(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    jobs: Sequence[str] = REFRESH_CYCLE,
    options: Mapping[str, Mapping[str, object]] = SCHEDULED_OPTIONS,
) -> DataFrame:
    """Run the named jobs in order, raise an alert for each failure, and return their run records.

    A failed job does not stop later jobs: its tables are left unchanged, so they run against the
    last good data. Unknown job names and options are rejected before any job runs.
    """
    if unknown_jobs := [name for name in jobs if name not in JOBS]:
        raise ValueError(f"unknown jobs {unknown_jobs}; choose from {', '.join(JOBS)}")
    warehouse = Warehouse(spark, output_dir or scratch_dir(spark, "scheduled_jobs"))
    job_args = (spark, input_dir, warehouse.root)
    for name in jobs:
        signature(JOBS[name]).bind(*job_args, now=now, **options.get(name, {}))

    # A DataFrame's file listing is fixed when it is created, so this excludes the runs below.
    previous_runs = warehouse.read(JOB_RUNS)

    def get_new_runs() -> DataFrame:
        in_cycle = F.col("job").isin(*jobs) & (
            F.col("started_at") == timestamp_ntz_lit(now)
        )
        return filter_new_keys(
            warehouse.read(JOB_RUNS).filter(in_cycle), previous_runs, JOB_RUNS.key
        )

    for name in jobs:
        try:
            JOBS[name](*job_args, now=now, **options.get(name, {}))
        except Exception as error:
            log.exception("job %s failed", name)
            if get_new_runs().filter(F.col("job") == name).isEmpty():
                with job_run(name, spark, warehouse.root, now) as run:
                    run.fail(f"could not start: {error}")
    runs = get_new_runs()
    _alert_on_failures(warehouse, runs, now)
    return runs.select("job", "started_at", "status", "rows_processed", "message")
