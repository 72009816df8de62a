"""Reports on job health, durations and failures, built from the run log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, days_ago, start_of_day
from footlights.functions import json_values as J
from footlights.functions.numbers import ratio
from footlights.functions.text import or_default
from footlights.functions.times import timestamp_ntz_lit, seconds_between
from footlights.operators.joins import lookup
from footlights.operators.ranking import top_n
from footlights.plans.datasets import Datasets
from footlights.warehouse.runs import FAILURE_STATUSES, SUCCESS_STATUSES

# Maximum time since the latest run started for ok and warning health, provided that run succeeded.
HEALTHY_FOR = timedelta(hours=1)
LATE_FOR = timedelta(hours=6)


def _recent_job_runs(datasets: Datasets, days: int) -> DataFrame:
    start = start_of_day(days_ago(datasets.now, days))
    return datasets.job_runs().filter(F.col("started_at") >= timestamp_ntz_lit(start))


def job_health(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Report each job's health based on its latest run, and when it last succeeded."""
    success_at = F.when(F.col("status").isin(*SUCCESS_STATUSES), F.col("started_at"))
    jobs = (
        Datasets(spark, input_dir, warehouse_dir)
        .job_runs()
        .groupBy("job")
        .agg(
            F.max("started_at").alias("last_run"),
            F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
            F.max(success_at).alias("last_success"),
        )
    )

    def succeeded_within(max_age: timedelta) -> Column:
        return F.col("last_status").isin(*SUCCESS_STATUSES) & (
            F.col("last_run") >= timestamp_ntz_lit(now - max_age)
        )

    health = (
        F.when(succeeded_within(HEALTHY_FOR), "ok")
        .when(succeeded_within(LATE_FOR), "warning")
        .otherwise("error")
    )
    return jobs.select(
        "job", "last_run", "last_status", health.alias("health"), "last_success"
    )


def job_run_stats(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 7,
) -> DataFrame:
    """Summarise recent runs per job and outcome, with each job's success rate.

    Duration defaults to 0 when a run's metrics contain no integer duration.
    """
    runs = _recent_job_runs(Datasets(spark, input_dir, warehouse_dir, now), days)
    status = F.col("status")
    outcome = (
        F.when(status.isin(*SUCCESS_STATUSES), "success")
        .when(status.isin(*FAILURE_STATUSES), "error")
        .otherwise(status)
    )

    def count_job_runs(*outcomes: str) -> Column:
        matching_runs = F.when(
            F.col("outcome").isin(*outcomes), F.col("runs")
        ).otherwise(0)
        return F.sum(matching_runs).over(Window.partitionBy("job"))

    success_rate = ratio(
        count_job_runs("success"), count_job_runs("success", "error"), 100
    )
    return (
        J.with_parsed_json(runs, "metrics")
        .withColumn(
            "duration", or_default(J.as_integer(J.get_field("document", "duration")), 0)
        )
        .groupBy("job", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("runs"),
            F.max("started_at").alias("last_run"),
            F.avg("rows_processed").alias("avg_rows"),
            F.avg("duration").alias("avg_duration"),
            F.max("duration").alias("max_duration"),
        )
        .withColumn("success_rate_pct", success_rate)
    )


def job_error_digest(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 7,
) -> DataFrame:
    """Summarise recent failures by job and full error message."""
    runs = _recent_job_runs(Datasets(spark, input_dir, warehouse_dir, now), days)
    failed_runs = runs.filter(F.col("status").isin(*FAILURE_STATUSES)).fillna(
        {"message": ""}
    )
    failures_by_message = failed_runs.groupBy("job", "message").agg(
        F.count("*").alias("runs"), F.max("started_at").alias("last_run")
    )
    # Use a lookup join instead of a window: the number of distinct messages per job is unbounded.
    failures_by_job = failed_runs.groupBy("job").agg(
        F.count("*").alias("job_failures"),
        F.max("started_at").alias("job_last_failure"),
    )
    return lookup(failures_by_message, failures_by_job, "job")


def recent_job_runs(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    top: int = 50,
) -> DataFrame:
    """Return the latest runs with their duration in minutes (null for runs in progress)."""
    minutes = seconds_between("started_at", "finished_at").cast("double") / 60
    output_cols = [
        "run_id",
        "job",
        "started_at",
        "status",
        minutes.alias("duration_minutes"),
    ]
    runs = Datasets(spark, input_dir, warehouse_dir).job_runs()
    newest_first = [F.desc("started_at"), F.desc("run_id")]
    return top_n(
        runs.select(*output_cols, "rows_processed", "message"), top, newest_first
    )
