"""Alerts for SLO violations, failed runs and stale sources. Delivery is left to a notifier."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange
from footlights.functions.text import or_default
from footlights.functions.times import timestamp_ntz_lit
from footlights.operators.frames import constant_rows, union_with_label
from footlights.operators.ranking import top_n
from footlights.plans.datasets import Datasets
from footlights.plans.monitoring.freshness import WARNING_DAYS, source_lags
from footlights.plans.monitoring.indicators import (
    COMPLETENESS,
    FRESHNESS,
    LATENCY,
    measure_indicators,
)
from footlights.session import checkpoint_frame, scratch_dir
from footlights.warehouse import Table, Warehouse, by_month, job_run
from footlights.warehouse.runs import FAILURE_STATUSES

log = logging.getLogger(__name__)

SLO_VIOLATION = "SLO_VIOLATION"
FAILED_JOB = "failed_job"
STALE_SOURCE = "stale_source"
ALERT_WINDOW = timedelta(hours=24)

ALERTS = Table(
    "alerts",
    """raised_at timestamp_ntz, alert_type string, subject string, severity string,
    message string, details string""",
    by_month("raised_at"),
    key=("raised_at", "alert_type", "subject"),
)


class ServiceLevelObjective(NamedTuple):
    """Thresholds for today's and yesterday's values of one mart metric."""

    mart: str
    metric: str
    today: float
    yesterday: float

    @classmethod
    def parse(cls, text: str) -> ServiceLevelObjective:
        """Parse an objective such as 'sales:freshness_hours:2:12'."""
        mart, metric, today, yesterday = text.split(":")
        return cls(mart, metric, float(today), float(yesterday))


OBJECTIVES = (
    ServiceLevelObjective("sales", FRESHNESS, 2.0, 12.0),
    ServiceLevelObjective("ads", FRESHNESS, 3.0, 15.0),
    ServiceLevelObjective("sales", COMPLETENESS, 0.95, 0.90),
    ServiceLevelObjective("ads", COMPLETENESS, 0.90, 0.85),
    ServiceLevelObjective("sales", LATENCY, 4.0, 8.0),
    ServiceLevelObjective("ads", LATENCY, 6.0, 12.0),
)
# A violation is critical beyond these multiples of an upper and a lower threshold, respectively.
CRITICAL_ABOVE, CRITICAL_BELOW = 2.0, 0.8


def raise_alerts(
    warehouse: Warehouse, findings: DataFrame, now: datetime, **columns: Column
) -> None:
    """Append one alert per finding, with the full row serialised as JSON in `details`.

    `columns` supplies alert_type, subject, severity and message. Idempotent for the same `now`.
    """
    details = F.to_json(F.struct(*findings.columns))
    alerts = findings.withColumns(
        {"raised_at": timestamp_ntz_lit(now), "details": details, **columns}
    )
    warehouse.append_new(ALERTS, alerts)


def alert_counts(alerts: DataFrame, now: datetime) -> DataFrame:
    """Count the alerts of each type in the last 24 hours."""
    alerts_in_window = alerts.filter(
        F.col("raised_at") >= timestamp_ntz_lit(now - ALERT_WINDOW)
    )
    return alerts_in_window.groupBy("alert_type").agg(F.count("*").alias("alerts"))


def latest_alerts(alerts: DataFrame, top: int = 20) -> DataFrame:
    """Return the `top` most recent alerts."""
    return top_n(alerts, top, [F.desc("raised_at"), "alert_type", "subject"])


def find_slo_violations(
    indicators: DataFrame, objectives: Sequence[ServiceLevelObjective], now: datetime
) -> DataFrame:
    """Return today's and yesterday's SLO violations with their severity."""
    yesterday, today = DateRange.ending(now.date(), 2)
    thresholds = constant_rows(
        indicators.sparkSession,
        "d date, mart string, metric string, threshold double",
        [(today, slo.mart, slo.metric, float(slo.today)) for slo in objectives]
        + [
            (yesterday, slo.mart, slo.metric, float(slo.yesterday))
            for slo in objectives
        ],
    )

    def breaches_threshold(lower_multiplier: float, upper_multiplier: float) -> Column:
        value = F.col("value")
        threshold = F.col("threshold")
        # Round off floating-point error: 0.8 * 0.9 is slightly more than 0.72.
        lower = F.round(threshold * lower_multiplier, 12)
        upper = F.round(threshold * upper_multiplier, 12)
        return F.when(F.col("metric") == COMPLETENESS, value < lower).otherwise(
            value > upper
        )

    severity = F.when(
        breaches_threshold(CRITICAL_BELOW, CRITICAL_ABOVE), "critical"
    ).otherwise("warning")
    return (
        indicators.join(thresholds, ["d", "mart", "metric"])
        .filter(breaches_threshold(1.0, 1.0))
        .withColumns({"severity": severity, "code": F.lit(SLO_VIOLATION)})
    )


def recent_runs(runs: DataFrame, statuses: Sequence[str], now: datetime) -> DataFrame:
    """Return the runs with one of the given statuses that started in the last 24 hours."""
    is_recent = F.col("started_at") >= timestamp_ntz_lit(now - ALERT_WINDOW)
    return runs.filter(F.col("status").isin(*statuses) & is_recent)


def find_failures(datasets: Datasets) -> DataFrame:
    """Return failed runs from the last 24 hours and sources more than two days behind."""
    runs = recent_runs(datasets.job_runs(), FAILURE_STATUSES, datasets.now)
    failed = runs.selectExpr(
        "run_id AS subject", "job AS name", "started_at", "message"
    )
    sources = source_lags(datasets).filter(F.col("days_behind") > WARNING_DAYS)
    stale = sources.selectExpr("source AS subject", "source AS name", "days_behind")
    return union_with_label("kind", {FAILED_JOB: failed, STALE_SOURCE: stale})


def slo_guard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    objectives: Sequence[ServiceLevelObjective] = OBJECTIVES,
    staged: bool = False,
) -> DataFrame:
    """Raise an alert for each SLO violation in today's or yesterday's indicators."""
    with job_run("slo_guard", spark, output_dir, now) as run:
        datasets = Datasets.of_run(run, input_dir, staged)
        indicators = measure_indicators(datasets, DateRange.ending(now.date(), 2))
        violations = checkpoint_frame(find_slo_violations(indicators, objectives, now))
        subject = F.concat_ws(" ", "mart", "metric", "d")
        raise_alerts(
            run.warehouse,
            violations,
            now,
            alert_type=F.col("code"),
            subject=subject,
            severity=F.col("severity"),
            message=F.format_string(
                "%s is %.2f against %.2f", subject, "value", "threshold"
            ),
        )
    return violations


def failure_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    staged: bool = False,
) -> DataFrame:
    """Raise an alert for each recently failed run and each stale source, and log a summary."""
    with job_run("failure_alerts", spark, output_dir, now) as run:
        datasets = Datasets.of_run(run, input_dir, staged)
        failures = checkpoint_frame(find_failures(datasets))
        is_failed_job = F.col("kind") == FAILED_JOB
        # Deduplicate alerts for failed runs; stale sources alert again on every check.
        existing_alerts = run.warehouse.read(
            ALERTS, first_day=(now - ALERT_WINDOW).date()
        )
        raise_alerts(
            run.warehouse,
            failures.join(
                existing_alerts.filter(F.col("alert_type") == FAILED_JOB),
                "subject",
                "left_anti",
            ),
            now,
            alert_type=F.col("kind"),
            subject=F.col("subject"),
            severity=F.when(is_failed_job, "critical").otherwise("warning"),
            message=F.when(
                is_failed_job, F.format_string("job %s failed", "name")
            ).otherwise(
                F.format_string("source %s is %d days behind", "name", "days_behind")
            ),
        )
        alerts = run.warehouse.read(ALERTS)
        run.note(alerts_last_day=dict(alert_counts(alerts, now).collect()))
        for alert in latest_alerts(alerts.drop("details")).collect():
            log.info("%s %s: %s", alert.raised_at, alert.severity, alert.message)
    return failures


def recent_alerts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    top: int = 20,
) -> DataFrame:
    """Return the latest alerts, each with the count of same-type alerts in the last 24 hours.

    Without a warehouse, these are the alerts that `slo_guard` and `failure_alerts` would raise now.
    """
    if warehouse_dir is None:
        warehouse_dir = scratch_dir(spark, "alerts")
        for alert_job in (slo_guard, failure_alerts):
            alert_job(spark, input_dir, warehouse_dir, now=now)
    alerts = Warehouse(spark, warehouse_dir).read(ALERTS).drop("details")
    latest = latest_alerts(alerts, top)
    with_counts = latest.join(alert_counts(alerts, now), "alert_type", "left")
    return with_counts.select(
        *latest.columns, or_default("alerts", 0).alias("same_type_last_day")
    )
