"""Service level indicators of the live marts: freshness, completeness and latency per day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange
from footlights.functions.numbers import ratio
from footlights.functions.text import or_default
from footlights.functions.times import (
    hours_between,
    timestamp_ntz_lit,
    is_between_dates,
)
from footlights.operators.frames import build_calendar, union_by_name, union_with_label
from footlights.plans.datasets import Datasets
from footlights.plans.marts.order_state import live_orders
from footlights.warehouse import Table, Warehouse, by_value, job_run

FRESHNESS = "freshness_hours"
COMPLETENESS = "completeness_ratio"
LATENCY = "latency_hours"
DEFAULT_FRESHNESS_HOURS = 24.0

# Partitioned by mart so that the refresh jobs of the two marts can write concurrently.
INDICATORS = Table(
    "sli_daily",
    "d date, mart string, metric string, value double",
    by_value("mart"),
    key=("d", "mart", "metric"),
)


def _non_negative_hours(start: Column, end: Column, default: float) -> Column:
    return F.greatest(or_default(hours_between(start, end), default), F.lit(0.0))


def _freshness(last_load: Column, now: datetime) -> Column:
    return _non_negative_hours(
        last_load, timestamp_ntz_lit(now), DEFAULT_FRESHNESS_HOURS
    )


def _daily_counts(datasets: Datasets, days: DateRange) -> DataFrame:
    """Return staging and mart row counts, and first and last load times, per day and mart."""
    change_log = datasets.change_log(days.first)
    ads = datasets.ad_figures_by_city(days.first).withColumnRenamed("stat_date", "d")
    day = F.col("event_date").alias("d")
    load_bounds = [
        F.min("loaded_at").alias("first_load"),
        F.max("loaded_at").alias("last_load"),
    ]
    change_counts = change_log.groupBy(day).agg(
        F.count_distinct("change_id").alias("staging_rows"), *load_bounds
    )
    mart_rows = F.count_distinct("city", "event_id").alias("mart_rows")
    sales_counts = [change_counts, live_orders(change_log).groupBy(day).agg(mart_rows)]
    ad_counts = ads.groupBy("d").agg(
        F.count("*").alias("staging_rows"),
        F.count_distinct("city").alias("mart_rows"),
        *load_bounds,
    )
    date_spine = build_calendar(change_log.sparkSession, days)
    counts_by_mart = {
        "sales": union_by_name([date_spine, *sales_counts]),
        "ads": union_by_name([date_spine, ad_counts]),
    }
    return (
        union_with_label("mart", counts_by_mart)
        .filter(is_between_dates("d", days.first, days.last))
        .groupBy("d", "mart")
        .agg(
            *(
                F.max(c).alias(c)
                for c in ("staging_rows", "mart_rows", "first_load", "last_load")
            )
        )
        .fillna(0)
    )


def measure_indicators(datasets: Datasets, days: DateRange) -> DataFrame:
    """Return one row per day, mart and metric. A day without staging rows counts as complete."""
    totals = _daily_counts(datasets, days)
    metrics = {
        FRESHNESS: _freshness(
            F.when(F.col("mart_rows") > 0, F.col("last_load")), datasets.now
        ),
        COMPLETENESS: F.least(ratio("mart_rows", "staging_rows"), F.lit(1.0)),
        LATENCY: _non_negative_hours(
            F.col("d").cast("timestamp_ntz"), F.col("first_load"), 0.0
        ),
    }
    return totals.withColumns(metrics).unpivot(
        ["d", "mart"], list(metrics), "metric", "value"
    )


def record_mart_freshness(
    warehouse: Warehouse, mart: str, table: Table, now: datetime
) -> None:
    """Upsert a stored mart's freshness indicator for today and yesterday."""
    days = DateRange.ending(now.date(), 2)
    load_times = warehouse.read(table, days).select(
        F.col(table.layout.source).alias("d"), "loaded_at"
    )
    freshness = (
        union_by_name([build_calendar(warehouse.spark, days), load_times])
        .groupBy("d")
        .agg(_freshness(F.max("loaded_at"), now).alias("value"))
        .withColumns({"mart": F.lit(mart), "metric": F.lit(FRESHNESS)})
    )
    warehouse.upsert(INDICATORS, freshness, unique=True)


def sli_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 3,
    staged: bool = False,
) -> DataFrame:
    """Upsert freshness, completeness and latency of both marts for the last `days` days."""
    with job_run("sli_daily", spark, output_dir, now) as run:
        date_range = DateRange.ending(now.date(), days)
        datasets = Datasets.of_run(run, input_dir, staged)
        run.warehouse.upsert(
            INDICATORS, measure_indicators(datasets, date_range), unique=True
        )
    return run.warehouse.read(INDICATORS).filter(
        is_between_dates("d", date_range.first, date_range.last)
    )
