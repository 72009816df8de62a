"""Near-real-time marts, refreshed incrementally from captured changes for recent affected dates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, days_ago
from footlights.functions.numbers import to_minor_units
from footlights.operators.frames import collect_distinct_dates, sums
from footlights.plans.datasets import Datasets
from footlights.plans.marts.order_state import live_orders
from footlights.plans.monitoring.indicators import record_mart_freshness
from footlights.warehouse import Table, by_day, job_run

LIVE_SALES_MART = Table(
    "live_sales_mart",
    """event_date date, city string, event_id bigint, tickets_sold bigint, net_minor bigint,
    loaded_at timestamp_ntz""",
    by_day("event_date"),
    key=("event_date", "city", "event_id"),
)
LIVE_ADS_MART = Table(
    "live_ads_mart",
    """stat_date date, city string, impressions bigint, clicks bigint, spend_minor bigint,
    loaded_at timestamp_ntz""",
    by_day("stat_date"),
    key=("stat_date", "city"),
)


def build_live_sales_mart(orders: DataFrame) -> DataFrame:
    """Aggregate active orders by business date, city and event."""
    return orders.groupBy(*LIVE_SALES_MART.key).agg(
        F.count("*").alias("order_count"),
        F.sum("tickets_sold").alias("tickets_sold"),
        F.sum(to_minor_units("net_revenue")).alias("net_minor"),
        F.max("loaded_at").alias("loaded_at"),
    )


def build_live_ads_mart(metrics_by_city: DataFrame) -> DataFrame:
    """Aggregate captured ad metrics by day and canonical city."""
    return metrics_by_city.groupBy(*LIVE_ADS_MART.key).agg(
        *sums("impressions", "clicks"),
        F.sum(to_minor_units("spend")).alias("spend_minor"),
        F.max("loaded_at").alias("loaded_at"),
    )


def refresh_sales_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    window_days: int = 3,
    staged: bool = False,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Overwrite recent partitions that have order changes, or build the full mart if it is missing.

    A partition is cleared if all its orders are deleted. With `staged`, changes are read from the
    stored change log instead of the landing zone.
    """
    with job_run("refresh_sales_mart", spark, output_dir, now) as run:
        warehouse = run.warehouse
        datasets = Datasets.of_run(run, input_dir, staged, landed_before)
        first_day = affected_dates = None
        if warehouse.holds(LIVE_SALES_MART):
            first_day = days_ago(now, window_days)
            affected_dates = collect_distinct_dates(
                datasets.change_log(first_day), "event_date"
            )
            run.note(affected_dates=affected_dates)
        mart_df = build_live_sales_mart(live_orders(datasets.change_log(first_day)))
        warehouse.replace(LIVE_SALES_MART, mart_df, affected_dates)
        record_mart_freshness(warehouse, "sales", LIVE_SALES_MART, now)
    return warehouse.read(LIVE_SALES_MART)


def refresh_ads_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    window_days: int = 3,
    staged: bool = False,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Overwrite recent partitions that have ad metrics, or build the full mart if it is missing.

    With `staged`, metrics are read from the stored ad entries instead of the landing zone.
    """
    with job_run("refresh_ads_mart", spark, output_dir, now) as run:
        warehouse = run.warehouse
        datasets = Datasets.of_run(run, input_dir, staged, landed_before)
        first_day = (
            days_ago(now, window_days) if warehouse.holds(LIVE_ADS_MART) else None
        )
        mart_df, affected_dates = (
            build_live_ads_mart(datasets.ad_figures_by_city(first_day)),
            None,
        )
        if first_day:
            affected_dates = collect_distinct_dates(run.cache(mart_df), "stat_date")
            run.note(affected_dates=affected_dates)
        warehouse.replace(LIVE_ADS_MART, mart_df, affected_dates)
        record_mart_freshness(warehouse, "ads", LIVE_ADS_MART, now)
    return warehouse.read(LIVE_ADS_MART)
