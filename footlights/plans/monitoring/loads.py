"""Data quality and health checks for loaded data, and the next polling window for each source."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, days_ago, start_of_day
from footlights.functions.numbers import from_minor_units
from footlights.functions.times import to_local_date, hours_between, timestamp_ntz_lit
from footlights.operators.frames import union_by_name, union_with_label, summarise_each
from footlights.plans.ads.figures import SOURCE_LAG_DAYS
from footlights.plans.datasets import Datasets
from footlights.plans.marts.incremental import (
    LIVE_ADS_MART,
    LIVE_SALES_MART,
    build_live_ads_mart,
    build_live_sales_mart,
)
from footlights.plans.marts.order_state import live_orders
from footlights.plans.monitoring.alerts import raise_alerts
from footlights.plans.monitoring.freshness import lag_status
from footlights.plans.monitoring.quality import (
    PLAUSIBLE_REVENUE,
    PLAUSIBLE_TICKETS,
    count_where,
)
from footlights.plans.ticketing.inventory import INVENTORY_LATEST
from footlights.plans.uploads.sheets import (
    EVENTS_TAB,
    INVENTORY_TAB,
    SALES_TAB,
    TABS,
    SheetTab,
)
from footlights.session import checkpoint_frame
from footlights.sources.landing import Landing
from footlights.sources.sheets import check_headers
from footlights.streaming.capture import PROGRESS_MARKS
from footlights.streaming.order_changes import CAPTURE_WINDOW, SAFETY_LAG
from footlights.warehouse import Warehouse, job_run

_INVENTORY_CHECKS = {
    "negative_stock": "tickets_total < 0 OR tickets_left < 0",
    "more_left_than_total": "tickets_left > tickets_total",
}


def _sales_checks(date_col: str, now: datetime) -> dict[str, str]:
    return {
        "zero_tickets": "tickets_sold = 0",
        "zero_revenue": "revenue = 0",
        "negative_revenue": "revenue < 0",
        "high_tickets": f"tickets_sold > {PLAUSIBLE_TICKETS}",
        "high_revenue": f"revenue > {PLAUSIBLE_REVENUE}",
        "future_dates": f"{date_col} > DATE '{now.date()}'",
    }


def count_violations(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each named SQL condition in one scan, returning a row per check."""
    counts = count_where(
        {name: F.expr(condition) for name, condition in checks.items()}
    )
    totals = df.agg(F.count("*").alias("checked_rows"), *counts)
    return totals.unpivot("checked_rows", list(checks), "check_name", "faulty_rows")


def load_quality_checks(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Count data quality violations in tables loaded from the ticketing API and spreadsheets."""
    datasets = Datasets(spark, input_dir, warehouse_dir, now)
    name_checks = {"empty_event_name": "event_name = ''"}
    completeness_checks = {
        "empty_city": "city = ''",
        "no_start_date": "start_date IS NULL",
    }
    sheet_sales_checks = _sales_checks("sale_date", now) | {
        "high_refunds": "refunds > revenue"
    }
    results = {
        "daily_sales": count_violations(
            datasets.daily_sales(), _sales_checks("sales_date", now)
        ),
        "events": count_violations(
            datasets.events(), name_checks | completeness_checks
        ),
        "inventory": count_violations(
            INVENTORY_LATEST.current(datasets.inventory()), _INVENTORY_CHECKS
        ),
        "sheet_sales": count_violations(datasets.sheet(SALES_TAB), sheet_sales_checks),
        "sheet_events": count_violations(datasets.sheet(EVENTS_TAB), name_checks),
        "sheet_inventory": count_violations(
            datasets.sheet(INVENTORY_TAB), _INVENTORY_CHECKS
        ),
    }
    return union_with_label("dataset", results).selectExpr(
        "dataset",
        "check_name",
        "checked_rows",
        "faulty_rows",
        "faulty_rows = 0 AS passed",
    )


def sheet_load_summary(
    spark: SparkSession, input_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Report each spreadsheet tab's freshness and how many reads and rows could be loaded."""
    reads = Landing(spark, input_dir).read("sheet_reads")
    header_checks = check_headers(reads).select("tab", "read_at", "passed")

    def get_validation_results(tab: SheetTab) -> DataFrame:
        row_checks = tab.versions(reads).select("accepted")
        return union_by_name(
            [header_checks.filter(F.col("tab") == tab.name), row_checks]
        )

    last_valid_read_at = F.max(F.when(F.col("passed"), F.col("read_at")))
    days_behind = F.datediff(F.lit(now.date()), to_local_date(last_valid_read_at))
    return summarise_each(
        "tab",
        {tab.name: get_validation_results(tab) for tab in TABS},
        F.count("passed").alias("reads"),
        F.count_if(~F.col("passed")).alias("refused_reads"),
        F.count_if("accepted").alias("accepted_rows"),
        F.count_if(~F.col("accepted")).alias("dropped_rows"),
        last_valid_read_at.alias("last_read_at"),
        days_behind.alias("days_behind"),
        lag_status(days_behind).alias("status"),
    )


def _live_marts(
    datasets: Datasets, date_from: date | None = None
) -> dict[str, DataFrame]:
    """Return both live marts with date `d`, load time, and net revenue or spend in minor units."""
    sales = datasets.stored_or(
        LIVE_SALES_MART,
        lambda: build_live_sales_mart(live_orders(datasets.change_log())),
        date_from,
    )
    ads = datasets.stored_or(
        LIVE_ADS_MART,
        lambda: build_live_ads_mart(datasets.ad_figures_by_city()),
        date_from,
    )
    return {
        "sales": sales.selectExpr(
            "event_date AS d", "loaded_at", "net_minor AS amount_minor"
        ),
        "ads": ads.selectExpr(
            "stat_date AS d", "loaded_at", "spend_minor AS amount_minor"
        ),
    }


def mart_health_guard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    staged: bool = False,
) -> DataFrame:
    """Raise an alert for each live mart that has no rows or a negative total for yesterday."""
    with job_run("mart_health_guard", spark, output_dir, now) as run:
        yesterday = days_ago(now, 1)
        marts = _live_marts(Datasets.of_run(run, input_dir, staged), yesterday)
        row_count = F.count("*")
        amount = from_minor_units(F.sum("amount_minor"))
        health = summarise_each(
            "mart",
            {name: df.filter(F.col("d") == yesterday) for name, df in marts.items()},
            F.lit(yesterday).alias("d"),
            row_count.alias("row_count"),
            amount.alias("amount"),
            F.when(row_count == 0, "empty")
            .when(amount < 0, "negative")
            .alias("problem"),
        )
        health = checkpoint_frame(health)
        raise_alerts(
            run.warehouse,
            health.filter("problem IS NOT NULL"),
            now,
            alert_type=F.lit("unhealthy_mart"),
            subject=F.col("mart"),
            severity=F.lit("critical"),
            message=F.expr("concat('the ', mart, ' mart is ', problem, ' on ', d)"),
        )
    return health


def mart_profile(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Profile both live marts: row count, date range, load count and hours since the last load."""
    return summarise_each(
        "mart",
        _live_marts(Datasets(spark, input_dir, warehouse_dir, now)),
        F.count("*").alias("total_rows"),
        F.min("d").alias("min_date"),
        F.max("d").alias("max_date"),
        F.count_distinct("loaded_at").alias("distinct_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        hours_between(F.max("loaded_at"), timestamp_ntz_lit(now)).alias(
            "hours_since_load"
        ),
    )


def capture_windows(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return the next polling window for each source.

    A window ends at `now` minus the source lag and overlaps the previous window by that lag,
    but spans at most three days. Ad statistics are requested in whole days.
    """

    def get_next_window(
        source: str, as_of: datetime, lag: timedelta, cast_type: str
    ) -> DataFrame:
        if warehouse_dir:
            watermarks = Warehouse(spark, warehouse_dir).read(PROGRESS_MARKS)
            polls = watermarks.filter(F.col("source") == source).selectExpr(
                "loaded_until AS fetched_at"
            )
        else:
            polls = Landing(spark, input_dir).read(source)
        last_poll, end = F.max("fetched_at"), as_of - lag
        resume_from = last_poll.cast(cast_type).cast("timestamp_ntz") - F.lit(2 * lag)
        return polls.agg(
            last_poll.alias("captured_until"),
            F.greatest(resume_from, timestamp_ntz_lit(end - CAPTURE_WINDOW)).alias(
                "window_start"
            ),
            timestamp_ntz_lit(end).alias("window_end"),
        )

    windows = {
        "order_changes": get_next_window(
            "order_changes", now, SAFETY_LAG, "timestamp_ntz"
        ),
        "ad_stats": get_next_window(
            "ad_stats", start_of_day(now.date()), timedelta(SOURCE_LAG_DAYS), "date"
        ),
    }
    return union_with_label("source", windows)
