"""Freshness checks for sources and feeds, and detection of missing dates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange
from footlights.functions.numbers import label_by_threshold
from footlights.functions.times import (
    timestamp_ntz_lit,
    count_time_boundaries,
    is_between_dates,
)
from footlights.operators.frames import build_calendar, summarise_each
from footlights.plans.datasets import Datasets
from footlights.sources.api_pages import successful_responses
from footlights.sources.landing import Landing

# Maximum lag in days for the ok and warning statuses; a longer lag is an error.
OK_DAYS, WARNING_DAYS = 1, 2
STATUSES = ("ok", "warning", "error")

# Maximum hours since a feed's last load for the (green, yellow) statuses.
FRESHNESS_THRESHOLD_HOURS = {"sales": (2, 6), "ads": (3, 8), "overall": (3, 8)}


def lag_status(days_behind: Column) -> Column:
    """Classify a lag as 'ok', 'warning' or 'error'. A null lag (no dates) is an error."""
    ok, warning, error = STATUSES
    return label_by_threshold(days_behind, {ok: OK_DAYS, warning: WARNING_DAYS}, error)


def source_lags(datasets: Datasets) -> DataFrame:
    """Return the latest date, lag and row count for reported sales and each ad network."""
    ads = datasets.ad_days()
    sources = {
        "sales": datasets.report_lines().selectExpr("event_date AS d"),
        "social_ads": ads.filter("source = 'social'"),
        "search_ads": ads.filter("source = 'search'"),
    }
    return summarise_each(
        "source",
        sources,
        F.max("d").alias("latest_date"),
        F.datediff(F.lit(datasets.now.date()), F.max("d")).alias("days_behind"),
        F.count("*").alias("total_rows"),
    )


def source_freshness(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Report each source's lag in days and status. The overall status is the worst of them."""
    lags = source_lags(Datasets(spark, input_dir, warehouse_dir, now))
    with_status = lags.withColumn("status", lag_status(F.col("days_behind")))
    worst_status = F.max_by(
        "status", F.array_position(F.lit(list(STATUSES)), F.col("status"))
    )
    # The unpartitioned window is safe because it covers only the three summary rows.
    return with_status.withColumn(
        "overall_status", worst_status.over(Window.partitionBy())
    )


def load_freshness_lights(
    spark: SparkSession, input_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Report time since last load per feed, with a traffic-light status for sales, ads and both."""
    landing = Landing(spark, input_dir)
    feeds = {
        "sales": landing.read("order_changes"),
        "ads": landing.read("ad_stats"),
        "mail": landing.read("mail_contents").withColumnRenamed(
            "received_at", "fetched_at"
        ),
        "inventory": successful_responses(
            landing.read("api_responses"), ["event_seats"]
        ),
    }
    feed_stats = summarise_each(
        "source",
        feeds,
        F.max("fetched_at").alias("last_loaded_at"),
        F.count_if(
            F.col("fetched_at") >= timestamp_ntz_lit(now - timedelta(hours=48))
        ).alias("rows_48h"),
    )
    sales_ts, ads_ts = (
        F.max(F.when(F.col("source") == name, F.col("last_loaded_at")))
        for name in ("sales", "ads")
    )
    overall_row = F.struct(
        F.lit("overall").alias("source"),
        F.when(sales_ts <= ads_ts, sales_ts)
        .when(ads_ts < sales_ts, ads_ts)
        .alias("last_loaded_at"),
        F.lit(None).cast("bigint").alias("rows_48h"),
    )
    # Collect the four summary rows into an array to add the overall row without rescanning feeds.
    summary = feed_stats.agg(
        F.array_append(F.collect_list(F.struct("*")), overall_row).alias("feeds")
    )
    return (
        summary.select(F.inline("feeds"))
        .select(
            "source",
            "last_loaded_at",
            count_time_boundaries("last_loaded_at", timestamp_ntz_lit(now), 3600).alias(
                "hours_since"
            ),
            count_time_boundaries("last_loaded_at", timestamp_ntz_lit(now), 60).alias(
                "minutes_since"
            ),
            "rows_48h",
        )
        .withColumn(
            "light", F.coalesce(*map(_freshness_status, FRESHNESS_THRESHOLD_HOURS))
        )
    )


def _freshness_status(source: str) -> Column:
    green_hours, yellow_hours = FRESHNESS_THRESHOLD_HOURS[source]
    status = label_by_threshold(
        F.col("hours_since"), {"green": green_hours, "yellow": yellow_hours}, "red"
    )
    return F.when(F.col("source") == source, status)


def missing_sales_dates(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 7,
) -> DataFrame:
    """Count report lines for each of the last `days` days, flagging dates that have none."""
    date_range = DateRange.ending(now.date(), days)
    counts = (
        Datasets(spark, input_dir, warehouse_dir)
        .report_lines(date_range.first)
        .filter(is_between_dates("event_date", last=date_range.last))
        .groupBy(F.col("event_date").alias("d"))
        .agg(F.count("*").alias("report_rows"))
    )
    filled_counts = (
        build_calendar(spark, date_range).join(counts, "d", "left").fillna(0)
    )
    return filled_counts.withColumn("is_missing", F.col("report_rows") == 0)
