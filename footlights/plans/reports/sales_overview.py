"""Sales dashboard: filterable totals, daily time series and top cities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange, days_ago
from footlights.functions.numbers import ratio
from footlights.operators.frames import money_sums, union_with_label, sums
from footlights.operators.ranking import top_n
from footlights.plans.reports.order_sales import bi_sales_daily
from footlights.session import checkpoint_frame

DEFAULT_DAYS = 30
TOP_CITIES = 20
FEATURED_EVENTS = (7001, 7003, 7005)
LEADING_CITIES = 3


def sales_details(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    date_from: date | None = None,
    date_to: date | None = None,
    cities: Sequence[str] = (),
    events: Sequence[int] = (),
) -> DataFrame:
    """Return filtered sales per day, city and event, sorted by date and revenue descending.

    The date range defaults to 30 days ago through today. An empty `cities` or `events` matches all.
    """
    sales = bi_sales_daily(
        spark,
        input_dir,
        warehouse_dir,
        date_from=date_from or days_ago(now, DEFAULT_DAYS),
    ).filter(F.col("d") <= (date_to or now.date()))
    for column, values in (("city", cities), ("event_id", events)):
        if values:
            sales = sales.filter(F.col(column).isin(*values))
    return sales.orderBy(F.desc("d"), F.desc("revenue"), "city", "event_id")


def sales_overview(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    date_from: date | None = None,
    date_to: date | None = None,
    cities: Sequence[str] = (),
    events: Sequence[int] = (),
) -> DataFrame:
    """Return total sales, daily sales and the top 20 cities, filtered by date, city and event."""
    filters = {
        "date_from": date_from,
        "date_to": date_to,
        "cities": cities,
        "events": events,
    }
    return _build_widgets(
        _aggregate_by_city_day(
            sales_details(spark, input_dir, warehouse_dir, now=now, **filters)
        )
    )


def sales_overview_dashboard(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    events: Sequence[int] = FEATURED_EVENTS,
) -> DataFrame:
    """Return the sales overview for each of the dashboard's three filter presets.

    'default' covers the last 30 days, 'cities' limits that period to its top three cities, and
    'events' covers the featured `events` over the last two complete months.
    """
    source_args = (spark, input_dir, warehouse_dir)
    last_month = DateRange.month_before(now.date())
    start = DateRange.month_before(last_month.first).first
    end = last_month.last
    recent_sales = _aggregate_by_city_day(sales_details(*source_args, now=now))
    selections = {
        "default": recent_sales,
        "events": _aggregate_by_city_day(
            sales_details(*source_args, date_from=start, date_to=end, events=events)
        ),
        "cities": recent_sales.join(
            _top_cities(recent_sales, LEADING_CITIES), "city", "left_semi"
        ),
    }
    return union_with_label(
        "selection", {name: _build_widgets(df) for name, df in selections.items()}
    )


def _totals(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(*sums("tickets_sold"), *money_sums("revenue"))


def _aggregate_by_city_day(details: DataFrame) -> DataFrame:
    """Aggregate by day and city, and checkpoint so all widgets share one scan of the orders."""
    return checkpoint_frame(_totals(details, "d", "city"))


def _top_cities(daily_city_sales: DataFrame, limit: int) -> DataFrame:
    return top_n(_totals(daily_city_sales, "city"), limit, [F.desc("revenue"), "city"])


def _build_widgets(daily_city_sales: DataFrame) -> DataFrame:
    widgets = {
        "total": _totals(daily_city_sales).withColumn("label", F.lit("")),
        "day": _totals(daily_city_sales, "d").withColumn(
            "label", F.col("d").cast("string")
        ),
        "top_city": _top_cities(daily_city_sales, TOP_CITIES).withColumnRenamed(
            "city", "label"
        ),
    }
    metrics = (
        "tickets_sold",
        "revenue",
        ratio("revenue", "tickets_sold").alias("avg_ticket"),
    )
    return union_with_label("widget", widgets).select(
        "widget", "label", "rank_no", *metrics
    )
