"""Per-event reports of recent sales and remaining inventory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange, days_ago
from footlights.functions.numbers import to_money, sum_money
from footlights.functions.text import first_non_empty
from footlights.operators.ranking import top_n
from footlights.plans.datasets import Datasets
from footlights.plans.ticketing.facts import sum_sales
from footlights.plans.uploads.sheets import INVENTORY_TAB

UNNAMED_EVENT = "Unknown Event"
_EVENT_CITY_KEY = ["event_id", "city"]


def event_sales_dashboard(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return every event with today's sales, 14-day sales and its last known inventory.

    Only sales matching the event's city are included. Sorted by today's revenue descending.
    """
    datasets = Datasets(spark, input_dir, warehouse_dir, now)

    def when_today(metric_col: str) -> Column:
        return F.when(F.col("sales_date") == now.date(), F.col(metric_col))

    sales = (
        datasets.daily_sales(days_ago(now, 14))
        .groupBy(*_EVENT_CITY_KEY)
        .agg(
            F.sum(when_today("tickets_sold")).alias("tickets_today"),
            sum_money(when_today("revenue")).alias("revenue_today"),
            F.sum("tickets_sold").alias("tickets_14d"),
            sum_money("revenue").alias("revenue_14d"),
        )
    )
    return (
        datasets.events()
        .join(datasets.known_stock(["event_id"]), "event_id", "left")
        .join(sales, _EVENT_CITY_KEY, "left")
        .select(
            "event_id",
            first_non_empty("event_name", default=UNNAMED_EVENT).alias("event_name"),
            "city",
            "tickets_today",
            "revenue_today",
            "tickets_14d",
            "revenue_14d",
            "tickets_total",
            "tickets_left",
            F.col("snapshot_ts").alias("inventory_updated_at"),
            "start_date",
            "end_date",
        )
        .orderBy(
            F.desc_nulls_last("revenue_today"),
            F.desc_nulls_last("revenue_14d"),
            "event_id",
        )
    )


def recent_sales_with_inventory(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return two weeks of daily sales with event names, last known inventory and 14-day totals."""
    datasets = Datasets(spark, input_dir, warehouse_dir, now)

    def sum_last_14_days(metric_col: str) -> Column:
        # The 14 days include today. Window partitions hold one row per day, whatever the volume.
        value_in_range = F.when(
            F.col("sales_date") > days_ago(now, 14), F.col(metric_col)
        )
        return F.sum(value_in_range).over(Window.partitionBy(*_EVENT_CITY_KEY))

    return (
        datasets.daily_sales(days_ago(now, 14))
        .withColumn("tickets_14d", sum_last_14_days("tickets_sold"))
        .withColumn("revenue_14d", to_money(sum_last_14_days("revenue")))
        .join(datasets.known_stock(_EVENT_CITY_KEY), _EVENT_CITY_KEY, "left")
        .join(datasets.events().select("event_id", "event_name"), "event_id", "left")
        .select(
            "sales_date",
            "event_id",
            "city",
            "event_name",
            "tickets_sold",
            "revenue",
            "tickets_total",
            "tickets_left",
            "snapshot_ts",
            "tickets_14d",
            "revenue_14d",
        )
    )


def event_sales_14d(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Sum sales per event and city over the 14 days ending today, and add the event name."""
    datasets = Datasets(spark, input_dir, warehouse_dir, now)
    date_range = DateRange.ending(now.date(), 14)
    recent_sales = datasets.daily_sales(date_range.first).filter(
        F.col("sales_date") <= date_range.last
    )
    return (
        sum_sales(recent_sales, _EVENT_CITY_KEY)
        .join(datasets.events().select("event_id", "event_name"), "event_id", "left")
        .select("event_id", "event_name", "city", "tickets_sold", "revenue")
        .fillna({"event_name": ""})
    )


def top_inventory_sold(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    top: int = 20,
) -> DataFrame:
    """Return the top events by tickets sold, according to the inventory spreadsheet tab."""
    inventory = Datasets(spark, input_dir, warehouse_dir).sheet(INVENTORY_TAB)
    return top_n(inventory, top, [F.desc("tickets_sold"), "event_id", "city"])
