"""Reports built from the current sales report lines. City and event names are kept as reported."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange, days_ago
from footlights.functions.numbers import to_money, sum_money
from footlights.operators.frames import money_sums, union_with_label, sums
from footlights.operators.ranking import top_n
from footlights.plans.datasets import Datasets


def _recent_report_lines(datasets: Datasets, days: int) -> DataFrame:
    # `report_date` is part of the deduplication key, so the filter is pushed down to the scan.
    return datasets.report_lines().filter(
        F.col("report_date") >= days_ago(datasets.now, days)
    )


def sales_14d(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Sum the sales reported in the last 14 days per business date, city and event."""
    report_lines = _recent_report_lines(
        Datasets(spark, input_dir, warehouse_dir, now), 14
    )
    return report_lines.groupBy(
        F.col("event_date").alias("d"), "city", "event_id", "event_name"
    ).agg(*sums("tickets_sold"), *money_sums("revenue", "refunds_amount"))


def sales_by_city(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 30,
) -> DataFrame:
    """Aggregate recent reported sales per city, sorted by net revenue descending."""
    return (
        Datasets(spark, input_dir, warehouse_dir)
        .report_lines(days_ago(now, days))
        .groupBy("city")
        .agg(
            F.sum("tickets_sold").alias("total_tickets"),
            *money_sums("net_revenue"),
            F.count("*").alias("report_rows"),
            F.avg("tickets_sold").alias("avg_tickets"),
            F.count_distinct("event_date").alias("days_with_sales"),
        )
        .orderBy(F.desc("net_revenue"), "city")
    )


def top_cities(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 7,
    top: int = 20,
) -> DataFrame:
    """Return the top cities by recently reported revenue, before refunds."""
    report_lines = _recent_report_lines(
        Datasets(spark, input_dir, warehouse_dir, now), days
    )
    city_totals = report_lines.groupBy("city").agg(
        F.sum("tickets_sold").alias("total_tickets"),
        sum_money("revenue").alias("total_revenue"),
    )
    return top_n(city_totals, top, [F.desc("total_revenue"), "city"])


def top_city_days(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 7,
    top: int = 10,
) -> DataFrame:
    """Return the top recent (business date, city) pairs by net revenue."""
    report_lines = Datasets(spark, input_dir, warehouse_dir).report_lines(
        days_ago(now, days)
    )
    daily_city_totals = report_lines.groupBy("event_date", "city").agg(
        F.sum("tickets_sold").alias("tickets"), *money_sums("net_revenue")
    )
    return top_n(daily_city_totals, top, [F.desc("net_revenue"), "event_date", "city"])


def latest_loaded_reports(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    top: int = 10,
) -> DataFrame:
    """Return the most recently loaded report lines, as a spot check after a load."""
    report_lines = Datasets(spark, input_dir, warehouse_dir).report_lines()
    display_cols = [
        "row_id",
        "ingested_at",
        "report_date",
        "event_date",
        "event_name",
        "city",
    ]
    order_by = [F.desc("ingested_at"), F.desc("row_id")]
    return top_n(
        report_lines.select(*display_cols, "tickets_sold", "revenue"), top, order_by
    )


def sales_combined(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    date_from: date | None = None,
) -> DataFrame:
    """Union sales from emails and sales reports, labelled by source, without deduplication."""
    datasets = Datasets(spark, input_dir, warehouse_dir)
    report_lines = datasets.report_lines(date_from).withColumnRenamed(
        "refunds_amount", "refunds"
    )
    mail_sales = datasets.mail_sales(date_from)
    return union_with_label(
        "source", {"mail": mail_sales, "reports": report_lines}
    ).select(
        "source",
        "event_date",
        "event_name",
        "city",
        "tickets_sold",
        "revenue",
        "refunds",
        to_money(F.col("revenue") - F.col("refunds")).alias("net_revenue"),
        "currency",
    )


def sales_14d_totals(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Sum sales per source (mail or reports) and business date for the 14 days ending today."""
    date_range = DateRange.ending(now.date(), 14)
    return (
        sales_combined(spark, input_dir, warehouse_dir, date_from=date_range.first)
        .filter(F.col("event_date") <= date_range.last)
        .groupBy("source", F.col("event_date").alias("d"))
        .agg(*sums("tickets_sold"), *money_sums("net_revenue"))
    )
