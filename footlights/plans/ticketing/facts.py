"""Daily sales fact tables, by event and city and by UTM tag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import MONEY
from footlights.functions.tags import UTM_COLUMNS, UTM_SCHEMA, source_or_unknown
from footlights.operators.frames import money_sums, sums
from footlights.plans.ticketing.orders import current_sales
from footlights.sources.landing import Landing
from footlights.warehouse import Table, by_month, job_run

FACT_KEY = ("sales_date", "event_id", "city")
_KEY_SCHEMA = "sales_date date, event_id bigint, city string"
_MEASURE_SCHEMA = f"tickets_sold bigint, revenue {MONEY}"

SALES_DAILY = Table(
    "sales_daily_fact",
    f"{_KEY_SCHEMA}, {_MEASURE_SCHEMA}",
    by_month("sales_date"),
    FACT_KEY,
    revised=True,
)
SALES_UTM_DAILY = Table(
    "sales_utm_daily_fact",
    f"{_KEY_SCHEMA}, {UTM_SCHEMA}, utm_group string, {_MEASURE_SCHEMA}",
    by_month("sales_date"),
    key=FACT_KEY + UTM_COLUMNS,
    revised=True,
)
RECENT_SALES_DAILY = Table(
    "recent_sales_daily_fact",
    f"{_KEY_SCHEMA}, {_MEASURE_SCHEMA}, run_at timestamp_ntz",
    by_month("sales_date"),
    key=FACT_KEY,
)


def sum_sales(sales: DataFrame, by: Sequence[str] = FACT_KEY) -> DataFrame:
    """Sum tickets and revenue per group, by default per day, event and city."""
    return sales.groupBy(*by).agg(*sums("tickets_sold"), *money_sums("revenue"))


def sum_sales_by_tags(sales: DataFrame) -> DataFrame:
    """Sum tickets and revenue by day, event, city and the five UTM tags."""
    totals = sum_sales(sales, SALES_UTM_DAILY.key)
    return totals.withColumn("utm_group", source_or_unknown("utm_source"))


def sales_daily_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rebuild the daily sales facts per event and city from all landed orders."""
    with job_run("sales_daily_fact", spark, output_dir, now) as run:
        sales = current_sales(Landing(spark, input_dir).read("ticket_orders"))
        run.warehouse.replace(SALES_DAILY, sum_sales(sales))
    return run.warehouse.read(SALES_DAILY)


def sales_utm_daily_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rebuild the daily sales facts per event, city and UTM tags from all landed orders."""
    with job_run("sales_utm_daily_fact", spark, output_dir, now) as run:
        sales = current_sales(Landing(spark, input_dir).read("ticket_orders"))
        run.warehouse.replace(SALES_UTM_DAILY, sum_sales_by_tags(sales))
    return run.warehouse.read(SALES_UTM_DAILY)
