"""Sales reports from order-level data: by day and city, period, UTM tag and plan vs. actual."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, resolve_period
from footlights.functions.numbers import to_money, ratio, sum_money
from footlights.functions.tags import format_content_tag
from footlights.functions.text import or_default
from footlights.functions.times import is_weekend
from footlights.operators.cities import decode_content_tags
from footlights.operators.frames import (
    constant_array,
    constant_rows,
    money_sums,
    union_by_name,
    sums,
)
from footlights.plans.datasets import Datasets
from footlights.plans.uploads.sales_plan import SALES_PLAN

GRAINS = ("week", "month", "quarter")
DEFAULT_PERIODS = (
    "today",
    "yesterday",
    "last_7_days",
    "last_30_days",
    "this_month",
    "last_month",
    "2025-11",
    "2025-12-31",
)


def bi_sales_daily(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    date_from: date | None = None,
) -> DataFrame:
    """Sum net sales per day, canonical city and event from the current state of all orders."""
    orders = Datasets(spark, input_dir, warehouse_dir).orders_by_city(date_from)
    return orders.groupBy("d", "city", "event_id").agg(
        *sums("tickets_sold"),
        sum_money("net_revenue").alias("revenue"),
        ratio(F.sum("net_revenue"), F.sum("tickets_sold")).alias("avg_ticket"),
        F.max_by("currency", F.struct("loaded_at", "change_id")).alias("currency"),
        F.max("loaded_at").alias("loaded_at"),
    )


def revenue_by_period(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up each city's sales by week (Monday to Sunday), month and quarter."""
    daily_sales = Datasets(spark, input_dir, warehouse_dir).city_sales()
    periods = (
        F.struct(F.lit(grain).alias("grain"), F.trunc("d", grain).alias("period_start"))
        for grain in GRAINS
    )
    weekend_revenue = F.when(is_weekend("d"), F.col("revenue")).otherwise(0)
    return (
        daily_sales.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "city")
        .agg(
            *sums("tickets_sold"),
            *money_sums("revenue"),
            ratio(F.sum("revenue"), F.sum("tickets_sold")).alias("avg_ticket"),
            sum_money(weekend_revenue).alias("weekend_revenue"),
        )
    )


def named_period_totals(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    periods: Sequence[str] = DEFAULT_PERIODS,
) -> DataFrame:
    """Aggregate paid orders by named period; an order counts in every period it falls within."""
    date_ranges = {name: resolve_period(name, now.date()) for name in periods}
    bounds = [
        (name, date_range.first, date_range.last)
        for name, date_range in date_ranges.items()
    ]
    schema = "period string, date_from date, date_to date"
    agg_exprs = [*sums("order_count", "tickets_sold"), *money_sums("revenue")]
    min_date = min(
        (date_range.first for date_range in date_ranges.values()), default=None
    )
    totals = (
        Datasets(spark, input_dir, warehouse_dir)
        .sales(min_date)
        .withColumn("order_count", F.lit(1))
        .groupBy("sales_date")
        .agg(*agg_exprs)
        .select("*", F.inline(constant_array(schema, bounds)))
        .filter("sales_date BETWEEN date_from AND date_to")
        .groupBy("period")
        .agg(*agg_exprs)
    )
    return constant_rows(spark, schema, bounds).join(totals, "period", "left").fillna(0)


def utm_content_parse(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the `utm_content` tags on sales into city, show day and month, and standardise them."""
    datasets = Datasets(spark, input_dir, warehouse_dir)
    tagged_sales = datasets.sales().filter("utm_content <> ''")
    tag_counts = tagged_sales.groupBy("utm_content").agg(
        F.count("*").alias("order_count")
    )
    standard_tag = F.when(
        F.col("utm_day") > 0, format_content_tag("utm_city", "utm_day", "utm_month")
    )
    return decode_content_tags(tag_counts, datasets.aliases()).withColumn(
        "standard_tag", standard_tag
    )


def plan_vs_fact(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    date_from: date | None = None,
) -> DataFrame:
    """Compare planned and actual sales, keeping unplanned sales and plans without sales.

    The _pct columns are fractions of the plan, so -0.25 means 25% below plan.
    """
    datasets = Datasets(spark, input_dir, warehouse_dir)
    actuals = (
        datasets.daily_sales(date_from)
        .withColumn("event_id", F.col("event_id").cast("string"))
        .withColumnsRenamed({"tickets_sold": "fact_tickets", "revenue": "fact_revenue"})
    )

    def compute_diff(metric: str) -> Column:
        return or_default(f"fact_{metric}", 0) - or_default(f"plan_{metric}", 0)

    def compute_relative_diff(metric: str) -> Column:
        return ratio(
            F.col(f"fact_{metric}") - F.col(f"plan_{metric}"), f"plan_{metric}"
        )

    # Aggregating the union is equivalent to a full outer join, but allows date filter pushdown.
    grouped = union_by_name([datasets.plan(date_from), actuals]).groupBy(
        *SALES_PLAN.key
    )
    plan_agg_exprs = [*sums("plan_tickets"), *money_sums("plan_revenue")]
    return grouped.agg(
        *plan_agg_exprs, *sums("fact_tickets"), *money_sums("fact_revenue")
    ).withColumns(
        {
            "diff_tickets": compute_diff("tickets"),
            "diff_revenue": to_money(compute_diff("revenue")),
            "diff_tickets_pct": compute_relative_diff("tickets"),
            "diff_revenue_pct": compute_relative_diff("revenue"),
        }
    )


def sales_in_window(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    hours: int = 24,
) -> DataFrame:
    """Return the current sales paid in the last `hours` hours, up to but excluding `now`."""
    datasets = Datasets(spark, input_dir, warehouse_dir, now)
    return datasets.sales_between(now - timedelta(hours=hours), now)
