"""Return on social ad spend (ROAS) by day and city.

Sales and ad rows are unioned and aggregated rather than joined. This counts a city's spend once,
regardless of how many of its events had sales, and lets date filters be pushed down to both
scans, which a full outer join would prevent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, days_ago
from footlights.functions.numbers import to_money, ratio, sum_money
from footlights.functions.text import or_default
from footlights.functions.times import is_between_dates
from footlights.operators.frames import money_sums, union_by_name, sums
from footlights.operators.ranking import mark_top_n
from footlights.plans.datasets import Datasets

_CITY_DAY_KEY = ["d", "city"]


def _ratio_of_sums(numerator_col: str, denominator_col: str, scale: int = 1) -> Column:
    return ratio(F.sum(numerator_col), F.sum(denominator_col), scale)


def bi_ads_daily(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    date_from: date | None = None,
) -> DataFrame:
    """Aggregate social ad metrics per day and canonical city, including CTR, CPC and CPM."""
    ads = Datasets(spark, input_dir, warehouse_dir, now).ad_figures_by_city(date_from)
    return ads.groupBy(F.col("stat_date").alias("d"), "city").agg(
        *sums("impressions", "clicks"),
        *money_sums("spend"),
        _ratio_of_sums("clicks", "impressions", 100).alias("ctr_pct"),
        _ratio_of_sums("spend", "clicks").alias("cpc"),
        _ratio_of_sums("spend", "impressions", 1000).alias("cpm"),
        F.max("loaded_at").alias("loaded_at"),
    )


def roi_daily(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    date_from: date | None = None,
) -> DataFrame:
    """Compare sales to social ad spend for every day and city that has either."""
    datasets = Datasets(spark, input_dir, warehouse_dir, now)
    sales = datasets.orders_by_city(date_from).withColumnRenamed(
        "net_revenue", "revenue"
    )
    ads = datasets.ad_figures_by_city(date_from)
    ads = ads.withColumnsRenamed({"stat_date": "d", "loaded_at": "ads_at"})
    revenue = F.sum("revenue")
    profit = sum_money("revenue") - sum_money("spend")
    by_day_and_city = union_by_name([sales, ads]).groupBy(*_CITY_DAY_KEY)
    return by_day_and_city.agg(
        *money_sums("revenue"),
        *sums("tickets_sold", "impressions", "clicks"),
        *money_sums("spend"),
        or_default(_ratio_of_sums("revenue", "spend"), 0.0).alias("roas"),
        _ratio_of_sums("spend", "clicks").alias("cpc"),
        _ratio_of_sums("spend", "tickets_sold").alias("cpt"),
        to_money(profit).alias("profit"),
        ratio(profit, revenue, 100).alias("profit_margin_pct"),
        _ratio_of_sums("tickets_sold", "clicks", 100).alias("conversion_pct"),
        F.coalesce(F.max("loaded_at"), F.max("ads_at")).alias("loaded_at"),
    )


def roi_on_sales_days(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    top: int = 20,
) -> DataFrame:
    """Return ROAS per day and city with sales; rank the past week's top N by date, then revenue."""
    roi_with_sales = roi_daily(spark, input_dir, warehouse_dir, now=now).filter(
        "revenue IS NOT NULL"
    )
    metric_cols = (
        "tickets_sold",
        "spend",
        "clicks",
        "impressions",
        "roas",
        "cpc",
        "cpt",
    )
    metrics = roi_with_sales.selectExpr(
        *_CITY_DAY_KEY, "revenue AS net_revenue", *metric_cols
    )
    order_by = [F.desc("d"), F.desc("net_revenue"), "city"]
    is_recent = F.col("d") >= days_ago(now, 7)
    return mark_top_n(
        metrics.fillna(0), "recent_position", top, order_by, _CITY_DAY_KEY, is_recent
    )


def _performance_metrics() -> list[Column]:
    return [
        _ratio_of_sums("revenue", "spend").alias("roas"),
        _ratio_of_sums("spend", "clicks").alias("cpc"),
        _ratio_of_sums("spend", "tickets_sold").alias("cpt"),
        F.avg("roas").alias("avg_roas"),
    ]


def _dashboard_filter(now: datetime, days: int, cities: Sequence[str]) -> Column:
    """Build a filter on the date range ending today and the canonical `cities` (all if empty)."""
    is_recent = is_between_dates("d", days_ago(now, days), now.date())
    return is_recent & F.col("city").isin(*cities) if cities else is_recent


def dashboard_trend(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 30,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Return the dashboards' daily time series of revenue, tickets, spend and ROAS."""
    return (
        roi_daily(
            spark, input_dir, warehouse_dir, now=now, date_from=days_ago(now, days)
        )
        .filter(_dashboard_filter(now, days, cities))
        .groupBy("d")
        .agg(
            *money_sums("revenue"),
            *sums("tickets_sold"),
            *money_sums("spend"),
            *_performance_metrics(),
        )
    )


def dashboard_kpis(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 30,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Compute the KPIs for the sales, marketing and city dashboards as a single row."""
    daily_roi = roi_daily(
        spark, input_dir, warehouse_dir, now=now, date_from=days_ago(now, days)
    )
    return daily_roi.filter(_dashboard_filter(now, days, cities)).agg(
        *money_sums("revenue"),
        *sums("tickets_sold"),
        _ratio_of_sums("revenue", "tickets_sold").alias("avg_ticket"),
        *money_sums("spend"),
        *sums("clicks"),
        *_performance_metrics(),
        F.count_distinct("city").alias("cities"),
    )


def city_performance(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 30,
    cities: Sequence[str] = (),
    top: int = 10,
) -> DataFrame:
    """Return city totals, marking the top N and, among those with spend, bottom N by mean ROAS."""
    totals = (
        roi_daily(
            spark, input_dir, warehouse_dir, now=now, date_from=days_ago(now, days)
        )
        .filter(_dashboard_filter(now, days, cities))
        .groupBy("city")
        .agg(
            *money_sums("revenue"),
            *sums("tickets_sold"),
            *money_sums("spend"),
            *sums("clicks", "impressions"),
            *_performance_metrics(),
        )
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = F.round("avg_roas", 6)
    ranked = mark_top_n(totals, "top_position", top, [score.desc(), "city"], ["city"])
    return mark_top_n(
        ranked, "bottom_position", top, [score, "city"], ["city"], F.col("spend") > 0
    )
