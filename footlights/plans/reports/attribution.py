"""Return on ad spend across both ad networks, by UTM tag, campaign, channel and day."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, days_ago
from footlights.functions.numbers import from_minor_units, to_money, ratio, sum_money
from footlights.functions.tags import UTM_COLUMNS, source_or_unknown
from footlights.operators.cities import with_advertised_show
from footlights.operators.frames import money_sums, union_by_name, sums
from footlights.operators.joins import lookup
from footlights.plans.ads.social import campaign_names
from footlights.plans.datasets import Datasets

# ROMI thresholds: a day is yellow at or above BREAK_EVEN_RETURN, and green above GOOD_RETURN.
BREAK_EVEN_RETURN = Decimal(1)
GOOD_RETURN = Decimal("1.5")


def romi(revenue_col: str, spend_col: str) -> Column:
    """Compute return on marketing investment (revenue / spend); null unless spend is positive."""
    return F.when(F.col(spend_col) > 0, ratio(revenue_col, spend_col))


def _with_tagged_city(df: DataFrame, datasets: Datasets) -> DataFrame:
    """Set `city` to the city parsed from `utm_content`, or '' if there is none."""
    return with_advertised_show(df, datasets.aliases()).withColumn(
        "city", F.col("utm_city")
    )


def marketing_costs_daily(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate daily spend by ad network and the five UTM tags."""
    ads = Datasets(spark, input_dir, warehouse_dir).ad_days()
    return ads.groupBy("d", "source", *UTM_COLUMNS).agg(*money_sums("spend"))


def romi_daily(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attribute sales to spend by day and all five UTM tags, keeping unmatched sales and spend."""
    datasets = Datasets(spark, input_dir, warehouse_dir)
    sales = datasets.sales().selectExpr(
        "sales_date AS d", *UTM_COLUMNS, "revenue", "tickets_sold"
    )
    costs = datasets.ad_days().select("d", *UTM_COLUMNS, "spend")
    # Aggregating the union is equivalent to a full outer join of each side's totals, and partial
    # aggregation reduces the skewed untagged group before the shuffle.
    return (
        union_by_name([sales, costs])
        .withColumn("utm_source", source_or_unknown("utm_source"))
        .groupBy("d", *UTM_COLUMNS)
        .agg(*money_sums("revenue"), *sums("tickets_sold"), *money_sums("spend"))
        .withColumns(
            {
                "roas": ratio("revenue", "spend"),
                "profit": to_money(F.col("revenue") - F.col("spend")),
            }
        )
    )


def marketing_daily_status(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare daily reported net revenue to total ad spend and assign a red/yellow/green status."""
    datasets = Datasets(spark, input_dir, warehouse_dir)
    reported_revenue = datasets.report_lines().selectExpr(
        "event_date AS d", "net_revenue"
    )
    daily_totals = (
        union_by_name(
            [
                reported_revenue,
                datasets.ad_days().selectExpr("d", "spend AS spend_total"),
            ]
        )
        .groupBy("d")
        .agg(*money_sums("net_revenue", "spend_total"))
        .filter("net_revenue IS NOT NULL")
    )
    # Compare decimals so floating-point error cannot push a ROMI of exactly 1.5 over the threshold.
    revenue = F.col("net_revenue")
    spend = F.col("spend_total")
    status = (
        F.when((spend > 0) & (revenue > spend * GOOD_RETURN), "green")
        .when((spend > 0) & (revenue >= spend * BREAK_EVEN_RETURN), "yellow")
        .otherwise("red")
    )
    return daily_totals.withColumns(
        {"romi": romi("net_revenue", "spend_total"), "romi_status": status}
    )


def marketing_by_channel(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each network's spend per day and tagged city, with that city's total net revenue."""
    datasets = Datasets(spark, input_dir, warehouse_dir)
    sales = (
        datasets.city_sales()
        .filter("city <> ''")
        .selectExpr("d", "city", "revenue AS net_revenue")
    )
    return (
        _with_tagged_city(datasets.ad_days(), datasets)
        .groupBy("d", "city", "source")
        .agg(sum_money("spend").alias("spend_total"))
        .join(sales, ["d", "city"], "left")
        .withColumn("romi", romi("net_revenue", "spend_total"))
    )


def _campaign_totals(
    datasets: Datasets, days: int, *extra_group_cols: str
) -> DataFrame:
    def zero_if_no_clicks(metric: Column) -> Column:
        return F.when(F.col("clicks") > 0, metric).otherwise(0.0)

    agg_exprs = [*sums("impressions", "clicks"), *money_sums("spend")]
    ads_by_tag = datasets.ad_days(days_ago(datasets.now, days)).groupBy(
        *extra_group_cols, "utm_campaign", "utm_content"
    )
    return (
        _with_tagged_city(ads_by_tag.agg(*agg_exprs), datasets)
        .groupBy(*extra_group_cols, F.col("utm_campaign").alias("campaign"), "city")
        .agg(*agg_exprs)
        .withColumn("ctr", zero_if_no_clicks(ratio("clicks", "impressions")))
        .withColumn("cpc", zero_if_no_clicks(ratio("spend", "clicks")))
    )


def ad_channel_totals(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 30,
) -> DataFrame:
    """Sum each network's recent impressions, clicks and spend per campaign and tagged city."""
    return _campaign_totals(
        Datasets(spark, input_dir, warehouse_dir, now), days, "source"
    )


def social_campaigns_daily(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum social ad metrics per campaign and day; campaigns with none get one zero-filled row."""
    datasets = Datasets(spark, input_dir, warehouse_dir)
    daily_metrics = (
        datasets.staged_ads()
        .groupBy("campaign_id", "stat_date")
        .agg(
            F.count("*").alias("ads"),
            *sums("impressions", "clicks"),
            from_minor_units(F.sum("spend_minor")).alias("spend"),
        )
    )
    campaigns = campaign_names(datasets.landed("ad_objects"))
    return campaigns.join(daily_metrics, "campaign_id", "full").fillna(0).fillna("")


def campaign_performance(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 30,
) -> DataFrame:
    """Compare recent campaigns per city across both networks, sorted by ROMI descending.

    Each campaign's ROMI uses the total revenue attributed to its city by `utm_content`.
    """
    datasets = Datasets(spark, input_dir, warehouse_dir, now)
    revenue_by_tag = (
        datasets.sales(days_ago(now, days))
        .groupBy("utm_content")
        .agg(*money_sums("revenue"))
    )
    city_revenue = (
        _with_tagged_city(revenue_by_tag, datasets)
        .filter("city <> ''")
        .groupBy("city")
        .agg(sum_money("revenue").alias("city_revenue"))
    )
    return (
        lookup(_campaign_totals(datasets, days), city_revenue, "city")
        .withColumn("romi", romi("city_revenue", "spend"))
        .orderBy(F.desc_nulls_last("romi"), "campaign", "city")
    )
