"""Daily sales and ad marts, rebuilt by date range. Amounts are in minor currency units."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange, resolve_date_range
from footlights.functions.numbers import to_minor_units
from footlights.operators.cities import canonical_city
from footlights.operators.frames import union_with_label, sums
from footlights.plans.ads.export import AD_STAGING, build_ad_staging
from footlights.plans.datasets import Datasets
from footlights.warehouse import Run, Table, Warehouse, by_day, job_run

SALES_MART = Table(
    "sales_mart",
    """event_date date, sale_date date, city string, event_name string, tickets_sold bigint,
    revenue_minor bigint, refunds_minor bigint, net_minor bigint""",
    by_day("event_date"),
    key=("event_date", "sale_date", "city", "event_name"),
)
ADS_MART = Table(
    "ads_mart",
    "stat_date date, city string, impressions bigint, clicks bigint, spend_minor bigint",
    by_day("stat_date"),
    key=("stat_date", "city"),
)


def build_sales_mart(report_lines: DataFrame) -> DataFrame:
    """Aggregate current report lines by business date, report date, city and event name."""
    lines = report_lines.withColumnRenamed("report_date", "sale_date")
    return lines.groupBy(*SALES_MART.key).agg(
        F.sum("tickets_sold").alias("tickets_sold"),
        F.sum(to_minor_units("revenue")).alias("revenue_minor"),
        F.sum(to_minor_units("refunds_amount")).alias("refunds_minor"),
        F.sum(to_minor_units("net_revenue")).alias("net_minor"),
    )


def build_ads_mart(staged_ads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate staged ad metrics by day and canonical city."""
    by_city = canonical_city(staged_ads, aliases).groupBy(*ADS_MART.key)
    return by_city.agg(*sums("impressions", "clicks", "spend_minor"))


def _dates_to_rebuild(
    run: Run,
    mart: Table,
    date_from: date | None,
    date_to: date | None,
    days: int | None,
) -> DateRange | None:
    """Return the requested date range, or None for a full rebuild.

    Passing `days` without `date_to` triggers a full rebuild if the mart does not exist yet.
    """
    dates = resolve_date_range(run.now, date_from, date_to, days)
    return None if days and not date_to and not run.warehouse.holds(mart) else dates


def rebuild_sales_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    date_from: date | None = None,
    date_to: date | None = None,
    days: int | None = None,
    staged: bool = False,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Rebuild the sales mart for a date range, the last `days` days, or all dates by default.

    Partitions with no remaining rows are cleared. With `staged`, report lines are read from the
    warehouse instead of the landing zone.
    """
    with job_run("rebuild_sales_mart", spark, output_dir, now) as run:
        datasets = Datasets.of_run(run, input_dir, staged, landed_before)
        dates = _dates_to_rebuild(run, SALES_MART, date_from, date_to, days)
        lines = datasets.report_lines(dates and dates.first)
        run.warehouse.replace(SALES_MART, build_sales_mart(lines), dates)
    return run.warehouse.read(SALES_MART)


def rebuild_ads_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    date_from: date | None = None,
    date_to: date | None = None,
    days: int | None = None,
    staged: bool = False,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Rebuild the ad mart for a date range, the last `days` days, or all dates by default.

    Partitions with no remaining rows are cleared. With `staged`, ad metrics are read from the
    warehouse instead of the landing zone.
    """
    with job_run("rebuild_ads_mart", spark, output_dir, now) as run:
        datasets = Datasets.of_run(run, input_dir, staged, landed_before)
        dates = _dates_to_rebuild(run, ADS_MART, date_from, date_to, days)
        staged_ads = datasets.staged_ads(dates and dates.first)
        run.warehouse.replace(
            ADS_MART, build_ads_mart(staged_ads, datasets.aliases()), dates
        )
    return run.warehouse.read(ADS_MART)


def marts_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Stage social ads, then rebuild the ad and sales marts for a historical date range.

    The range defaults to the last two full months. A failed step aborts the run, and rerunning is
    safe. Returns a daily summary of both marts.
    """
    last_month = DateRange.month_before(now.date())
    start_date = date_from or DateRange.month_before(last_month.first).first
    with job_run("marts_backfill", spark, output_dir, now) as run:
        dates = resolve_date_range(now, start_date, date_to or last_month.last)
        warehouse = run.warehouse
        datasets = Datasets(spark, input_dir, now=now)
        stats = datasets.landed("ad_stats")
        ad_objects = datasets.landed("ad_objects")
        warehouse.replace(
            AD_STAGING,
            build_ad_staging(stats, ad_objects, dates.first, dates.last),
            dates,
        )
        staged_ads = warehouse.read(AD_STAGING, dates)
        warehouse.replace(
            ADS_MART, build_ads_mart(staged_ads, datasets.aliases()), dates
        )
        warehouse.replace(SALES_MART, build_sales_mart(datasets.report_lines()), dates)
    return summarise_marts(warehouse)


def summarise_marts(warehouse: Warehouse) -> DataFrame:
    """Summarise each mart by day: row count, clicks or tickets, and spend or net revenue."""
    ads = warehouse.read(ADS_MART).select("stat_date", "clicks", "spend_minor")
    sales = warehouse.read(SALES_MART).select("event_date", "tickets_sold", "net_minor")
    columns = ("d", "units", "amount_minor")
    return (
        union_with_label(
            "mart", {"ads": ads.toDF(*columns), "sales": sales.toDF(*columns)}
        )
        .groupBy("mart", "d")
        .agg(F.count("*").alias("row_count"), *sums("units", "amount_minor"))
    )
