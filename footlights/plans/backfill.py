"""Backfill a new warehouse with recent history for sales and both ad networks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange, resolve_date_range
from footlights.functions.numbers import ratio
from footlights.operators.frames import money_sums, union_with_label, sums
from footlights.plans.ads.search import SEARCH_ADS, search_ads_ingest
from footlights.plans.ads.social import SOCIAL_ADS, social_ads_ingest
from footlights.plans.ticketing.lists import LEGACY_SALES, legacy_sales_load
from footlights.warehouse import Warehouse, job_run

LOADS = {
    "sales": legacy_sales_load,
    "social": social_ads_ingest,
    "search": search_ads_ingest,
}


def sources_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 90,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Backfill legacy API sales and both ad networks, returning a daily summary for verification.

    The range ends on `date_to` (default: today) and starts on `date_from` (default: `days` before
    the end). Each source loads in a separate job run, and the first failure aborts the rest. The
    backfill is idempotent for repeated or overlapping ranges. Each source's latest date is
    recorded in the run log.
    """
    end_date = date_to or now.date()
    with job_run("sources_backfill", spark, output_dir, now) as run:
        dates = resolve_date_range(
            now, date_from or end_date - timedelta(days=days), end_date
        )
        for load in LOADS.values():
            load(
                spark,
                input_dir,
                run.warehouse.root,
                now=now,
                date_from=dates.first,
                date_to=end_date,
            )
        history = summarise_daily_history(run.warehouse, dates)
        max_date_exprs = (
            f"max(if({name}_rows > 0, d, NULL)) AS latest_{name}_date" for name in LOADS
        )
        run.note(**history.selectExpr(*max_date_exprs).first().asDict())
    return history


def summarise_daily_history(warehouse: Warehouse, dates: DateRange) -> DataFrame:
    """Return daily row counts per source, sales, spend per network and ROMI on total spend."""
    sales = warehouse.read(LEGACY_SALES.table, dates).withColumnRenamed(
        "event_date", "d"
    )
    sources = {
        "sales": sales.selectExpr(
            "d", "tickets_sold", "revenue - refunds AS net_revenue"
        )
    }
    for name, table in {"social": SOCIAL_ADS, "search": SEARCH_ADS}.items():
        ads = warehouse.read(table, dates)
        sources[name] = ads.selectExpr("stat_date AS d", f"spend AS {name}_spend")

    def count_source_rows(name: str) -> Column:
        return F.count_if(F.col("source") == name).alias(f"{name}_rows")

    amount_sums = money_sums("net_revenue", "social_spend", "search_spend")
    by_day = union_with_label("source", sources).groupBy("d")
    totals = by_day.agg(
        *map(count_source_rows, sources), *sums("tickets_sold"), *amount_sums
    )
    total_spend = F.zeroifnull("social_spend") + F.zeroifnull("search_spend")
    return totals.withColumn(
        "romi", F.when(total_spend > 0, ratio("net_revenue", total_spend))
    )
