"""Return on ad spend (ROAS), updated incrementally from raw pages via the sales and ads marts.

Each batch is landed, its order changes and ad entries are ingested, and the affected dates are
rebuilt in the marts. A new listing can reassign, retag or remove an ad, which affects every month
in which that ad has metrics.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import from_minor_units, ratio
from footlights.functions.text import or_default
from footlights.operators.cities import canonical_city
from footlights.operators.frames import collect_distinct_dates, union_by_name, sums
from footlights.plans.ads.changes import following_ads
from footlights.plans.ads.figures import (
    AD_ENTRIES,
    latest_ad_metrics,
    entry_versions,
    is_day_complete,
)
from footlights.plans.ads.social import extract_ad_details
from footlights.plans.marts.incremental import (
    LIVE_ADS_MART,
    LIVE_SALES_MART,
    build_live_ads_mart,
    build_live_sales_mart,
)
from footlights.plans.marts.order_state import CHANGE_LOG, live_orders, build_change_log
from footlights.plans.raw import pages
from footlights.plans.raw.numbering import with_place
from footlights.session import run_concurrently
from footlights.sources.landing import Landing
from footlights.streaming.capture import process_new_rows
from footlights.warehouse import Warehouse, job_run

# Stores raw city names and includes the incomplete day, so that neither a new city alias nor a
# date rollover requires a rebuild.
STREAMED_ADS_MART = replace(LIVE_ADS_MART, name="streamed_ads_mart")

_ROUTES = (pages.CHANGES, pages.LISTINGS, pages.STATISTICS)


def _read_stored_batch_rows(
    warehouse: Warehouse, route: pages.Route, batch: DataFrame
) -> DataFrame:
    """Read the stored rows for a batch's pages, including any written by an interrupted attempt."""
    route_pages = batch.filter(F.col("feed").isin(*route.feeds))
    rows = route.table.as_read(warehouse.stored_near(route.table, route_pages))
    return with_place(warehouse, rows, route.table.key[0]).join(
        route_pages, "page_id", "left_semi"
    )


def _update_sales(warehouse: Warehouse, batch: DataFrame) -> None:
    change_log = build_change_log(
        _read_stored_batch_rows(warehouse, pages.CHANGES, batch)
    )
    if affected_dates := collect_distinct_dates(change_log, "event_date"):
        warehouse.append_new(CHANGE_LOG, change_log, unique=True)
        orders = live_orders(warehouse.read(CHANGE_LOG, affected_dates))
        warehouse.replace(
            LIVE_SALES_MART, build_live_sales_mart(orders), affected_dates
        )


def _update_ads(warehouse: Warehouse, batch: DataFrame) -> None:
    entries = entry_versions(
        _read_stored_batch_rows(warehouse, pages.STATISTICS, batch)
    )
    warehouse.upsert(AD_ENTRIES, entries)
    ad_objects = warehouse.read(pages.AD_OBJECTS)
    details = extract_ad_details(ad_objects).select(
        "ad_id", "campaign_id", "utm_content"
    )
    with following_ads(
        warehouse, STREAMED_ADS_MART, details, entries
    ) as affected_dates:
        if affected_dates:
            metrics = latest_ad_metrics(
                warehouse.read(AD_ENTRIES, affected_dates), ad_objects
            )
            warehouse.replace(
                STREAMED_ADS_MART, build_live_ads_mart(metrics), affected_dates
            )


def compute_returns_from_marts(
    warehouse: Warehouse, aliases: DataFrame, now: datetime
) -> DataFrame:
    """Compute ROAS per day and canonical city, counting spend from completed days only."""
    sales = warehouse.read(LIVE_SALES_MART).withColumnRenamed("event_date", "d")
    ads = warehouse.read(STREAMED_ADS_MART).filter(is_day_complete(now))
    return (
        canonical_city(
            union_by_name([sales, ads.withColumnRenamed("stat_date", "d")]), aliases
        )
        .groupBy("d", "city")
        .agg(
            from_minor_units(F.sum("net_minor")).alias("revenue"),
            *sums("tickets_sold", "impressions", "clicks"),
            from_minor_units(F.sum("spend_minor")).alias("spend"),
        )
        .withColumn("roas", or_default(ratio("revenue", "spend"), 0.0))
    )


def raw_to_roi_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    batches: int = 3,
) -> DataFrame:
    """Ingest new raw pages, update the sales and ads marts, and report return on ad spend."""
    landing = Landing(spark, input_dir)
    with job_run("raw_to_roi_refresh", spark, output_dir, now) as run:
        counters = Counter()

        def process_batch(batch: DataFrame) -> None:
            counters.update(pages.store_pages(run.warehouse, batch, _ROUTES))
            updates = (_update_sales, _update_ads)
            run_concurrently(
                spark, [partial(update, run.warehouse, batch) for update in updates]
            )

        process_new_rows(run, landing, "raw_pages", process_batch, batches)
        run.note(**counters)
    return compute_returns_from_marts(run.warehouse, landing.read("city_aliases"), now)
