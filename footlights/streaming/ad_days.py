"""Finalize each social ad's daily metrics once, after the ad network has stopped restating them.

As in CDC ingestion, entries are stored as reported and the ad's campaign and link are joined at
read time. An ad that is reassigned after its day was finalized therefore still has a single row.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.times import to_local_date
from footlights.operators.frames import union_by_name
from footlights.plans.ads.figures import (
    AD_ENTRIES,
    AD_METRICS_KEY,
    entry_versions,
    is_day_complete,
    with_campaign_and_city,
)
from footlights.sources.landing import Landing
from footlights.streaming.deliveries import (
    BATCH_LINEAGE,
    Delivery,
    Outputs,
    read_landing_stream,
    count_copies,
    get_latest_per_day,
    with_watermark,
)
from footlights.warehouse import Table, by_month, job_run

# Each fetch also re-requests the day before the latest one.
FETCH_OVERLAP = timedelta(days=1)

SETTLED_ENTRIES = replace(
    AD_ENTRIES, name="settled_ad_entries", lineage=BATCH_LINEAGE, versioned=False
)
LATE_ENTRIES = Table(
    "late_ad_entries",
    f"{AD_ENTRIES.columns}, copies bigint",
    by_month("stat_date"),
    key=("batch_id", "stat_id", "entry_no"),
    lineage=BATCH_LINEAGE,
)

_METRIC_COLUMNS = ("impressions", "clicks", "spend")


def _is_late(mark: Column) -> Column:
    return F.col("stat_date") < to_local_date(mark)


def _route_entries(arrived: DataFrame, settled: DataFrame, mark: Column) -> Outputs:
    late = count_copies(arrived.filter(_is_late(mark)))
    return {SETTLED_ENTRIES: settled, LATE_ENTRIES: late}


def close_ad_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Finalize each ad's metrics for day D once data for day D+2 starts to arrive.

    Returns both finalized and still-open metrics, each with its most recent late restatement.
    Entries for an incomplete day are skipped, because later fetches include that day again.
    """
    landing = Landing(spark, input_dir)
    with job_run("close_ad_days", spark, output_dir, now) as run:
        entries = entry_versions(read_landing_stream(landing, "ad_stats")).filter(
            is_day_complete(now)
        )
        watermarked = with_watermark(entries, "stat_date", FETCH_OVERLAP)
        delivery = Delivery(run)
        latest_per_day = get_latest_per_day(
            watermarked, AD_ENTRIES.key, AD_ENTRIES.version
        )
        delivery.take(entries, latest_per_day, _route_entries, LATE_ENTRIES, _is_late)
    on_time = run.warehouse.read(SETTLED_ENTRIES), delivery.checkpoint.open_rows(
        AD_ENTRIES.schema
    )
    late = run.warehouse.read(LATE_ENTRIES).dropDuplicates(["stat_id", "entry_no"])
    enriched = with_campaign_and_city(
        union_by_name([*on_time, late]), landing.read("ad_objects")
    )
    return _compare_with_restatements(enriched, delivery.closed_in("stat_date"))


def _compare_with_restatements(entries: DataFrame, closed_in: Column) -> DataFrame:
    metrics = F.struct(*AD_ENTRIES.version, *_METRIC_COLUMNS)
    is_late = F.isnotnull("copies")
    latest = entries.groupBy(*AD_METRICS_KEY).agg(
        F.max(F.when(~is_late, metrics)).alias("in_time"),
        F.count_if(is_late).alias("late_entries"),
        F.max(F.when(is_late, metrics)).alias("restated"),
    )
    return latest.select(
        *AD_METRICS_KEY,
        closed_in.alias("closed_in"),
        *(f"in_time.{name}" for name in _METRIC_COLUMNS),
        "late_entries",
        *(
            F.col(f"restated.{name}").alias(f"restated_{name}")
            for name in _METRIC_COLUMNS
        ),
    )
