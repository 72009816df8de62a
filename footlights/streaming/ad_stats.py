"""Streaming ingestion of social ad statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footlights.clock import DEFAULT_NOW
from footlights.plans.ads.figures import (
    AD_ENTRIES,
    latest_ad_metrics,
    entry_versions,
    is_day_complete,
)
from footlights.sources.landing import Landing
from footlights.streaming.capture import process_new_rows, record_progress
from footlights.warehouse import job_run


def ads_cdc_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    batches: int = 1,
) -> DataFrame:
    """Ingest new ad statistics and return the latest metrics per completed day, city and ad."""
    landing = Landing(spark, input_dir)
    with job_run("ads_cdc_ingest", spark, output_dir, now) as run:

        def upsert_batch(stats: DataFrame) -> None:
            run.warehouse.upsert(AD_ENTRIES, entry_versions(stats))
            record_progress(run, "ad_stats", stats)

        process_new_rows(run, landing, "ad_stats", upsert_batch, batches)
    entries = run.warehouse.read(AD_ENTRIES).filter(is_day_complete(now))
    return latest_ad_metrics(entries, landing.read("ad_objects"))
