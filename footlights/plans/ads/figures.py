"""The latest social ad metrics per day, reported city and ad, maintained by continuous capture.

Only values reported by the network are stored. The ad's campaign and link are joined, and
incomplete days filtered out, at read time. As a result, a moved, retagged or deleted ad is never
double-counted, and today's entries become visible tomorrow without a reload.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.clock import days_ago
from footlights.functions.numbers import MONEY
from footlights.functions.tags import UNKNOWN
from footlights.functions.text import first_non_empty
from footlights.operators.versions import latest_by
from footlights.plans.ads.social import (
    ENTRY_LINEAGE,
    ENTRY_VERSION,
    extract_ad_details,
    explode_ad_stats,
    with_ad_details,
)
from footlights.warehouse import Table, by_month

# The network's metrics for a day are only complete after that day ends.
SOURCE_LAG_DAYS = 1
AD_METRICS_KEY = ("stat_date", "city", "campaign_id", "ad_id")

AD_ENTRIES = Table(
    "ad_entries",
    f"""stat_date date, ad_id bigint, reported_campaign bigint, city_tag string,
    impressions bigint, clicks bigint, spend {MONEY}, {ENTRY_LINEAGE}""",
    by_month("stat_date"),
    key=("stat_date", "ad_id", "reported_campaign", "city_tag"),
    version=ENTRY_VERSION,
    versioned=True,
)


def entry_versions(stats: DataFrame) -> DataFrame:
    """Explode fetched ad stats and return all valid entries in the `ad_entries` schema."""
    return AD_ENTRIES.as_read(explode_ad_stats(stats).filter("accepted"))


def with_campaign_and_city(entries: DataFrame, ad_objects: DataFrame) -> DataFrame:
    """Add each entry's campaign and city, falling back to `utm_content` if no city was reported."""
    city = first_non_empty("city_tag", F.lower("utm_content"), default=UNKNOWN)
    return with_ad_details(entries, extract_ad_details(ad_objects)).withColumn(
        "city", city
    )


def latest_ad_metrics(entries: DataFrame, ad_objects: DataFrame) -> DataFrame:
    """Return the latest metrics per day, city, campaign and ad."""
    latest = latest_by(
        with_campaign_and_city(entries, ad_objects), AD_METRICS_KEY, ENTRY_VERSION
    )
    loaded_at = F.col("fetched_at").alias("loaded_at")
    return latest.select(*AD_METRICS_KEY, "impressions", "clicks", "spend", loaded_at)


def is_day_complete(now: datetime) -> Column:
    """Return a predicate that is true when the network's metrics for `stat_date` are complete."""
    return F.col("stat_date") <= days_ago(now, SOURCE_LAG_DAYS)
