"""Social ad metrics enriched with names and an inferred city, for CSV export and the ad mart."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.city_names import looks_like_city, normalize_city_name
from footlights.functions.numbers import to_minor_units
from footlights.functions.tags import UTM_COLUMNS, UTM_SCHEMA
from footlights.functions.text import folded
from footlights.functions.times import is_between_dates
from footlights.operators.frames import collect_distinct_dates
from footlights.operators.joins import lookup
from footlights.plans.ads.social import (
    AD_DAY_KEY,
    ENTRY_LINEAGE,
    ENTRY_VERSION,
    campaign_names,
    extract_ad_details,
    build_social_ads_daily,
)
from footlights.session import scratch_dir
from footlights.sources.landing import Landing
from footlights.warehouse import Table, by_month, job_run

# Columns used to infer an ad's city, in priority order (most explicit first).
CITY_SOURCES = ("utm_term", "utm_campaign", "ad_name", "campaign_name", "cities")

AD_STAGING = Table(
    "social_ads_staging",
    f"""stat_date date, account_id bigint, campaign_id bigint, ad_id bigint, campaign_name string,
    ad_name string, city string, impressions bigint, clicks bigint, spend_minor bigint,
    {UTM_SCHEMA}, dedup_key decimal(20,0)""",
    by_month("stat_date"),
    key=AD_DAY_KEY,
    version=ENTRY_VERSION,
    lineage=ENTRY_LINEAGE,
    revised=True,
)


@cache
def _first_city_candidate() -> Column:
    candidates = (
        F.struct(F.lit(name).alias("source"), folded(name).alias("text"))
        for name in CITY_SOURCES
    )
    return F.get(
        F.filter(F.array(*candidates), lambda entry: looks_like_city(entry["text"])), 0
    )


def infer_ad_cities(ad_objects: DataFrame) -> DataFrame:
    """Return ad details with the inferred `city` and the `source` column it came from."""
    ads = extract_ad_details(ad_objects)
    return (
        lookup(ads, campaign_names(ad_objects), "campaign_id")
        .withColumn("guess", _first_city_candidate())
        .select(
            *ads.columns,
            normalize_city_name(F.col("guess.text")).alias("city"),
            "guess.source",
        )
    )


def build_ad_staging(
    stats: DataFrame,
    ad_objects: DataFrame,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Build ad staging rows: the latest metrics with names, city and a numeric dedup key."""
    digest = F.md5(F.concat_ws("|", *AD_DAY_KEY, *UTM_COLUMNS))
    first_64_bits = F.conv(F.substring(digest, 1, 16), 16, 10)
    daily_ads = build_social_ads_daily(stats, infer_ad_cities(ad_objects))
    staging_df = (
        lookup(daily_ads, campaign_names(ad_objects), "campaign_id")
        .filter(is_between_dates("stat_date", date_from, date_to))
        .fillna("", ["campaign_name", "ad_name", "city"])
        .withColumns({column: F.lower(column) for column in UTM_COLUMNS})
        .withColumns(
            {"spend_minor": to_minor_units("spend"), "dedup_key": first_64_bits}
        )
    )
    return AD_STAGING.as_stored(staging_df)


def export_csv(df: DataFrame, output_dir: str, now: datetime) -> str:
    """Write UTF-8 CSV files with a header to a new directory and return its path."""
    export_dir = (
        f"{output_dir}/exports/social_ads_{now:%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    )
    df.write.csv(
        export_dir,
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return export_dir


def ad_city_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each social ad's city from its UTM tags, names and targeting."""
    ad_objects = Landing(spark, input_dir).read("ad_objects")
    return infer_ad_cities(ad_objects).select("ad_id", "city", "source")


def social_ads_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    date_from: date | None = None,
    date_to: date | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Export enriched social ad metrics as CSV and stage them. A dry run writes only the CSV."""

    def build_staging_df() -> DataFrame:
        landing = Landing(spark, input_dir)
        stats = landing.read("ad_stats")
        ad_objects = landing.read("ad_objects")
        return build_ad_staging(stats, ad_objects, date_from, date_to)

    if dry_run:
        staging_df = AD_STAGING.as_read(build_staging_df())
        export_csv(
            staging_df, output_dir or scratch_dir(spark, "social_ads_export"), now
        )
        return staging_df
    with job_run("social_ads_export", spark, output_dir, now) as run:
        staging_df = run.cache(build_staging_df())
        run.note(
            exported_to=export_csv(
                AD_STAGING.as_read(staging_df), run.warehouse.root, now
            )
        )
        # Overwrite whole days: a moved or deleted ad gets a new key, so its old row must be removed.
        run.warehouse.replace(
            AD_STAGING, staging_df, collect_distinct_dates(staging_df, "stat_date")
        )
    return run.warehouse.read(AD_STAGING)
