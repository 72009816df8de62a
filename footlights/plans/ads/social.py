"""Social ad ingestion: flatten nested stats into one row per ad and day."""

from __future__ import annotations

from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import MONEY, parse_number
from footlights.functions.tags import UTM_COLUMNS, UTM_SCHEMA, link_tags
from footlights.functions.text import folded, or_default
from footlights.functions.times import parse_date_prefix, is_between_dates
from footlights.operators.cities import SHOW_SCHEMA, with_advertised_show
from footlights.operators.frames import union_by_name, with_pushdown_barrier
from footlights.operators.joins import lookup
from footlights.plans.ads.changes import following_ads
from footlights.sources.landing import Landing
from footlights.warehouse import Table, by_month, job_run

AD_DAY_KEY = ("stat_date", "account_id", "campaign_id", "ad_id")
ENTRY_VERSION = ("fetched_at", "stat_id", "entry_no")
ENTRY_LINEAGE = "fetched_at timestamp_ntz, stat_id bigint, entry_no int"

SOCIAL_ADS = Table(
    "social_ads_daily",
    f"""stat_date date, account_id bigint, campaign_id bigint, ad_id bigint, impressions bigint,
    clicks bigint, spend {MONEY}, {UTM_SCHEMA}, {SHOW_SCHEMA}""",
    by_month("stat_date"),
    key=AD_DAY_KEY,
    version=ENTRY_VERSION,
    lineage=f"{ENTRY_LINEAGE}, reported_campaign bigint",
    revised=True,
)


@cache
def _entry_columns() -> dict[str, Column]:
    return {
        "stat_date": parse_date_prefix("entry.day"),
        "impressions": or_default("entry.impressions", 0),
        "clicks": or_default("entry.clicks", 0),
        "spend": or_default(parse_number("entry.spent"), 0),
    }


def extract_ad_details(ad_objects: DataFrame) -> DataFrame:
    """Return each ad with its campaign, name, targeting and the UTM tags from its link."""
    return ad_objects.filter("kind = 'ad'").select(
        F.col("object_id").alias("ad_id"),
        "campaign_id",
        F.col("name").alias("ad_name"),
        "cities",
        *link_tags("link_url"),
    )


def campaign_names(ad_objects: DataFrame) -> DataFrame:
    """Return a lookup table of campaign IDs and names."""
    campaigns = ad_objects.filter("kind = 'campaign'")
    return campaigns.selectExpr("object_id AS campaign_id", "name AS campaign_name")


def explode_ad_stats(stats: DataFrame) -> DataFrame:
    """Explode stats to one row per daily entry, `accepted` if it has an ad ID and a valid date."""
    entries = (
        stats.withColumnRenamed("campaign_id", "reported_campaign")
        .withColumn("city_tag", folded("city_tag"))
        .selectExpr("* EXCEPT (stats)", "posexplode(stats) AS (entry_no, entry)")
        .withColumns(_entry_columns())
    )
    return with_pushdown_barrier(entries, "stat_date", F.col("stat_date")).selectExpr(
        "* EXCEPT (entry)", "ad_id IS NOT NULL AND stat_date IS NOT NULL AS accepted"
    )


def with_ad_details(entries: DataFrame, ads: DataFrame) -> DataFrame:
    """Join current ad details to each entry; deleted ads fall back to the reported campaign."""
    campaign = F.coalesce("campaign_id", "reported_campaign", "ad_id")
    return (
        lookup(entries, ads, "ad_id")
        .withColumn("campaign_id", campaign)
        .fillna("", UTM_COLUMNS)
    )


def build_social_ads_daily(stats: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the latest metrics per day, account, campaign and ad, joined with ad details."""
    return SOCIAL_ADS.one_per_key(
        with_ad_details(explode_ad_stats(stats).filter("accepted"), ads)
    )


def social_ads_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Upsert daily social ad facts, enriched with each ad's campaign and UTM tags.

    The campaign is part of the key and changes when an ad is moved or deleted. Existing rows are
    therefore rekeyed for the fetched dates and for the months in which a changed ad ran.
    """
    with job_run("social_ads_ingest", spark, output_dir, now) as run:
        landing = Landing(spark, input_dir, since)
        warehouse = run.warehouse
        ads = extract_ad_details(landing.read("ad_objects"))
        aliases = landing.read("city_aliases")
        entries = explode_ad_stats(landing.read("ad_stats"))
        in_date_range = is_between_dates("stat_date", date_from, date_to)
        ad_details = with_advertised_show(ads.drop("ad_name", "cities"), aliases)
        incoming = entries.filter("accepted").filter(in_date_range)
        with following_ads(
            warehouse, SOCIAL_ADS, ad_details, incoming
        ) as affected_dates:
            df = run.accepted(entries, "dropped_entries").filter(in_date_range)
            existing = warehouse.read(SOCIAL_ADS, affected_dates, lineage=True)
            df = union_by_name(
                [df, existing.select([c for c in existing.columns if c in df.columns])]
            )
            latest = SOCIAL_ADS.one_per_key(with_ad_details(df, ads))
            warehouse.replace(
                SOCIAL_ADS, with_advertised_show(latest, aliases), affected_dates
            )
    return run.warehouse.read(SOCIAL_ADS)
