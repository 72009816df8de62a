"""Search ad ingestion: parse TSV reports into one row per ad and day."""

from __future__ import annotations

from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import MONEY, read_integer, parse_number
from footlights.functions.tags import TAG_NAMES, UTM_SCHEMA
from footlights.functions.text import or_default, trimmed
from footlights.functions.times import (
    DOTTED_DATE,
    ISO_DATE,
    parse_date,
    is_between_dates,
)
from footlights.operators.cities import SHOW_SCHEMA, with_advertised_show
from footlights.operators.frames import with_pushdown_barrier
from footlights.sources.delimited import parse_tsv
from footlights.sources.grids import extract_named_columns
from footlights.sources.landing import Landing
from footlights.warehouse import Table, by_month, job_run

SEARCH_ADS = Table(
    "search_ads_daily",
    f"""stat_date date, account string, campaign_id bigint, ad_group_id bigint, ad_id bigint,
    impressions bigint, clicks bigint, spend {MONEY}, {UTM_SCHEMA}, {SHOW_SCHEMA}""",
    by_month("stat_date"),
    key=("stat_date", "account", "campaign_id", "ad_group_id", "ad_id"),
    version=("landed_at", "file_id", "row_no"),
    lineage="landed_at timestamp_ntz, file_id bigint, row_no int",
    versioned=True,
)

# Map output column names to report headers.
_COUNT_HEADERS = {
    "campaign_id": "CampaignId",
    "ad_group_id": "AdGroupId",
    "ad_id": "AdId",
    "impressions": "Impressions",
    "clicks": "Clicks",
}
_TAG_HEADERS = {f"utm_{tag}": f"Utm{tag.title()}" for tag in TAG_NAMES}
_HEADERS = ("Date", "Cost", *_COUNT_HEADERS.values(), *_TAG_HEADERS.values())


@cache
def _typed_fields() -> dict[str, Column]:
    return {
        "stat_date": parse_date("Date", ISO_DATE, DOTTED_DATE),
        **{
            name: read_integer(or_default(header, "0"))
            for name, header in _COUNT_HEADERS.items()
        },
        "spend": parse_number(or_default("Cost", "0")),
        **{name: trimmed(header) for name, header in _TAG_HEADERS.items()},
    }


def parse_search_reports(files: DataFrame) -> DataFrame:
    """Parse search ad reports into typed rows with an `accepted` flag.

    A row is rejected if its field count differs from the header's or a date or number fails to
    parse. Numeric columns missing from a report default to 0.
    """
    grids = files.filter("kind = 'search_ads'").withColumn("grid", parse_tsv("body"))
    lines = (
        extract_named_columns(grids, _HEADERS)
        .filter("cells <> array('')")
        .withColumns(_typed_fields())
    )
    not_null = " AND ".join(
        f"{c} IS NOT NULL" for c in ("stat_date", "spend", *_COUNT_HEADERS)
    )
    flagged_df = with_pushdown_barrier(
        lines, "accepted", F.expr(f"size(cells) = size(header) AND {not_null}")
    )
    return flagged_df.selectExpr(
        "account", *_typed_fields(), *SEARCH_ADS.version, "accepted"
    )


def search_ads_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Upsert daily search ad facts, replacing earlier rows with their restated versions."""
    with job_run("search_ads_ingest", spark, output_dir, now) as run:
        landing = Landing(spark, input_dir, since)
        valid_df = run.accepted(
            parse_search_reports(landing.read("report_files")), "dropped_lines"
        )
        updates = valid_df.filter(is_between_dates("stat_date", date_from, date_to))
        run.warehouse.upsert(
            SEARCH_ADS, with_advertised_show(updates, landing.read("city_aliases"))
        )
    return run.warehouse.read(SEARCH_ADS)
