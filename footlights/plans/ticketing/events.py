"""Event dimension, maintained from repeated fetches of the event catalogue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.text import first_non_empty, folded, trimmed
from footlights.functions.times import to_local_date, parse_timestamp
from footlights.sources.landing import Landing
from footlights.warehouse import Table, by_hash, job_run

EVENTS = Table(
    "events_dimension_load",
    """event_id bigint, event_name string, city string, start_date date, end_date date,
    show_ids string""",
    by_hash("event_id"),
    key=("event_id",),
    version=("fetched_at", "copy_id"),
    lineage="fetched_at timestamp_ntz, copy_id bigint",
    versioned=True,
)


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Map every catalogue record to the dimension schema and add a `deleted` flag."""
    show_ids = F.concat(
        F.coalesce("shows.id", F.array()), F.coalesce("sessions", F.array())
    )
    return (
        catalog.withColumn("deleted", F.isnotnull("deleted_at"))
        .withColumns(
            {
                "start_text": first_non_empty("start_date", "start_at"),
                "end_text": first_non_empty("finish_date", "end_date"),
            }
        )
        .select(
            "event_id",
            trimmed("name").alias("event_name"),
            folded("city").alias("city"),
            to_local_date(parse_timestamp("start_text")).alias("start_date"),
            to_local_date(parse_timestamp("end_text")).alias("end_date"),
            F.array_join(F.array_distinct(show_ids).cast("array<string>"), ",").alias(
                "show_ids"
            ),
            "deleted",
            *EVENTS.version,
        )
    )


def event_versions(catalog: DataFrame) -> DataFrame:
    """Return cleaned, non-deleted event versions. A deleted event keeps its last active version."""
    return clean_catalog(catalog).filter("event_id IS NOT NULL AND NOT deleted")


def events_dimension_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert each event's latest name, city, dates and shows into the event dimension."""
    with job_run("events_dimension_load", spark, output_dir, now) as run:
        catalog = Landing(spark, input_dir, since).read("event_catalog")
        run.warehouse.upsert(EVENTS, event_versions(catalog))
    return run.warehouse.read(EVENTS)
