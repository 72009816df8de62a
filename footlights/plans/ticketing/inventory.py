"""Seat inventory: seat maps aggregated into stock counts per event and snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.seat_maps import count_seats
from footlights.functions.times import format_timestamp
from footlights.operators.frames import collect_distinct_dates, union_by_name
from footlights.operators.joins import lookup
from footlights.operators.versions import latest_by, latest_non_null
from footlights.plans.ticketing.events import EVENTS, event_versions
from footlights.session import cached
from footlights.sources.api_pages import successful_responses
from footlights.sources.landing import Landing
from footlights.warehouse import DELETED, Table, Warehouse, by_hash, by_month, job_run

# In priority order: a snapshot takes its counts from the first resource that reports any seats.
SEAT_MAP_RESOURCES = (
    "event_seats",
    "show_seats",
    "partner_event_seats",
    "partner_show_seats",
)

_SNAPSHOT_SCHEMA = """event_id bigint, snapshot_ts timestamp_ntz, event_name string, city string,
    tickets_total bigint, tickets_left bigint, dedup_key string"""

INVENTORY_SNAPSHOTS = Table(
    "inventory_snapshot_load",
    _SNAPSHOT_SCHEMA,
    by_month("snapshot_ts"),
    key=("event_id", "snapshot_ts"),
    revised=True,
)
INVENTORY_LATEST = Table(
    "inventory_latest",
    _SNAPSHOT_SCHEMA,
    by_hash("event_id"),
    key=("event_id", "city"),
    version=("snapshot_ts",),
    revised=True,
)
KNOWN_STOCK = Table(
    "known_stock",
    """event_id bigint, city string, snapshot_ts timestamp_ntz, tickets_total bigint,
    tickets_left bigint""",
    by_month("snapshot_ts"),
    key=("event_id", "city", "snapshot_ts"),
    revised=True,
)


def summarise_seat_maps(responses: DataFrame) -> DataFrame:
    """Count the total and available seats in each successful seat map response."""
    return (
        successful_responses(responses, SEAT_MAP_RESOURCES)
        .withColumn("seats", count_seats("body"))
        .select(
            "response_id", "resource", "event_id", "show_id", "fetched_at", "seats.*"
        )
    )


def inventory_snapshots(responses: DataFrame, events: DataFrame) -> DataFrame:
    """Return stock counts per known event and fetch time. A count of 0 becomes null (unknown)."""
    # Retries duplicate a request within a snapshot, so keep only the latest response. Deduplicate
    # without the response bodies so that discarded seat maps are never parsed.
    request_key = ["event_id", "fetched_at", "resource", "show_id"]
    seat_responses = successful_responses(responses, SEAT_MAP_RESOURCES)
    latest = latest_by(
        seat_responses.select(*request_key, "response_id"), request_key, ["response_id"]
    )
    enriched = lookup(latest, events, "event_id").select(
        "response_id", "event_name", "city"
    )
    matched = seat_responses.join(
        enriched.filter("event_name IS NOT NULL"), "response_id"
    )
    seat_maps = matched.withColumn("seats", count_seats("body")).select("*", "seats.*")

    def sum_seats(resource: str, metric: str) -> Column:
        return F.sum(F.when(F.col("resource") == resource, F.col(metric)))

    def coalesce_by_priority(metric: str) -> Column:
        candidates = (
            F.when(sum_seats(resource, "seats_total") > 0, sum_seats(resource, metric))
            for resource in SEAT_MAP_RESOURCES
        )
        return F.coalesce(*candidates)

    snapshot_ts = F.col("fetched_at").alias("snapshot_ts")
    stock = seat_maps.groupBy("event_id", snapshot_ts, "event_name", "city").agg(
        coalesce_by_priority("seats_total").alias("tickets_total"),
        coalesce_by_priority("seats_left").alias("tickets_left"),
    )
    return stock.select(
        "event_id",
        "snapshot_ts",
        "event_name",
        "city",
        F.nullifzero("tickets_total").alias("tickets_total"),
        F.nullifzero("tickets_left").alias("tickets_left"),
        F.md5(F.concat_ws("::", "event_id", format_timestamp("snapshot_ts"))).alias(
            "dedup_key"
        ),
    )


def last_known_stock(snapshots: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the latest non-null value of each stock count and latest snapshot time per group."""
    return snapshots.groupBy(*group_cols).agg(
        latest_non_null("tickets_total", "snapshot_ts").alias("tickets_total"),
        latest_non_null("tickets_left", "snapshot_ts").alias("tickets_left"),
        F.max("snapshot_ts").alias("snapshot_ts"),
    )


def closing_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per month, event and city, keep the latest snapshot and the latest with each count non-null.

    These rows (at most three per group) give the same `last_known_stock` as the full history.
    """
    columns = ("snapshot_ts", "tickets_total", "tickets_left")
    latest_structs = (
        F.max(F.when(F.isnotnull(column), F.struct(*columns))) for column in columns
    )
    closing = F.array_distinct(F.array_compact(F.array(*latest_structs))).alias(
        "closing"
    )
    monthly = snapshots.groupBy(
        F.trunc("snapshot_ts", "month"), "event_id", "city"
    ).agg(closing)
    return monthly.select("event_id", "city", F.inline("closing"))


def _refresh_known_stock(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Rebuild the months in `snapshots`, as a correction may invalidate a stored count."""
    months = snapshots.select(F.trunc("snapshot_ts", "month").alias("month")).distinct()
    date_col = F.explode(F.sequence("month", F.last_day("month"))).alias("d")
    if affected_dates := collect_distinct_dates(months.select(date_col), "d"):
        refresh_dates = affected_dates if warehouse.holds(KNOWN_STOCK) else None
        history = warehouse.read(INVENTORY_SNAPSHOTS, refresh_dates)
        warehouse.replace(KNOWN_STOCK, closing_snapshots(history), refresh_dates)


def store_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Upsert the snapshot history and update the latest and last known stock per event and city.

    A snapshot is corrected if its seat maps landed across two runs or its event changed city.
    """
    with cached(snapshots):
        updates = INVENTORY_SNAPSHOTS.as_stored(snapshots)
        if warehouse.holds(INVENTORY_LATEST):
            incoming = snapshots.selectExpr(
                *INVENTORY_SNAPSHOTS.key, "city AS new_city"
            )
            existing = warehouse.read(INVENTORY_LATEST).join(
                incoming, list(INVENTORY_SNAPSHOTS.key)
            )
            tombstones = existing.filter("city <> new_city").withColumn(
                DELETED, F.lit(True)
            )
            updates = union_by_name([updates, tombstones])
        warehouse.upsert(INVENTORY_SNAPSHOTS, snapshots, unique=True)
        warehouse.upsert(INVENTORY_LATEST, updates)
        _refresh_known_stock(warehouse, snapshots)


def seat_map_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the total and available seats in every landed seat map."""
    return summarise_seat_maps(Landing(spark, input_dir).read("api_responses"))


def inventory_snapshot_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Aggregate seat maps into event snapshots, and store both their history and latest state."""
    with job_run("inventory_snapshot_load", spark, output_dir, now) as run:
        events = EVENTS.current(
            event_versions(Landing(spark, input_dir).read("event_catalog"))
        )
        responses = Landing(spark, input_dir, since).read("api_responses")
        store_snapshots(run.warehouse, inventory_snapshots(responses, events))
    return run.warehouse.read(INVENTORY_SNAPSHOTS)
