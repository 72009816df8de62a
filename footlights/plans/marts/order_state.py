"""Order change data capture (CDC): the change log and the current order state derived from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import DEFAULT_CURRENCY, MONEY
from footlights.functions.text import folded, or_default
from footlights.functions.times import to_local_date, seconds_between
from footlights.sources.landing import Landing
from footlights.warehouse import DELETED, Table, by_month, job_run

# The event and business date are part of the state key, so a change cannot be applied without them.
HAS_EVENT_AND_DATE = "event_id IS NOT NULL AND event_date IS NOT NULL"

CHANGE_LOG = Table(
    "order_change_log",
    f"""change_id bigint, order_id bigint, event_id bigint, event_date date, city string,
    tickets_sold bigint, net_revenue {MONEY}, currency string, op string, updated_at timestamp_ntz,
    loaded_at timestamp_ntz""",
    by_month("event_date"),
    key=("change_id",),
)
ORDER_STATE = Table(
    "order_state",
    f"""event_date date, city string, event_id bigint, order_id bigint, tickets_sold bigint,
    net_revenue {MONEY}, currency string, loaded_at timestamp_ntz, change_id bigint""",
    by_month("event_date"),
    key=("event_date", "city", "event_id", "order_id"),
    version=("loaded_at", "change_id"),
    versioned=True,
)


def with_capture_lag(changes: DataFrame) -> DataFrame:
    """Add each change's load date and its capture lag in whole seconds."""
    lag = seconds_between("updated_at", "fetched_at").cast("bigint")
    return changes.withColumns(
        {"load_date": to_local_date("fetched_at"), "lag_seconds": lag}
    )


def build_change_log(changes: DataFrame) -> DataFrame:
    """Convert valid changes to upserts and deletes. A cancellation with a refund is a delete."""
    is_refunded_cancellation = (F.col("status") == "cancelled") & (
        F.col("refund_amount") > 0
    )
    entries = changes.filter(HAS_EVENT_AND_DATE).withColumns(
        {
            "city": folded("city"),
            "tickets_sold": or_default("tickets_count", 0),
            "net_revenue": or_default("total_amount", 0)
            - or_default("refund_amount", 0),
            "currency": or_default("currency", DEFAULT_CURRENCY),
            "op": F.when(is_refunded_cancellation, "DELETE").otherwise("UPSERT"),
            "loaded_at": F.col("fetched_at"),
        }
    )
    return CHANGE_LOG.as_read(entries)


def state_versions(change_log: DataFrame) -> DataFrame:
    """Convert log entries to state versions; deletes are tombstones that supersede older upserts."""
    return change_log.withColumn(DELETED, F.col("op") == "DELETE")


def live_orders(change_log: DataFrame) -> DataFrame:
    """Return each order's latest state, excluding deleted orders. Duplicates have no effect."""
    return ORDER_STATE.current(state_versions(change_log))


def order_cdc_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Merge upserts and deletes from the landing zone into the order state table."""
    with job_run("order_cdc_state", spark, output_dir, now) as run:
        change_log = build_change_log(
            Landing(spark, input_dir, since).read("order_changes")
        )
        run.warehouse.upsert(ORDER_STATE, state_versions(change_log))
    return run.warehouse.read(ORDER_STATE)
