"""Streaming jobs over the polled order changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import MONEY, label_by_threshold
from footlights.functions.text import or_default
from footlights.operators.frames import collect_distinct_dates
from footlights.plans.marts.incremental import LIVE_SALES_MART, build_live_sales_mart
from footlights.plans.marts.order_state import (
    HAS_EVENT_AND_DATE,
    CHANGE_LOG,
    ORDER_STATE,
    build_change_log,
    state_versions,
    with_capture_lag,
)
from footlights.sources.landing import SCHEMAS, Landing
from footlights.streaming.capture import process_new_rows, record_progress
from footlights.warehouse import Table, Warehouse, by_month, job_run

# Each poll requests changes up to one safety lag ago, overlaps the previous request by another
# safety lag, and never looks back further than the capture window.
POLL_INTERVAL = timedelta(minutes=10)
SAFETY_LAG = timedelta(minutes=45)
CAPTURE_WINDOW = timedelta(days=3)

QUARANTINED_CHANGES = Table(
    "order_changes_quarantine",
    SCHEMAS["order_changes"],
    by_month("fetched_at"),
    ("change_id",),
)
STREAMED_SALES_MART = replace(
    LIVE_SALES_MART,
    name="streamed_sales_mart",
    columns="""event_date date, city string, event_id bigint, order_count bigint,
    tickets_sold bigint, net_minor bigint, loaded_at timestamp_ntz""",
)
DISTINCT_CHANGES = Table(
    "distinct_order_changes",
    f"""order_id bigint, updated_at timestamp_ntz, change_id bigint, fetched_at timestamp_ntz,
    event_id bigint, status string, tickets_count bigint, total_amount {MONEY},
    refund_amount {MONEY}""",
    by_month("updated_at"),
    key=("order_id", "updated_at"),
    version=("change_id",),
    first_wins=True,
    versioned=True,
)
CHANGE_LAGS = Table(
    "order_change_lags",
    f"change_id bigint, load_date date, lateness string, lag_seconds bigint, total_amount {MONEY}",
    by_month("load_date"),
    key=("change_id",),
)
LATE_CHANGES = Table(
    "late_order_changes",
    f"{SCHEMAS['order_changes']}, load_date date, lateness string, lag_seconds bigint",
    by_month("load_date"),
    key=("change_id",),
)
LATENESS_COUNTS = Table(
    "order_change_lateness",
    f"""load_date date, lateness string, changes bigint, max_lag_seconds bigint,
    total_amount {MONEY}""",
    by_month("load_date"),
    key=("load_date", "lateness"),
)


def order_cdc_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    batches: int = 1,
) -> DataFrame:
    """Append new order changes to the CDC log, quarantining those missing an event or date."""
    with job_run("order_cdc_ingest", spark, output_dir, now) as run:

        def process_batch(changes: DataFrame) -> None:
            run.warehouse.append_new(
                QUARANTINED_CHANGES, changes.filter(f"NOT ({HAS_EVENT_AND_DATE})")
            )
            run.warehouse.append_new(CHANGE_LOG, build_change_log(changes))
            record_progress(run, "order_changes", changes)

        process_new_rows(
            run, Landing(spark, input_dir), "order_changes", process_batch, batches
        )
    return run.warehouse.read(CHANGE_LOG)


def apply_to_sales_mart(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert a batch into the order state, then rebuild the mart for the affected dates."""
    change_log = build_change_log(changes)
    warehouse.upsert(ORDER_STATE, state_versions(change_log))
    affected_dates = collect_distinct_dates(change_log, "event_date")
    mart_rows = build_live_sales_mart(warehouse.read(ORDER_STATE, affected_dates))
    warehouse.replace(STREAMED_SALES_MART, mart_rows, affected_dates)


def stream_sales_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    batches: int = 3,
) -> DataFrame:
    """Apply updates, deletes and late changes so the daily sales mart matches a full rebuild."""
    with job_run("stream_sales_mart", spark, output_dir, now) as run:
        process_batch = partial(apply_to_sales_mart, run.warehouse)
        process_new_rows(
            run, Landing(spark, input_dir), "order_changes", process_batch, batches
        )
    return run.warehouse.read(STREAMED_SALES_MART)


def stream_change_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    batches: int = 3,
) -> DataFrame:
    """Deduplicate changes from overlapping polls with no time limit, keeping the first arrival."""
    with job_run("stream_change_dedup", spark, output_dir, now) as run:
        upsert_batch = partial(run.warehouse.upsert, DISTINCT_CHANGES)
        process_new_rows(
            run, Landing(spark, input_dir), "order_changes", upsert_batch, batches
        )
    return run.warehouse.read(DISTINCT_CHANGES)


def with_lateness(changes: DataFrame) -> DataFrame:
    """Classify each change's `lateness` against the polling overlap and the capture window."""
    thresholds = {
        "on_time": (POLL_INTERVAL + 2 * SAFETY_LAG).total_seconds(),
        "behind_watermark": (CAPTURE_WINDOW + SAFETY_LAG).total_seconds(),
    }
    lateness = label_by_threshold(F.col("lag_seconds"), thresholds, "outside_window")
    return with_capture_lag(changes).withColumn("lateness", lateness)


def count_late_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Store a batch's late changes and recompute the counts for the affected load dates."""
    classified = with_lateness(changes)
    warehouse.append_new(LATE_CHANGES, classified.filter("lateness <> 'on_time'"))
    warehouse.append_new(CHANGE_LAGS, classified)
    affected_dates = collect_distinct_dates(classified, "load_date")
    counts = (
        warehouse.read(CHANGE_LAGS, affected_dates)
        .groupBy(*LATENESS_COUNTS.key)
        .agg(
            F.count("*").alias("changes"),
            F.max("lag_seconds").alias("max_lag_seconds"),
            F.sum(or_default("total_amount", 0)).alias("total_amount"),
        )
    )
    warehouse.replace(LATENESS_COUNTS, counts, affected_dates)


def stream_late_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    batches: int = 3,
) -> DataFrame:
    """Count each day's changes by lateness, and store the late ones for inspection."""
    with job_run("stream_late_changes", spark, output_dir, now) as run:
        process_batch = partial(count_late_changes, run.warehouse)
        process_new_rows(
            run, Landing(spark, input_dir), "order_changes", process_batch, batches
        )
    return run.warehouse.read(LATENESS_COUNTS)
