"""Deduplicate an unbounded stream of order changes, using a watermark to bound state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.operators.frames import union_by_name
from footlights.sources.landing import SCHEMAS, Landing
from footlights.streaming.deliveries import (
    BATCH_LINEAGE,
    Delivery,
    Outputs,
    read_landing_stream,
    count_copies,
    with_watermark,
)
from footlights.streaming.order_changes import SAFETY_LAG
from footlights.warehouse import Table, Warehouse, by_month, job_run

CHANGE_KEY = ("order_id", "updated_at")

ACCEPTED_CHANGES = Table(
    "accepted_order_changes",
    SCHEMAS["order_changes"],
    by_month("updated_at"),
    key=CHANGE_KEY,
    lineage=BATCH_LINEAGE,
)
CHANGES_BEHIND_WATERMARK = Table(
    "order_changes_behind_mark",
    f"{SCHEMAS['order_changes']}, copies bigint",
    by_month("fetched_at"),
    key=("batch_id", "change_id"),
    lineage=BATCH_LINEAGE,
)


def _is_late(mark: Column) -> Column:
    return F.col("updated_at") <= mark


def _route_batch(arrived: DataFrame, accepted: DataFrame, mark: Column) -> Outputs:
    late = count_copies(arrived.filter(_is_late(mark)))
    return {ACCEPTED_CHANGES: accepted, CHANGES_BEHIND_WATERMARK: late}


def capture_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Deduplicate and store new changes, keeping state only for those a poll can still redeliver.

    Polls overlap by 45 minutes, so the watermark uses the same delay. Rows at or behind the
    watermark may duplicate changes already evicted from state, so they go to a separate table.
    """
    with job_run("capture_changes", spark, output_dir, now) as run:
        changes = read_landing_stream(Landing(spark, input_dir), "order_changes")
        watermarked = with_watermark(changes, "updated_at", SAFETY_LAG)
        deduplicated = watermarked.dropDuplicatesWithinWatermark(list(CHANGE_KEY))
        Delivery(run).take(
            changes, deduplicated, _route_batch, CHANGES_BEHIND_WATERMARK, _is_late
        )
    return get_change_outcomes(run.warehouse)


def get_change_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each change's late row count and, if it was accepted, its delivery and `change_id`."""
    accepted = warehouse.stored(ACCEPTED_CHANGES).select(
        *CHANGE_KEY, "delivery", "change_id"
    )
    late = warehouse.read(CHANGES_BEHIND_WATERMARK).select(*CHANGE_KEY, "copies")
    return (
        union_by_name([accepted, late])
        .groupBy(*CHANGE_KEY)
        .agg(
            F.min("delivery").alias("accepted_in"),
            F.min("change_id").alias("change_id"),
            F.zeroifnull(F.sum("copies")).alias("late_rows"),
        )
    )
