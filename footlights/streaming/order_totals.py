"""Running sales totals over the stream of raw orders.

A later version of an order can change its amount, move it to another day or cancel it, and a
streaming sum cannot retract the earlier value. Each job therefore maintains its own table of
current sales and recomputes the dates affected by each batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, days_ago
from footlights.functions.numbers import MONEY
from footlights.operators.frames import money_sums, sums
from footlights.operators.versions import diff_snapshots
from footlights.plans.ticketing.facts import FACT_KEY
from footlights.plans.ticketing.orders import ORDER_VERSION, validate_orders
from footlights.plans.ticketing.staging import sales_behind, stage_sales
from footlights.sources.landing import Landing
from footlights.streaming.capture import process_new_rows
from footlights.warehouse import DELETED, Table, Warehouse, by_hash, by_month, job_run

CITY_TOTALS = Table(
    "daily_city_totals",
    f"sales_date date, city string, order_count bigint, tickets_sold bigint, revenue {MONEY}",
    by_month("sales_date"),
    key=("sales_date", "city"),
)
DAILY_EVENT_TOTALS = Table(
    "daily_event_totals",
    f"""sales_date date, event_id bigint, city string, tickets_sold bigint, revenue {MONEY},
    last_fetched struct<fetched_at: timestamp_ntz, copy_id: bigint, sale_ts: timestamp_ntz>""",
    by_month("sales_date"),
    key=FACT_KEY,
)
EVENT_TOTALS = Table(
    "event_totals_14d",
    f"""event_id bigint, city string, latest_sale_ts timestamp_ntz, tickets_sold_14d bigint,
    revenue_14d {MONEY}""",
    by_hash("event_id"),
    key=("event_id", "city"),
)

_UNUSED_COLUMNS = ("client", "note", "price")


def city_totals(sales: DataFrame) -> DataFrame:
    """Aggregate orders, tickets and revenue per day and city."""
    return sales.groupBy(*CITY_TOTALS.key).agg(
        F.count("*").alias("order_count"), *sums("tickets_sold"), *money_sums("revenue")
    )


def stream_daily_city_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update order, ticket and revenue totals per local date and city."""
    with job_run("stream_daily_city_totals", spark, output_dir, now) as run:

        def process_batch(orders: DataFrame) -> None:
            rollups = {CITY_TOTALS: city_totals}
            stage_sales(
                run.warehouse,
                validate_orders(orders),
                rollups,
                sales_behind(CITY_TOTALS),
            )

        process_new_rows(
            run,
            Landing(spark, input_dir),
            "ticket_orders",
            process_batch,
            batches,
            _UNUSED_COLUMNS,
        )
    return run.warehouse.read(CITY_TOTALS)


def _aggregate_daily_event_totals(sales: DataFrame) -> DataFrame:
    last_fetched = F.max(F.struct(*ORDER_VERSION, "sale_ts")).alias("last_fetched")
    return sales.groupBy(*FACT_KEY).agg(
        *sums("tickets_sold"), *money_sums("revenue"), last_fetched
    )


def _upsert_changed_events(warehouse: Warehouse, now: datetime) -> None:
    totals = (
        warehouse.read(DAILY_EVENT_TOTALS, first_day=days_ago(now, 14))
        .groupBy(*EVENT_TOTALS.key)
        .agg(
            F.max("last_fetched")["sale_ts"].alias("latest_sale_ts"),
            F.sum("tickets_sold").alias("tickets_sold_14d"),
            F.sum("revenue").alias("revenue_14d"),
        )
    )
    changed = diff_snapshots(
        warehouse.read(EVENT_TOTALS), totals, EVENT_TOTALS.key, DELETED
    )
    warehouse.upsert(EVENT_TOTALS, changed, unique=True)


def stream_event_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    batches: int = 3,
) -> DataFrame:
    """Update each event's 14-day sales and the timestamp of its most recently fetched sale."""
    with job_run("stream_event_totals", spark, output_dir, now) as run:
        warehouse = run.warehouse

        def process_batch(orders: DataFrame) -> None:
            rollups = {DAILY_EVENT_TOTALS: _aggregate_daily_event_totals}
            stage_sales(
                warehouse, validate_orders(orders), rollups, sales_behind(EVENT_TOTALS)
            )
            _upsert_changed_events(warehouse, now)

        if not process_new_rows(
            run,
            Landing(spark, input_dir),
            "ticket_orders",
            process_batch,
            batches,
            _UNUSED_COLUMNS,
        ):
            # The 14-day window advances even when no orders arrive.
            _upsert_changed_events(warehouse, now)
    return warehouse.read(EVENT_TOTALS)
