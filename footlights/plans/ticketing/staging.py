"""Stage orders as sales, quarantine rejected records and keep the daily rollups in sync."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange
from footlights.functions.numbers import MONEY
from footlights.functions.times import timestamp_ntz_lit
from footlights.operators.frames import collect_distinct_dates, union_by_name
from footlights.operators.versions import latest_by
from footlights.plans.ticketing.facts import (
    RECENT_SALES_DAILY,
    SALES_DAILY,
    SALES_UTM_DAILY,
    sum_sales,
    sum_sales_by_tags,
)
from footlights.plans.ticketing.orders import (
    ORDER_VERSION,
    ORDER_KEY,
    SALES,
    validate_orders,
    order_versions,
    sales_since,
)
from footlights.session import cached, run_concurrently
from footlights.sources.landing import Landing
from footlights.warehouse import (
    DELETED,
    Run,
    Table,
    Warehouse,
    by_id_block,
    by_month,
    job_run,
)

# Maps each daily rollup table to the function that aggregates it from sales.
Rollups = Mapping[Table, Callable[[DataFrame], DataFrame]]

DAILY_FACTS: Rollups = {SALES_DAILY: sum_sales, SALES_UTM_DAILY: sum_sales_by_tags}

REJECTED_ORDERS = Table(
    "orders_quarantine",
    "copy_id bigint, order_id bigint, reason string",
    by_month("fetched_at"),
    key=("copy_id",),
    lineage="fetched_at timestamp_ntz",
)


def sales_behind(totals: Table) -> Table:
    """Define a dedicated sales table for the job that maintains `totals`, without unused columns."""
    columns = f"""order_id bigint, event_id bigint, city string, sale_ts timestamp_ntz,
        tickets_sold bigint, revenue {MONEY}"""
    return replace(SALES, name=f"{totals.name}_orders", columns=columns)


def day_index(sales: Table) -> Table:
    """Define an index table of every sales date each order has had, with the matching version."""
    return replace(
        sales,
        name=f"{sales.name}_days",
        columns="order_id bigint, sales_date date, fetched_at timestamp_ntz, copy_id bigint",
        layout=by_id_block("order_id"),
        lineage="",
        identity=(),
    )


def stage_sales(
    warehouse: Warehouse, copies: DataFrame, rollups: Rollups, table: Table = SALES
) -> None:
    """Append new versions from validated order snapshots to a sales table and refresh its rollups.

    Stored sales are never rewritten, and rollups are recomputed only for the old and new dates of
    the batch's orders. The index is written first, so a retry after a crash finds every date on
    which an order may have a row. Missing rollups are built from all stored sales.
    """
    index = day_index(table)
    versions = table.as_stored(order_versions(copies))
    with cached(latest_by(versions, ORDER_KEY, ORDER_VERSION)) as latest:
        index_existed, changes = warehouse.holds(index), latest.filter(~F.col(DELETED))
        warehouse.upsert(index, latest, unique=True)
        if index_existed:
            index_rows = warehouse.stored_near(index, latest).join(
                latest, "order_id", "left_semi"
            )
            changes = union_by_name([changes, _tombstones_for_moved_orders(index_rows)])
        warehouse.upsert(table, changes, unique=not index_existed)
        affected_dates = (
            collect_distinct_dates(changes, "sales_date")
            if any(map(warehouse.holds, rollups))
            else None
        )
    for rollup_table, aggregate in rollups.items():
        dates = affected_dates if warehouse.holds(rollup_table) else None
        warehouse.replace(
            rollup_table, aggregate(warehouse.read(table, dates, lineage=True)), dates
        )


def _tombstones_for_moved_orders(index_rows: DataFrame) -> DataFrame:
    """Build a tombstone for each outdated sales date of an order, using its latest version."""
    latest_version = F.max(F.struct(*ORDER_VERSION, "sales_date")).over(
        Window.partitionBy("order_id")
    )
    return (
        latest_by(index_rows, SALES.key, ORDER_VERSION)
        .withColumn("newest", latest_version)
        .filter("sales_date IS NOT NULL AND NOT sales_date <=> newest.sales_date")
        .select(
            *SALES.key,
            "newest.fetched_at",
            "newest.copy_id",
            F.lit(True).alias(DELETED),
        )
    )


def _active_rollups(warehouse: Warehouse) -> Rollups:
    """Return the existing daily rollups, or none if their source sales table is missing."""
    if not warehouse.holds(SALES):
        return {}
    return {
        table: aggregate
        for table, aggregate in DAILY_FACTS.items()
        if warehouse.holds(table)
    }


def quarantine(run: Run, copies: DataFrame) -> None:
    """Write rejected order snapshots to the quarantine table and record counts by reason."""
    rejected = REJECTED_ORDERS.as_stored(copies.filter("reason IS NOT NULL"))
    rejected = run.cache(REJECTED_ORDERS.one_per_key(rejected))
    run.warehouse.append_new(REJECTED_ORDERS, rejected, unique=True)
    run.note(rejected_copies=dict(rejected.groupBy("reason").count().collect()))


def orders_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Stage one sale per paid order, without emails or phone numbers, and quarantine the rest.

    Daily fact tables that already exist in the warehouse are kept in sync.
    """
    with job_run("orders_ingest", spark, output_dir, now) as run:
        # Rejection reasons need few columns, so a second scan is cheaper than caching all snapshots.
        validated_orders = validate_orders(
            Landing(spark, input_dir, since).read("ticket_orders")
        )
        staging_task = partial(
            stage_sales, run.warehouse, validated_orders, _active_rollups(run.warehouse)
        )
        run_concurrently(
            spark, [staging_task, partial(quarantine, run, validated_orders)]
        )
    return run.warehouse.read(SALES)


def orders_reject_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Quarantine every order snapshot that fails validation, with its first rejection reason."""
    with job_run("orders_reject_report", spark, output_dir, now) as run:
        quarantine(
            run, validate_orders(Landing(spark, input_dir, since).read("ticket_orders"))
        )
    return run.warehouse.read(REJECTED_ORDERS)


def refresh_recent_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    lookback_hours: int = 24,
    backfill_hours: int = 720,
) -> DataFrame:
    """Refresh the sales facts in the lookback window from the orders fetched up to `now`.

    By default the window is one day, and the first run backfills 30 days. A partial day at the
    start of the window is skipped, as its totals would overwrite those of the full day. Only
    snapshots that landed in the window or since the last run are read and staged.
    """
    with job_run("refresh_recent_sales", spark, output_dir, now) as run:
        warehouse = run.warehouse
        staging_table = sales_behind(RECENT_SALES_DAILY)
        last_success = run.last_success()
        start = now - timedelta(
            hours=lookback_hours if last_success else backfill_hours
        )
        date_range = DateRange.opening_within(start, now)
        run.note(window_start=start)
        landing = Landing(spark, input_dir, before=now + timedelta.resolution)
        if run.is_overtaken():
            # The staging table already contains later snapshots that this run must not see.
            sales = sales_since(landing.read("ticket_orders"), start)
        else:
            if last_success and warehouse.holds(staging_table):
                landing = replace(landing, since=min(start, last_success))
            stage_sales(
                warehouse,
                validate_orders(landing.read("ticket_orders")),
                {},
                staging_table,
            )
            sales = warehouse.read(staging_table, date_range, lineage=True)
        facts = sum_sales(sales.filter(F.col("sale_ts") < timestamp_ntz_lit(now)))
        warehouse.replace(
            RECENT_SALES_DAILY,
            facts.withColumn("run_at", timestamp_ntz_lit(now)),
            date_range,
        )
    return warehouse.read(RECENT_SALES_DAILY)
