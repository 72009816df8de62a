"""A change feed of 14-day sales per event, so dashboards reload only the events that changed.

A streaming sum cannot retract an order that a later version restates, reassigns or cancels. Each
delivery's orders are therefore first converted to *deltas*: their new contribution to each event
minus their previous one. Sales that age out of the 14-day window are retracted the same way. A
second stream then adds the deltas to running totals, with one state row per event and city, and
emits the updated totals.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, days_ago, start_of_day
from footlights.functions.numbers import MONEY, to_money
from footlights.operators.frames import union_by_name
from footlights.plans.ticketing.orders import (
    ORDER_VERSION,
    ORDER_KEY,
    validate_orders,
    order_versions,
)
from footlights.sources.landing import Landing
from footlights.streaming.capture import run_until_caught_up, read_file_stream
from footlights.streaming.deliveries import (
    Checkpoint,
    Delivery,
    Outputs,
    read_landing_stream,
)
from footlights.streaming.order_totals import EVENT_TOTALS
from footlights.warehouse import Run, Table, by_id_block, job_run

WINDOW_DAYS = 14

# Every order version that was the latest on arrival. `sales_date` is set only for sales.
ORDER_STATES = Table(
    "event_feed_orders",
    f"""order_id bigint, fetched_at timestamp_ntz, copy_id bigint, delivery int, event_id bigint,
    city string, sales_date date, sale_ts timestamp_ntz, tickets_sold bigint, revenue {MONEY}""",
    by_id_block("order_id"),
    key=ORDER_KEY,
    version=ORDER_VERSION,
    versioned=True,
)
# `newest` is the event's most recently fetched sale after the delta, or null if none remains.
EVENT_DELTAS = Table(
    "event_feed_moves",
    """delivery int, event_id bigint, city string, first_day date, tickets bigint,
    revenue decimal(28,2), is_news boolean,
    newest struct<fetched_at: timestamp_ntz, copy_id: bigint, sale_ts: timestamp_ntz>""",
    by_id_block("delivery", 1024),
    key=("delivery", *EVENT_TOTALS.key),
)
EVENT_FEED = Table(
    "event_change_feed",
    f"""delivery int, event_id bigint, city string, op string, latest_sale_ts timestamp_ntz,
    tickets_sold_14d bigint, revenue_14d {MONEY}""",
    EVENT_DELTAS.layout,
    key=EVENT_DELTAS.key,
)

_EVENT_KEY = list(EVENT_TOTALS.key)
_SALE_STRUCT = "struct(fetched_at, copy_id, sale_ts)"


def publish_event_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Append to the feed each event whose 14-day sales changed due to new orders or a window shift.

    An UPSERT holds the new totals, and a DELETE means that no sales remain. An amount that
    overflows its column counts as zero.
    """
    with job_run("publish_event_changes", spark, output_dir, now) as run:
        warehouse, delivery = run.warehouse, Delivery(run)
        # If an interrupted run already wrote deltas, resume with its original orders and window.
        existing_delta = (
            warehouse.read(EVENT_DELTAS)
            .filter(F.col("delivery") == delivery.number)
            .first()
        )
        window_start = (
            existing_delta.first_day if existing_delta else days_ago(now, WINDOW_DAYS)
        )
        if not existing_delta:
            _ingest_orders(run, Landing(spark, input_dir), delivery)
        if delivery.has_arrived() or delivery.mark not in (
            None,
            start_of_day(window_start),
        ):
            checkpoint = delivery.checkpoint_of("totals")
            deltas = _compute_event_deltas(
                run, delivery, window_start, checkpoint.open_rows(EVENT_DELTAS.schema)
            )
            warehouse.append_new(EVENT_DELTAS, deltas, unique=True)
            _update_running_totals(run, delivery, checkpoint)
            delivery.finish(checkpoint, start_of_day(window_start))
    return warehouse.read(EVENT_FEED)


def _ingest_orders(run: Run, landing: Landing, delivery: Delivery) -> None:
    versions = order_versions(
        validate_orders(read_landing_stream(landing, "ticket_orders"))
    )
    order_states = ORDER_STATES.as_stored(
        versions.withColumn("delivery", F.lit(delivery.number))
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        run.warehouse.upsert(ORDER_STATES, batch)

    run_until_caught_up(order_states, delivery.checkpoint.path, upsert_batch)


def _build_signed_sales(run: Run, delivery: Delivery, window_start: date) -> DataFrame:
    """Return the affected orders' current sales with sign +1 and previous sales with sign -1."""
    previous_start = delivery.mark.date() if delivery.mark else window_start
    is_affected = F.col("delivery") == delivery.number
    sales_date = F.col("sales_date")
    min_start, max_start = sorted([previous_start, window_start])
    if min_start != max_start:
        is_affected |= (sales_date >= min_start) & (sales_date < max_start)
    stored = run.warehouse.stored(ORDER_STATES)
    # An order that was never a sale in the old or the new 14-day window affects no total.
    recent_ids = stored.filter(sales_date >= min_start).select("order_id")
    affected_ids = run.cache(
        recent_ids.join(stored.filter(is_affected), "order_id", "semi")
    )
    candidates = run.warehouse.stored_near(ORDER_STATES, affected_ids)
    history = run.cache(candidates.join(affected_ids, "order_id", "semi"))
    previous = ORDER_STATES.one_per_key(
        history.filter(F.col("delivery") < delivery.number)
    )
    retractions = previous.filter(sales_date >= previous_start).withColumn(
        "sign", F.lit(-1)
    )
    additions = ORDER_STATES.one_per_key(history).filter(sales_date >= window_start)
    return union_by_name([retractions, additions.withColumn("sign", F.lit(1))])


def _compute_event_deltas(
    run: Run, delivery: Delivery, window_start: date, last_deltas: DataFrame
) -> DataFrame:
    """Compute one delta for each event affected by the delivery."""
    agg_exprs = (
        "coalesce(sum(sign * tickets_sold), 0) AS tickets",
        "coalesce(sum(sign * revenue), 0) AS revenue",
        f"max({_SALE_STRUCT}) FILTER (WHERE sign > 0) AS gained",
        f"max({_SALE_STRUCT}) FILTER (WHERE sign < 0) AS lost",
    )
    changes = (
        _build_signed_sales(run, delivery, window_start)
        .groupBy(_EVENT_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    changes = changes.join(
        last_deltas.selectExpr(*_EVENT_KEY, "newest AS former"), _EVENT_KEY, "left"
    )
    is_latest_retracted = F.expr(
        "lost = former AND (gained IS NULL OR gained < former)"
    )
    changes = run.cache(changes.withColumn("lacks_newest", is_latest_retracted))
    successors = _recompute_latest_sales(
        run, changes.filter("lacks_newest"), window_start
    )
    latest_sale = F.expr("if(lacks_newest, successor, greatest(former, gained))")
    has_changed = F.expr(
        "tickets <> 0 OR revenue <> 0 OR NOT newest.sale_ts <=> former.sale_ts"
    )
    metadata_cols = {
        "delivery": F.lit(delivery.number),
        "first_day": F.lit(window_start),
    }
    deltas = changes.join(successors, _EVENT_KEY, "left").withColumn(
        "newest", latest_sale
    )
    return deltas.withColumns(metadata_cols | {"is_news": has_changed})


def _recompute_latest_sales(
    run: Run, events: DataFrame, window_start: date
) -> DataFrame:
    """Find the `successor` of each event's retracted latest sale, as `max` is not invertible."""
    recent = run.warehouse.stored(ORDER_STATES).filter(
        F.col("sales_date") >= window_start
    )
    candidates = recent.join(events.select(_EVENT_KEY), _EVENT_KEY, "semi")
    stored_versions = run.warehouse.stored_near(ORDER_STATES, candidates)
    sales = ORDER_STATES.unbeaten(candidates, stored_versions, ties_lose=False)
    return sales.groupBy(_EVENT_KEY).agg(F.expr(f"max({_SALE_STRUCT}) AS successor"))


def _update_running_totals(
    run: Run, delivery: Delivery, checkpoint: Checkpoint
) -> None:
    deltas = read_file_stream(
        run.warehouse.spark, run.warehouse.path(EVENT_DELTAS), EVENT_DELTAS.schema
    )
    totals = deltas.groupBy(_EVENT_KEY).agg(
        F.sum("tickets").alias("tickets"),
        F.sum("revenue").alias("revenue"),
        F.max(F.struct(deltas.columns)).alias("last"),
    )
    delivery.store_stream(totals, checkpoint, _build_feed_rows, mode="update")


def _build_feed_rows(updated: DataFrame, _: int) -> Outputs:
    has_sales = F.isnotnull("last.newest")
    feed_cols = {
        "op": F.when(has_sales, "UPSERT").otherwise("DELETE"),
        "latest_sale_ts": F.col("last.newest.sale_ts"),
        "tickets_sold_14d": F.when(has_sales, F.col("tickets")),
        "revenue_14d": F.when(has_sales, to_money("revenue")),
    }
    return {EVENT_FEED: updated.filter("last.is_news").withColumns(feed_cols)}
