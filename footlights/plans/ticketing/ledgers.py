"""Insert-only tables that keep the first version of each order or capacity record."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions import json_values as J
from footlights.functions.numbers import (
    DEFAULT_CURRENCY,
    MONEY,
    array_sum,
    read_integer,
)
from footlights.functions.text import first_non_empty, or_default
from footlights.functions.times import to_local_date
from footlights.operators.frames import with_pushdown_barrier
from footlights.operators.joins import lookup
from footlights.operators.versions import earliest_by
from footlights.plans.ticketing.events import EVENTS, event_versions
from footlights.plans.ticketing.orders import ORDER_VERSION, is_paid, sale_time
from footlights.sources.api_pages import successful_responses
from footlights.sources.landing import Landing
from footlights.warehouse import Table, by_month, job_run

ORDER_LEDGER = Table(
    "order_ledger",
    f"""sale_date date, event_id bigint, order_id bigint, city string, tickets_sold bigint,
    revenue {MONEY}, refunds {MONEY}, currency string""",
    by_month("sale_date"),
    key=("sale_date", "event_id", "order_id"),
    version=ORDER_VERSION,
    lineage="fetched_at timestamp_ntz, copy_id bigint",
    first_wins=True,
)
SHOW_CAPACITY = Table(
    "show_capacity",
    "d date, event_id bigint, tickets_total bigint, tickets_left bigint",
    by_month("d"),
    key=("d", "event_id"),
)


def ledger_entries(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Build an entry per paid order version, with gross totals over all baskets and event city."""
    paid_orders = orders.filter(
        is_paid() & F.isnotnull("order_id") & F.isnotnull("event_id")
    )
    entries = with_pushdown_barrier(
        paid_orders, "sale_date", to_local_date(sale_time())
    ).select(
        *ORDER_LEDGER.key,
        array_sum(F.transform("baskets.quantity", read_integer), "bigint").alias(
            "tickets_sold"
        ),
        or_default("price", 0).alias("revenue"),
        array_sum("baskets.refunded_amount", MONEY).alias("refunds"),
        first_non_empty("currency", default=DEFAULT_CURRENCY).alias("currency"),
        *ORDER_VERSION,
    )
    valid_entries = entries.filter("sale_date IS NOT NULL")
    return lookup(valid_entries, events.select("event_id", "city"), "event_id").fillna(
        {"city": ""}
    )


def parse_show_capacities(responses: DataFrame) -> DataFrame:
    """Parse total and available seats per capacity response; `accepted` is false if malformed."""
    seats = F.coalesce(
        J.get_collection_values("document", "$.data"),
        J.get_collection_values("document"),
    )

    def sum_seats(field: str) -> Column:
        counts = F.transform(
            "seats", lambda seat: J.as_integer(J.get_field(seat, field))
        )
        return array_sum(counts, "bigint")

    capacity_responses = successful_responses(responses, ["show_capacity"]).dropna(
        subset=["event_id", "show_id"]
    )
    parsed = with_pushdown_barrier(
        J.with_parsed_json(capacity_responses, "body"),
        "accepted",
        F.isnotnull("document"),
    )
    return parsed.withColumn("seats", seats).select(
        to_local_date("fetched_at").alias("d"),
        "event_id",
        "show_id",
        sum_seats("max_quantity").alias("tickets_total"),
        sum_seats("free_quantity").alias("tickets_left"),
        "fetched_at",
        "response_id",
        "accepted",
    )


def daily_capacity(shows: DataFrame) -> DataFrame:
    """Sum capacity per event and day, using each show's earliest response of the day."""
    earliest = earliest_by(
        shows, ["d", "event_id", "show_id"], ["fetched_at", "response_id"]
    )
    return earliest.groupBy(*SHOW_CAPACITY.key).agg(
        F.sum("tickets_total").alias("tickets_total"),
        F.sum("tickets_left").alias("tickets_left"),
    )


def order_ledger_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Append new paid orders to the ledger. Later versions never update an existing entry."""
    with job_run("order_ledger_append", spark, output_dir, now) as run:
        events = EVENTS.current(
            event_versions(Landing(spark, input_dir).read("event_catalog"))
        )
        orders = Landing(spark, input_dir, since).read("ticket_orders")
        run.warehouse.append_new(ORDER_LEDGER, ledger_entries(orders, events))
    return run.warehouse.read(ORDER_LEDGER)


def show_capacity_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Record each event's total and available capacity once a day, skipping malformed responses."""
    with job_run("show_capacity_append", spark, output_dir, now) as run:
        shows = parse_show_capacities(
            Landing(spark, input_dir, since).read("api_responses")
        )
        capacity = daily_capacity(run.accepted(shows, "broken_responses"))
        run.warehouse.append_new(SHOW_CAPACITY, capacity)
    return run.warehouse.read(SHOW_CAPACITY)
