"""End-to-end ticketing load: orders, events, inventory and list resources in a single run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.operators.frames import summarise_each
from footlights.plans.ticketing import lists
from footlights.plans.ticketing.events import EVENTS, event_versions
from footlights.plans.ticketing.inventory import (
    INVENTORY_LATEST,
    INVENTORY_SNAPSHOTS,
    inventory_snapshots,
    store_snapshots,
)
from footlights.plans.ticketing.orders import SALES, validate_orders, current_sales
from footlights.plans.ticketing.staging import DAILY_FACTS, stage_sales
from footlights.session import run_concurrently
from footlights.sources.api_pages import HTTP_UNAVAILABLE
from footlights.sources.landing import Landing
from footlights.warehouse import Run, Table, job_run

LISTS = (
    lists.CLIENTS,
    lists.PRICE_SHADES,
    lists.DISCOUNTS,
    lists.PROMO_CODES,
    lists.BARCODES,
    lists.PARTNER_TICKETS,
)
TABLES = (
    SALES,
    *DAILY_FACTS,
    EVENTS,
    INVENTORY_SNAPSHOTS,
    INVENTORY_LATEST,
    *(endpoint.table for endpoint in LISTS),
)
SKIPPABLE_RESOURCES = ("inventory", *(endpoint.resource for endpoint in LISTS))


def ticketing_api_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    lookback_hours: int | None = None,
    before: datetime | None = None,
    skip: Sequence[str] = (),
    dry_run: bool = False,
) -> DataFrame:
    """Load all landed ticketing API data and return the resulting row count of each table.

    With `lookback_hours`, input is read from the start of that window or the last successful run,
    whichever is earlier. The first run reads all input to avoid partial daily aggregates.
    `before` is an exclusive upper bound on landing time. `skip` names list resources, or
    'inventory', to exclude. A dry run writes nothing and returns the row counts of an initial load.

    All tables are append-only, so readers lose no rows if a run fails midway, and the next run
    completes the update.
    """
    if unknown := set(skip) - set(SKIPPABLE_RESOURCES):
        raise ValueError(
            f"cannot skip {sorted(unknown)}; choose from {', '.join(SKIPPABLE_RESOURCES)}"
        )
    if dry_run:
        return _row_counts(_preview(Landing(spark, input_dir, before=before), skip))
    with job_run("ticketing_api_load", spark, output_dir, now) as run:
        since = None
        if lookback_hours is not None and (last_success := run.last_success()):
            since = min(now - timedelta(hours=lookback_hours), last_success)
        load_tables(run, Landing(spark, input_dir, since, before), skip)
    return _row_counts({table: run.warehouse.read(table) for table in TABLES})


def load_tables(run: Run, landing: Landing, skip: Sequence[str] = ()) -> None:
    """Merge landing zone data into all ticketing tables of the run's warehouse."""
    warehouse = run.warehouse
    responses = landing.read("api_responses")
    enabled_endpoints = [
        endpoint for endpoint in LISTS if endpoint.resource not in skip
    ]

    def load_orders() -> None:
        stage_sales(
            warehouse, validate_orders(landing.read("ticket_orders")), DAILY_FACTS
        )

    def load_events() -> None:
        warehouse.upsert(EVENTS, event_versions(landing.read("event_catalog")))
        if "inventory" not in skip:
            store_snapshots(
                warehouse, inventory_snapshots(responses, warehouse.read(EVENTS))
            )

    def log_skipped_resources() -> None:
        unavailable = responses.filter(
            F.col("resource").isin(
                [endpoint.resource for endpoint in enabled_endpoints]
            )
            & F.col("http_status").isin(*HTTP_UNAVAILABLE)
        )
        page_counts = dict(unavailable.groupBy("resource").count().collect())
        run.note(skipped_on_request=list(skip), skipped_pages=page_counts)

    list_loads = [
        partial(endpoint.load, run, responses) for endpoint in enabled_endpoints
    ]
    run_concurrently(
        landing.spark, [load_orders, load_events, log_skipped_resources, *list_loads]
    )


def _preview(landing: Landing, skip: Sequence[str]) -> dict[Table, DataFrame]:
    def read_responses(resource: str) -> DataFrame:
        return landing.read("api_responses").filter(F.lit(resource not in skip))

    sales = current_sales(landing.read("ticket_orders"))
    events = EVENTS.current(event_versions(landing.read("event_catalog")))
    snapshots = inventory_snapshots(read_responses("inventory"), events)
    return {
        SALES: sales,
        **{table: build(sales) for table, build in DAILY_FACTS.items()},
        EVENTS: events,
        INVENTORY_SNAPSHOTS: snapshots,
        INVENTORY_LATEST: INVENTORY_LATEST.current(snapshots),
        **{
            endpoint.table: endpoint.current(read_responses(endpoint.resource))
            for endpoint in LISTS
        },
    }


def _row_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    dfs_by_name = {table.name: df for table, df in tables.items()}
    return summarise_each("dataset", dfs_by_name, F.count("*").alias("row_count"))
