"""Ingest the sales, events and inventory tabs of manually maintained spreadsheets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, days_ago
from footlights.functions.numbers import DEFAULT_CURRENCY, MONEY
from footlights.functions.text import first_non_empty, folded, or_default, trimmed
from footlights.functions.times import is_between_dates
from footlights.operators.frames import with_pushdown_barrier
from footlights.operators.versions import latest_by, null_safe_join_condition
from footlights.plans.marts.report_lines import REPORT_LINES
from footlights.sources.landing import Landing
from footlights.sources.sheets import (
    check_headers,
    parse_sheet_amount,
    parse_sheet_count,
    parse_sheet_date,
    tab_rows,
)
from footlights.warehouse import DELETED, Run, Table, by_hash, by_month, job_run

_VERSION = ("read_at", "read_id", "row_no")
_LINEAGE = "read_at timestamp_ntz, read_id bigint, row_no int, sheet_id string"
_HAS_EVENT_AND_CITY = "event_id <> '' AND city <> ''"


@dataclass(frozen=True)
class SheetTab:
    """Load configuration for a tab: its headers, target table, cell parsers and validation rule."""

    name: str
    headers: tuple[str, ...]
    table: Table
    read_cells: Callable[[], dict[str, Column]]
    accept: str

    @property
    def staging(self) -> Table:
        """The staging table of accepted rows from all reads, used to rebuild or audit the target."""
        return replace(
            self.table,
            name=f"{self.table.name}_staging",
            layout=by_month("read_at"),
            key=("read_id", "row_no"),
            version=(),
            versioned=False,
        )

    def versions(self, reads: DataFrame) -> DataFrame:
        """Parse reads with a valid header into target table rows with an `accepted` flag."""
        rows = tab_rows(reads, self.name, self.headers).withColumns(
            {
                "event_id": trimmed("event_id"),
                "city": folded("city"),
                **self.read_cells(),
            }
        )
        return with_pushdown_barrier(
            self.table.as_stored(rows), "accepted", F.expr(self.accept)
        )

    def load(
        self, run: Run, reads: DataFrame, row_filter: Column | None = None
    ) -> DataFrame:
        """Stage, upsert and return the accepted rows that match the optional `row_filter`."""
        rejected_reads = check_headers(reads).filter(
            (F.col("tab") == self.name) & ~F.col("passed")
        )
        run.note(refused_reads=rejected_reads.count())
        rows = run.cache(run.accepted(self.versions(reads), "dropped_rows"))
        if row_filter is not None:
            rows = rows.filter(row_filter)
        run.warehouse.append_new(self.staging, rows, unique=True)
        run.warehouse.upsert(self.table, rows)
        return rows


@cache
def _parse_sales_cells() -> dict[str, Column]:
    return {
        "sale_date": parse_sheet_date("date"),
        "event_name": trimmed("event_name"),
        "tickets_sold": parse_sheet_count("tickets_sold"),
        "revenue": parse_sheet_amount("revenue"),
        "refunds": parse_sheet_amount("refunds"),
        "currency": trimmed(or_default("currency", DEFAULT_CURRENCY)),
    }


SALES_TAB = SheetTab(
    "sales",
    (
        "date",
        "event_id",
        "event_name",
        "city",
        "tickets_sold",
        "revenue",
        "refunds",
        "currency",
    ),
    Table(
        "sheet_sales",
        f"""sale_date date, event_id string, city string, event_name string, tickets_sold bigint,
        revenue {MONEY}, refunds {MONEY}, currency string""",
        by_month("sale_date"),
        key=("sale_date", "event_id", "city"),
        version=_VERSION,
        lineage=_LINEAGE,
        versioned=True,
    ),
    _parse_sales_cells,
    accept=f"sale_date IS NOT NULL AND {_HAS_EVENT_AND_CITY}",
)


@cache
def _parse_stock_cells() -> dict[str, Column]:
    total = parse_sheet_count("tickets_total")
    remaining = parse_sheet_count("tickets_left")
    return {
        "tickets_total": total,
        "tickets_left": remaining,
        "tickets_sold": total - remaining,
    }


INVENTORY_TAB = SheetTab(
    "inventory",
    ("event_id", "city", "tickets_total", "tickets_left"),
    Table(
        "sheet_inventory",
        """event_id string, city string, tickets_total bigint, tickets_left bigint,
        tickets_sold bigint""",
        by_hash("event_id"),
        key=("event_id", "city"),
        version=_VERSION,
        lineage=_LINEAGE,
        versioned=True,
    ),
    _parse_stock_cells,
    accept=_HAS_EVENT_AND_CITY,
)


@cache
def _parse_event_cells() -> dict[str, Column]:
    event_cols = {
        "event_name": trimmed("event_name"),
        "start_date": parse_sheet_date("event_date"),
    }
    return event_cols | _parse_stock_cells()


EVENTS_TAB = SheetTab(
    "events",
    ("event_id", "event_name", "event_date", "city", "tickets_total", "tickets_left"),
    Table(
        "sheet_events",
        """event_id string, event_name string, start_date date, city string, tickets_total bigint,
        tickets_left bigint""",
        by_hash("event_id"),
        key=("event_id",),
        version=_VERSION,
        lineage=_LINEAGE,
        versioned=True,
    ),
    _parse_event_cells,
    accept=f"start_date IS NOT NULL AND {_HAS_EVENT_AND_CITY}",
)

TABS = (SALES_TAB, EVENTS_TAB, INVENTORY_TAB)


def sheet_sales_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert the sales tabs, keeping one row per date, event and city. A dry run writes nothing."""
    landing = Landing(spark, input_dir, since)
    date_filter = is_between_dates("sale_date", date_from, date_to)
    if dry_run:
        rows = SALES_TAB.versions(landing.read("sheet_reads"))
        return SALES_TAB.table.current(rows.filter(F.col("accepted") & date_filter))
    with job_run("sheet_sales_upsert", spark, output_dir, now) as run:
        SALES_TAB.load(run, landing.read("sheet_reads"), date_filter)
    return run.warehouse.read(SALES_TAB.table)


def sheet_events_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert the events tabs, keeping one row per event."""
    with job_run("sheet_events_upsert", spark, output_dir, now) as run:
        EVENTS_TAB.load(run, Landing(spark, input_dir, since).read("sheet_reads"))
    return run.warehouse.read(EVENTS_TAB.table)


def sheet_inventory_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert the inventory tabs by event and city, and count the rows with negative stock."""
    with job_run("sheet_inventory_upsert", spark, output_dir, now) as run:
        rows = INVENTORY_TAB.load(
            run, Landing(spark, input_dir, since).read("sheet_reads")
        )
        run.note(
            negative_stock_rows=rows.filter(
                "tickets_total < 0 OR tickets_left < 0"
            ).count()
        )
    return run.warehouse.read(INVENTORY_TAB.table)


def sheet_reports_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
    days: int = 7,
    sheet_id: str | None = None,
) -> DataFrame:
    """Load recent rows from one or all sales spreadsheets into the sales mart's report lines.

    The report date is the sale date rather than the read date, so overlapping reads update the
    same line without double counting, even if the event is renamed.
    """
    with job_run("sheet_reports_load", spark, output_dir, now) as run:
        reads = Landing(spark, input_dir, since).read("sheet_reads")
        if sheet_id is not None:
            reads = reads.filter(F.col("sheet_id") == sheet_id)
        rows = run.accepted(SALES_TAB.versions(reads), "dropped_rows")
        recent = rows.filter(
            is_between_dates("sale_date", days_ago(now, days), now.date())
        )
        report_lines = recent.withColumns(
            {
                "report_date": F.col("sale_date"),
                "event_date": F.col("sale_date"),
                "refunds_amount": F.col("refunds"),
                "net_revenue": F.col("revenue") - F.col("refunds"),
                "currency": first_non_empty("currency", default=DEFAULT_CURRENCY),
                "ingested_at": F.col("read_at"),
                "row_id": F.col("read_id"),
                "sheet_row": F.col("row_no"),
            }
        )
        existing = run.warehouse.read(
            REPORT_LINES, lineage=True, first_day=days_ago(now, days)
        )
        existing = existing.filter("sheet_row IS NOT NULL")
        versions = REPORT_LINES.as_stored(report_lines).unionByName(existing)
        key_cols = ("event_date", "event_id", "city")
        order_cols = (*REPORT_LINES.version, "sheet_row")
        latest = run.cache(latest_by(versions, key_cols, order_cols))
        # When an event is renamed, tombstone the line with the old name using the new version.
        joined = existing.alias("former").join(
            latest.alias("now"), null_safe_join_condition("former", "now", key_cols)
        )
        tombstones = joined.filter("NOT former.event_name <=> now.event_name").select(
            *(f"now.{name}" for name in latest.drop("event_name", DELETED).columns),
            "former.event_name",
            F.lit(True).alias(DELETED),
        )
        run.warehouse.upsert(REPORT_LINES, latest.unionByName(tombstones), unique=True)
    return run.warehouse.read(REPORT_LINES)
