"""The landing zone: one Parquet table per raw input, read with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footlights.functions.times import timestamp_ntz_lit, is_between_dates
from footlights.sources import folders

_TAGS_TYPE = "struct<source: string, medium: string, campaign: string, content: string, term: string>"

SCHEMAS = {
    "ticket_orders": f"""
        copy_id bigint, fetched_at timestamp_ntz, order_id bigint, event_id bigint,
        client_id bigint, client struct<email: string, phone: string>, payed string,
        payed_at string, created_at string, city string, currency string, price decimal(12,2),
        utm {_TAGS_TYPE}, tracking {_TAGS_TYPE},
        baskets array<struct<
            event_id: bigint, show_id: bigint, city: string, quantity: string, price: string,
            status: string, is_refund: boolean, cancelled_at: string,
            refunded_amount: decimal(12,2)>>,
        note string, ticket_count bigint""",
    "order_changes": """
        change_id bigint, fetched_at timestamp_ntz, updated_at timestamp_ntz, order_id bigint,
        event_id bigint, event_date date, city string, status string, tickets_count int,
        total_amount decimal(12,2), refund_amount decimal(12,2), currency string""",
    "sales_reports": """
        row_id bigint, ingested_at timestamp_ntz, report_date date, event_date date,
        event_id bigint, event_name string, city string, tickets_sold int, revenue decimal(12,2),
        refunds_amount decimal(12,2), currency string""",
    "event_catalog": """
        copy_id bigint, fetched_at timestamp_ntz, event_id bigint, name string, city string,
        start_date string, start_at string, finish_date string, end_date string,
        deleted_at string, shows array<struct<id: bigint, start_date: string>>,
        sessions array<bigint>, description string""",
    "api_responses": """
        response_id bigint, fetched_at timestamp_ntz, resource string, event_id bigint,
        show_id bigint, http_status int, body string""",
    "ad_objects": """
        object_id bigint, kind string, account_id bigint, campaign_id bigint, name string,
        link_url string, cities string""",
    "ad_stats": """
        stat_id bigint, fetched_at timestamp_ntz, account_id bigint, ad_id bigint,
        campaign_id bigint, city_tag string,
        stats array<struct<day: string, impressions: bigint, clicks: bigint, spent: string>>""",
    "report_files": """
        file_id bigint, landed_at timestamp_ntz, kind string, account string, body string""",
    "sheet_reads": """
        read_id bigint, read_at timestamp_ntz, sheet_id string, tab string,
        grid array<array<string>>""",
    "mail_contents": """
        content_id bigint, received_at timestamp_ntz, message_id string, mime_type string,
        filename string, content binary""",
    "job_runs": """
        run_id string, job string, started_at timestamp_ntz, finished_at timestamp_ntz,
        status string, rows_processed bigint, message string, metrics string""",
    "city_aliases": "alias_id bigint, alias string, city string",
    "raw_pages": """
        page_id bigint, fetched_at timestamp_ntz, feed string, account_id bigint, body string""",
}

# An order's ticket count is only provided when it may not be derivable from basket quantities.
OPTIONAL_COLUMNS = ("ticket_orders.ticket_count",)

# The arrival timestamp column of each table. Tables without one are current-state snapshots.
ARRIVAL_TIME_COLUMNS = {
    "ticket_orders": "fetched_at",
    "order_changes": "fetched_at",
    "sales_reports": "ingested_at",
    "event_catalog": "fetched_at",
    "api_responses": "fetched_at",
    "ad_stats": "fetched_at",
    "report_files": "landed_at",
    "sheet_reads": "read_at",
    "mail_contents": "received_at",
    "job_runs": "started_at",
    "raw_pages": "fetched_at",
}

# Optional partition column holding the arrival date. Large tables should use it: Spark cannot push
# TIMESTAMP_NTZ filters down to Parquet, so reading a recent window would scan the full history.
LANDED_ON = "landed_on"


@cache
def _parsed_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


class SchemaError(ValueError):
    """A landing table or column is missing, or a column type differs from the declared schema."""


@dataclass(frozen=True)
class Landing:
    """A directory containing `<table>.parquet` for each input, as a single file or a directory.

    If `since` or `before` is set, reads are filtered to arrival times in [since, before).
    """

    spark: SparkSession
    folder: str
    since: datetime | None = None
    before: datetime | None = None

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema, applying any arrival time bounds."""
        schema = _parsed_schema(table)
        df = self.spark.read.schema(schema).parquet(self.path(table))
        if LANDED_ON in df.columns:
            date_bounds = (ts and ts.date() for ts in (self.since, self.before))
            df = df.filter(is_between_dates(LANDED_ON, *date_bounds))
        arrival_col = ARRIVAL_TIME_COLUMNS.get(table)
        if arrival_col and self.since:
            df = df.filter(F.col(arrival_col) >= timestamp_ntz_lit(self.since))
        if arrival_col and self.before:
            df = df.filter(F.col(arrival_col) < timestamp_ntz_lit(self.before))
        return df.drop(*set(df.columns).difference(schema.names))

    def has_loose_files(self, table: str) -> bool:
        """Return whether the table contains anything other than date partition directories."""
        names = folders.list_dir(self.spark, self.path(table))
        return not all(name.startswith(f"{LANDED_ON}=") for name in names)

    def require(self, tables: Iterable[str]) -> None:
        """Raise a SchemaError listing any missing tables, missing columns and type mismatches."""
        errors = [error for table in tables for error in self._problems(table)]
        if errors:
            raise SchemaError("; ".join(errors))

    def _problems(self, table: str) -> list[str]:
        if not folders.list_dir(self.spark, self.path(table)):
            return [f"table {table} is missing"]
        actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        errors = []
        for field in _parsed_schema(table):
            name = f"{table}.{field.name}"
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types and name not in OPTIONAL_COLUMNS:
                errors.append(f"column {name} is missing")
            elif actual_types.get(field.name, expected_type) != expected_type:
                errors.append(
                    f"column {name} is {actual_types[field.name]}, not {expected_type}"
                )
        return errors
