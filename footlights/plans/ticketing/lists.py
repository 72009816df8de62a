"""Staging tables for the ticketing API's list resources, keeping the latest version of each record.

The keys contain no date, so an in-place merge would rewrite the whole table. Instead, versions are
appended to partitions by fetch month, and a load only scans the partitions it writes to. Each
item's raw JSON is stored with its columns so it can be reprocessed when the parsing rules change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions import json_values as J
from footlights.functions.numbers import DEFAULT_CURRENCY, MONEY
from footlights.functions.text import first_non_empty
from footlights.functions.times import to_local_date, parse_timestamp, is_between_dates
from footlights.operators.frames import with_pushdown_barrier
from footlights.sources.api_pages import ITEM_LINEAGE, ITEM_VERSION, explode_page_items
from footlights.sources.landing import Landing
from footlights.warehouse import Run, Table, by_month, job_run


@dataclass(frozen=True)
class ListResource:
    """An API list resource with its target table, item parser and validation predicate."""

    resource: str
    table: Table
    read_items: Callable[[DataFrame], DataFrame]
    accept: str

    def versions(self, responses: DataFrame) -> DataFrame:
        """Parse every response item into the table schema and add an `accepted` flag."""
        records = self.table.as_stored(
            self.read_items(explode_page_items(responses, [self.resource]))
        )
        return with_pushdown_barrier(records, "accepted", F.expr(self.accept))

    def current(self, responses: DataFrame) -> DataFrame:
        """Return the latest accepted version of each record."""
        return self.table.current(self.versions(responses).filter("accepted"))

    def load(
        self, run: Run, responses: DataFrame, condition: Column | None = None
    ) -> None:
        """Upsert accepted items, optionally filtered by `condition`, and count rejected items."""
        items = run.accepted(self.versions(responses), f"rejected_{self.resource}")
        run.warehouse.upsert(
            self.table, items if condition is None else items.filter(condition)
        )


def _staging_table(name: str, schema: str, *key_cols: str) -> Table:
    partitioning = by_month("fetched_at")
    return Table(
        name, schema, partitioning, key_cols, ITEM_VERSION, ITEM_LINEAGE, versioned=True
    )


@cache
def _text_field(*paths: str) -> Column:
    return J.as_text(J.get_field("item", *paths))


def _texts(*names: str) -> dict[str, Column]:
    return {name: _text_field(name) for name in names}


def _read_clients(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "client_id": _text_field("id", "client_id"),
            "email": F.lower(_text_field("email")),
            "phone": _text_field("details.phone", "phone"),
            "first_name": _text_field("details.name", "name"),
            "last_name": _text_field("details.surname", "surname"),
            "middle_name": _text_field("details.middlename", "middlename"),
        }
    )


CLIENTS = ListResource(
    "clients",
    _staging_table(
        "client_profiles_load",
        """client_id string, email string, phone string, first_name string, last_name string,
        middle_name string""",
        "client_id",
    ),
    _read_clients,
    accept="client_id <> ''",
)


def _read_price_shades(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "shade_id": _text_field("id", "shade_id"),
            "name": _text_field("name"),
            "color": _text_field("color", "hex"),
        }
    )


PRICE_SHADES = ListResource(
    "price_shades",
    _staging_table(
        "price_shades_load", "shade_id string, name string, color string", "shade_id"
    ),
    _read_price_shades,
    accept="shade_id <> ''",
)


def _read_discounts(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "discount_id": _text_field("id", "discount_id"),
            "name": _text_field("name"),
            "discount_type": _text_field("discount_type", "type"),
            "discount_value": J.as_number(
                J.get_field("item", "value", "discount_value"), "double"
            ),
        }
    )


DISCOUNTS = ListResource(
    "discounts",
    _staging_table(
        "discounts_load",
        "discount_id string, name string, discount_type string, discount_value double",
        "discount_id",
    ),
    _read_discounts,
    accept="discount_id <> ''",
)


def _read_promo_codes(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "promo_code_id": _text_field("id", "promo_code_id"),
            "discount_value": J.as_number(
                J.get_field("item", "discount_value"), "double"
            ),
            **_texts("code", "discount_type", "valid_from", "valid_to"),
        }
    ).withColumns(
        {
            "valid_from": parse_timestamp("valid_from"),
            "valid_to": parse_timestamp("valid_to"),
        }
    )


PROMO_CODES = ListResource(
    "promo_codes",
    _staging_table(
        "promo_codes_load",
        """promo_code_id string, code string, discount_type string, discount_value double,
        valid_from timestamp_ntz, valid_to timestamp_ntz""",
        "promo_code_id",
    ),
    _read_promo_codes,
    accept="promo_code_id <> ''",
)


def _read_barcodes(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "barcode": _text_field("barcode", "code"),
            "checked_at": _text_field("checked_at", "scanned_at"),
            **_texts("event_id", "show_id", "status"),
        }
    ).withColumn("checked_at", parse_timestamp("checked_at"))


BARCODES = ListResource(
    "barcodes",
    _staging_table(
        "barcodes_load",
        "barcode string, event_id string, show_id string, status string, checked_at timestamp_ntz",
        "barcode",
    ),
    _read_barcodes,
    accept="barcode <> ''",
)


def _read_partner_tickets(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "ticket_id": _text_field("id", "ticket_id"),
            "paid": J.is_true_flag(J.get_field("item", "paid")).cast("int"),
            "price": J.as_number(J.get_field("item", "price")),
            **_texts(
                "external_order_id", "event_id", "show_id", "external_id", "barcode"
            ),
        }
    )


PARTNER_TICKETS = ListResource(
    "partner_tickets",
    _staging_table(
        "partner_tickets_load",
        f"""ticket_id string, external_order_id string, event_id string, show_id string,
        external_id string, barcode string, paid int, price {MONEY}""",
        "ticket_id",
        "external_order_id",
    ),
    _read_partner_tickets,
    accept="true",
)


def _read_legacy_sales(items: DataFrame) -> DataFrame:
    def parse_metric(name: str, parser: Callable[[Column], Column]) -> Column:
        # A missing field defaults to 0, whereas a JSON null or unparseable value rejects the item.
        value = J.get_field("item", name)
        return F.when(value.isNull(), 0).otherwise(parser(value))

    return items.withColumns(
        {
            "tickets_sold": parse_metric("tickets_sold", J.as_count),
            "revenue": parse_metric("revenue", J.as_number),
            "refunds": parse_metric("refunds", J.as_number),
            **_texts("event_date", "city", "event_name", "event_id", "currency"),
        }
    ).withColumns(
        {
            "event_date": to_local_date(parse_timestamp("event_date")),
            "city": F.lower("city"),
            "currency": first_non_empty("currency", default=DEFAULT_CURRENCY),
        }
    )


LEGACY_SALES = ListResource(
    "daily_sales",
    Table(
        "legacy_sales_load",
        f"""event_date date, city string, event_name string, event_id string, tickets_sold bigint,
        revenue {MONEY}, refunds {MONEY}, currency string""",
        by_month("event_date"),
        key=("event_date", "city", "event_name"),
        version=ITEM_VERSION,
        lineage=ITEM_LINEAGE,
        versioned=True,
    ),
    _read_legacy_sales,
    accept="""event_date IS NOT NULL AND tickets_sold IS NOT NULL AND revenue IS NOT NULL
        AND refunds IS NOT NULL""",
)


def _load(
    endpoint: ListResource, landing: Landing, output_dir: str | None, now: datetime
) -> DataFrame:
    with job_run(endpoint.table.name, landing.spark, output_dir, now) as run:
        endpoint.load(run, landing.read("api_responses"))
    return run.warehouse.read(endpoint.table)


def client_profiles_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Stage the latest profile of every client."""
    return _load(CLIENTS, Landing(spark, input_dir, since), output_dir, now)


def price_shades_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Stage the latest name and colour of every price band."""
    return _load(PRICE_SHADES, Landing(spark, input_dir, since), output_dir, now)


def discounts_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Stage the latest definition of every discount."""
    return _load(DISCOUNTS, Landing(spark, input_dir, since), output_dir, now)


def promo_codes_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Stage the latest terms and validity period of every promo code."""
    return _load(PROMO_CODES, Landing(spark, input_dir, since), output_dir, now)


def barcodes_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Stage the latest status and check-in time of every ticket barcode."""
    return _load(BARCODES, Landing(spark, input_dir, since), output_dir, now)


def partner_tickets_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Stage the latest paid flag and price of every ticket sold through a partner."""
    return _load(PARTNER_TICKETS, Landing(spark, input_dir, since), output_dir, now)


def legacy_sales_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Stage the legacy API's daily sales, keeping the latest record per day, city and event."""
    with job_run(LEGACY_SALES.table.name, spark, output_dir, now) as run:
        responses = Landing(spark, input_dir, since).read("api_responses")
        LEGACY_SALES.load(
            run, responses, is_between_dates("event_date", date_from, date_to)
        )
    return run.warehouse.read(LEGACY_SALES.table)
