"""Transform fetched order snapshots into one deduplicated sale per paid order.

Each snapshot (identified by `copy_id`) is flattened in the scan stage, so only narrow rows are
shuffled, without baskets or personal data.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.clock import DateRange, start_of_day
from footlights.functions.numbers import (
    DEFAULT_CURRENCY,
    MONEY,
    is_zero_text,
    read_integer,
    parse_number,
)
from footlights.functions.tags import TAG_NAMES, UTM_SCHEMA
from footlights.functions.text import (
    first_non_blank,
    first_non_empty,
    folded,
    or_default,
)
from footlights.functions.times import (
    to_local_date,
    timestamp_ntz_lit,
    parse_timestamp,
    seconds_between,
    format_timestamp,
)
from footlights.operators.frames import union_by_name, with_pushdown_barrier
from footlights.operators.versions import latest_by
from footlights.warehouse import DELETED, Table, Warehouse, by_month

ORDER_KEY = ("order_id",)
ORDER_VERSION = ("fetched_at", "copy_id")
PAID_FLAGS = ("1", "true")

# An order that changes date, or is no longer a valid sale, leaves a tombstone on its previous date.
# Spark cannot prune row groups on timestamp_ntz columns, so the second of the day is stored too.
SALES = Table(
    "orders_ingest",
    f"""order_id bigint, event_id bigint, city string, {UTM_SCHEMA}, sale_ts timestamp_ntz,
    tickets_sold bigint, revenue {MONEY}, currency string""",
    by_month("sales_date", "sale_second"),
    key=("sales_date", "order_id"),
    version=ORDER_VERSION,
    lineage="""sales_date date, sale_second int, client_id bigint, fetched_at timestamp_ntz,
    copy_id bigint""",
    versioned=True,
    identity=ORDER_KEY,
)

# Line items are multiplied and summed at a higher decimal scale; only the order total is rounded.
_FACTOR_TYPE = "decimal(30,18)"
_SUBTOTAL_TYPE = "decimal(37,13)"


def is_paid() -> Column:
    """Return whether an order snapshot is flagged as paid."""
    return or_default(F.col("payed").isin(*PAID_FLAGS), False)


def _sale_time_text() -> Column:
    return F.when(F.col("payed_at") != "", F.col("payed_at")).otherwise(
        F.col("created_at")
    )


@cache
def sale_time() -> Column:
    """Parse the payment time, or the creation time if it is missing. Invalid values become null."""
    return parse_timestamp(_sale_time_text())


def _event_id() -> Column:
    basket_event_ids = F.zip_with(
        "baskets.event_id", "baskets.show_id", lambda a, b: F.coalesce(a, b)
    )
    return F.coalesce("event_id", F.get(F.array_compact(basket_event_ids), 0))


def _city() -> Column:
    basket_city = F.get(F.filter("baskets.city", lambda city: city != ""), 0)
    return folded(first_non_empty("city", basket_city))


@cache
def _sold_lines() -> Column:
    """Return the price and quantity of each basket that was neither refunded nor cancelled.

    Quantities that mean one ticket are set to null, so most line items skip quantity parsing.
    """

    def is_sold(basket: Column) -> Column:
        is_refunded_or_cancelled = (
            basket["status"].isin("refund", "cancelled")
            | basket["is_refund"]
            | (basket["cancelled_at"] != "")
        )
        return basket.isNotNull() & ~or_default(is_refunded_or_cancelled, False)

    def to_line_item(basket: Column) -> Column:
        quantity = basket["quantity"]
        non_default_quantity = F.when(
            ~quantity.isin("", "1") & ~is_zero_text(quantity), quantity
        )
        return F.struct(
            basket["price"].alias("price"), non_default_quantity.alias("quantity")
        )

    return F.transform(F.filter("baskets", is_sold), to_line_item)


def _ticket_count(lines_col: str) -> Column:
    def add_quantity(total: Column, line: Column) -> Column:
        return F.try_add(total, or_default(read_integer(line["quantity"]), 1))

    return F.aggregate(
        F.coalesce(lines_col, F.array()), F.lit(0).cast("bigint"), add_quantity
    )


def _revenue(lines_col: str) -> Column:
    def add_amount(total: Column, line: Column) -> Column:
        price, quantity = line["price"], line["quantity"]
        product = parse_number(price, _FACTOR_TYPE) * parse_number(
            quantity, _FACTOR_TYPE
        )
        amount = F.nvl2(
            quantity,
            product.try_cast(_SUBTOTAL_TYPE),
            parse_number(price, _SUBTOTAL_TYPE),
        )
        return F.coalesce((total + amount).try_cast(_SUBTOTAL_TYPE), total)

    return F.aggregate(
        F.coalesce(lines_col, F.array()), F.lit(0).cast(_SUBTOTAL_TYPE), add_amount
    ).try_cast(MONEY)


@cache
def _sale_columns() -> dict[str, Column]:
    return {
        "event_id": _event_id(),
        "city": _city(),
        **{
            f"utm_{tag}": first_non_blank(f"tracking.{tag}", f"utm.{tag}")
            for tag in TAG_NAMES
        },
        "sale_ts": sale_time(),
        "tickets_sold": F.coalesce("ticket_count", _ticket_count("lines")),
        "revenue": _revenue("lines"),
        "currency": F.upper(first_non_empty("currency", default=DEFAULT_CURRENCY)),
    }


@cache
def _rejection_reason() -> Column:
    return (
        F.when(~is_paid(), "not_paid")
        .when(F.isnull("order_id"), "no_order_id")
        .when(or_default(_sale_time_text(), "") == "", "no_timestamp")
        .when(F.isnull("sale_ts"), "bad_timestamp")
        .when(F.isnull("event_id"), "no_event")
    )


def validate_orders(orders: DataFrame) -> DataFrame:
    """Flatten each order snapshot and add the first matching rejection `reason` (null if valid)."""
    flattened = orders.withColumn("lines", _sold_lines()).withColumns(_sale_columns())
    output_cols = (*SALES.schema.names, "client_id", *ORDER_VERSION, "reason")
    return with_pushdown_barrier(flattened, "reason", _rejection_reason()).selectExpr(
        *output_cols
    )


def order_versions(validated_orders: DataFrame) -> DataFrame:
    """Convert snapshots with an order ID to versions. Rejected ones become undated tombstones."""
    is_sale = F.isnull("reason")
    sales_date = F.when(is_sale, to_local_date("sale_ts"))
    sale_second = seconds_between(sales_date.cast("timestamp_ntz"), "sale_ts").cast(
        "int"
    )
    versions = validated_orders.filter("order_id IS NOT NULL")
    return versions.withColumns(
        {"sales_date": sales_date, "sale_second": sale_second, DELETED: ~is_sale}
    )


def current_sales(orders: DataFrame) -> DataFrame:
    """Return orders whose latest snapshot is a valid sale, with all stored sales table columns."""
    versions = order_versions(validate_orders(orders))
    return latest_by(versions, ORDER_KEY, ORDER_VERSION).filter(~F.col(DELETED))


def sales_since(orders: DataFrame, start: datetime) -> DataFrame:
    """Return the current sales made at or after `start`.

    Only snapshots paid since `start` are flattened. The others may still supersede them, so every
    snapshot also enters deduplication with just its key and version. The flattened row wins ties.
    """
    paid = with_pushdown_barrier(
        orders.filter(is_paid()), "is_recent", sale_time() >= timestamp_ntz_lit(start)
    )
    recent = validate_orders(paid.filter("is_recent"))
    versions = order_versions(
        union_by_name([recent, orders.select("order_id", *ORDER_VERSION)])
    )
    latest = latest_by(versions, ORDER_KEY, [*ORDER_VERSION, "sale_ts"])
    return latest.filter(F.isnotnull("sale_ts") & ~F.col(DELETED))


def is_sold_between(start: datetime, end: datetime) -> Column:
    """Return whether a sale was made in [start, end)."""
    return (F.col("sale_ts") >= timestamp_ntz_lit(start)) & (
        F.col("sale_ts") < timestamp_ntz_lit(end)
    )


def stored_sales_between(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Read the current sales made in [start, end), pruning row groups outside that range.

    A later version may have a different sale time on the same day, so the key and version columns
    are read in full, but only for the dates in the range.
    """
    versions = warehouse.stored(SALES, DateRange(start.date(), end.date()))
    day = F.col("sales_date")
    second = F.col("sale_second")
    start_second, end_second = (
        (ts - start_of_day(ts.date())).seconds for ts in (start, end)
    )
    pruning_filter = ((day > start.date()) | (second >= start_second)) & (
        (day < end.date()) | (second <= end_second)
    )
    sales_in_range = versions.filter(pruning_filter & is_sold_between(start, end))
    return SALES.as_read(
        SALES.standing(SALES.unbeaten(sales_in_range, versions, ties_lose=False))
    )


def sale_fingerprint() -> Column:
    """Return an MD5 hash of order, event, time and revenue to identify duplicates of a sale."""
    revenue = F.when(F.col("revenue") != 0, F.col("revenue").cast("string")).otherwise(
        ""
    )
    return F.md5(
        F.concat_ws("::", "order_id", "event_id", format_timestamp("sale_ts"), revenue)
    )
