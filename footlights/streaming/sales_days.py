"""Close each sales day exactly once, for accounting totals that must not change once published.

The stream keeps each order's latest version in state for open days only. When the watermark passes
the end of a day, its totals are appended and never updated. Late data is reported as corrections.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import MONEY
from footlights.functions.text import or_default
from footlights.functions.times import to_local_date, timestamp_ntz_lit
from footlights.operators.frames import union_by_name, union_with_label
from footlights.operators.versions import latest_by
from footlights.plans.ticketing.orders import ORDER_VERSION, ORDER_KEY, validate_orders
from footlights.sources.landing import Landing
from footlights.streaming.deliveries import (
    BATCH_LINEAGE,
    Delivery,
    Outputs,
    read_landing_stream,
    count_copies,
    get_latest_per_day,
    with_watermark,
)
from footlights.streaming.order_changes import SAFETY_LAG
from footlights.streaming.order_totals import CITY_TOTALS, city_totals
from footlights.warehouse import Table, Warehouse, by_month, job_run

_COPY_SCHEMA = f"""sales_date date, order_id bigint, fetched_at timestamp_ntz, copy_id bigint,
    sale_ts timestamp_ntz, city string, tickets_sold bigint, revenue {MONEY}, reason string"""
_IS_DATED = "order_id IS NOT NULL AND sale_ts IS NOT NULL"
_CORRECTION_COLUMNS = {
    "order_count": "correction_orders",
    "tickets_sold": "correction_tickets",
    "revenue": "correction_revenue",
}

CLOSED_SALES_DAYS = replace(
    CITY_TOTALS, name="closed_sales_days", lineage=BATCH_LINEAGE
)
# The order versions from which the closed totals were computed.
CLOSED_COPIES = Table(
    "closed_order_copies",
    _COPY_SCHEMA,
    by_month("sales_date"),
    key=("sales_date", "order_id"),
    lineage=BATCH_LINEAGE,
)
LATE_COPIES = Table(
    "late_order_copies",
    f"{_COPY_SCHEMA}, copies bigint",
    by_month("fetched_at"),
    key=("batch_id", "copy_id"),
    lineage=BATCH_LINEAGE,
)
UNDATED_COPIES = replace(LATE_COPIES, name="undated_order_copies")


def _aggregate_valid_copies(orders: DataFrame) -> DataFrame:
    return city_totals(orders.filter("reason IS NULL"))


def _is_late_or_undated(mark: Column) -> Column:
    """Flag late or undated rows. `sales_date` is referenced once so that it is parsed only once."""
    is_open = F.col("sales_date") >= to_local_date(
        F.coalesce(mark, timestamp_ntz_lit(datetime.min))
    )
    return F.isnull("order_id") | ~or_default(is_open, False)


def _route_batch(arrived: DataFrame, closed: DataFrame, mark: Column) -> Outputs:
    late_orders = arrived.filter(_IS_DATED).filter(
        F.col("sales_date") < to_local_date(mark)
    )
    return {
        CLOSED_SALES_DAYS: _aggregate_valid_copies(closed),
        CLOSED_COPIES: closed,
        LATE_COPIES: count_copies(late_orders),
        UNDATED_COPIES: count_copies(arrived.filter(f"NOT ({_IS_DATED})")),
    }


def close_sales_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Finalize each day's totals once order event time is 45 minutes past the end of that day.

    Late records for a closed day, and records without an order ID or a sale timestamp, are stored
    separately.
    """
    with job_run("close_sales_days", spark, output_dir, now) as run:
        orders = validate_orders(
            read_landing_stream(Landing(spark, input_dir), "ticket_orders")
        )
        orders = CLOSED_COPIES.as_read(
            orders.withColumn("sales_date", to_local_date("sale_ts"))
        )
        watermarked = with_watermark(orders.filter(_IS_DATED), "sale_ts", SAFETY_LAG)
        delivery = Delivery(run)
        finalized_orders = get_latest_per_day(watermarked, ORDER_KEY, ORDER_VERSION)
        delivery.take(
            orders, finalized_orders, _route_batch, LATE_COPIES, _is_late_or_undated
        )
    totals = _with_corrections(
        run.warehouse, delivery.checkpoint.open_rows(CLOSED_COPIES.schema)
    )
    closed_in = delivery.closed_in("sales_date").alias("closed_in")
    return totals.select(
        *CITY_TOTALS.key, closed_in, *_CORRECTION_COLUMNS, *_CORRECTION_COLUMNS.values()
    )


def _with_corrections(warehouse: Warehouse, open_day_orders: DataFrame) -> DataFrame:
    """Return totals for closed and open days, plus corrections to match the latest order versions."""
    stored = map(warehouse.read, (CLOSED_COPIES, LATE_COPIES, UNDATED_COPIES))
    current = _aggregate_valid_copies(
        latest_by(union_by_name([*stored, open_day_orders]), ORDER_KEY, ORDER_VERSION)
    )
    booked = union_by_name(
        [warehouse.read(CLOSED_SALES_DAYS), _aggregate_valid_copies(open_day_orders)]
    )

    def get_total(side: str, metric: str) -> Column:
        return F.zeroifnull(F.max(F.when(F.col("side") == side, F.col(metric))))

    agg_exprs = []
    for metric_col, correction_col in _CORRECTION_COLUMNS.items():
        booked_total = get_total("booked", metric_col)
        data_type = current.schema[metric_col].dataType
        delta = (get_total("current", metric_col) - booked_total).try_cast(data_type)
        agg_exprs += booked_total.alias(metric_col), delta.alias(correction_col)
    combined = union_with_label("side", {"booked": booked, "current": current})
    return combined.groupBy(*CITY_TOTALS.key).agg(*agg_exprs)
