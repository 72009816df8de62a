"""Data quality profiles: duplicates, versions, out-of-range values and UTM coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import to_money, ratio, sum_money
from footlights.functions.text import or_default
from footlights.functions.times import timestamp_ntz_lit
from footlights.operators.frames import money_sums, union_by_name, sums, summarise_each
from footlights.plans.datasets import Datasets
from footlights.plans.marts.order_state import ORDER_STATE
from footlights.plans.marts.report_lines import REPORT_LINES
from footlights.plans.ticketing.orders import (
    ORDER_KEY,
    validate_orders,
    sale_fingerprint,
)
from footlights.sources.landing import ARRIVAL_TIME_COLUMNS, Landing

# Daily values for a single event above these thresholds are likely data entry errors.
PLAUSIBLE_TICKETS = 10_000
PLAUSIBLE_REVENUE = 1_000_000

VERSIONED_INPUTS = {
    "ticket_orders": ORDER_KEY,
    "order_changes": ORDER_STATE.key,
    "sales_reports": REPORT_LINES.key,
}
DISTRIBUTION_DIMENSIONS = ("currency", "city", "report_date", "event_date")


def count_where(conditions: Mapping[str, Column]) -> list[Column]:
    """Return an aggregate expression counting the matching rows for each named condition."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def order_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders fetched more than once with the same event, sale timestamp and revenue."""
    orders = validate_orders(Landing(spark, input_dir).read("ticket_orders"))
    return (
        orders.filter("reason IS NULL")
        .groupBy("order_id", "event_id", "sale_ts", "revenue")
        .agg((F.count("*") - 1).alias("duplicate_count"))
        .filter("duplicate_count > 0")
        .select(sale_fingerprint().alias("dedup_key"), "order_id", "duplicate_count")
    )


def _count_keys_and_versions(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return one row per key with its row count in `copies`, plus one per distinct `version`."""
    dtypes = dict(df.dtypes)
    normalised_keys = [
        F.lower(name) if dtypes[name] == "string" else F.col(name) for name in key_cols
    ]
    key_counts = (
        df.groupBy(*normalised_keys).agg(F.count("*").alias("copies")).select("copies")
    )
    return union_by_name(
        [key_counts, df.select(F.col(version_col).alias("version")).distinct()]
    )


def version_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the versions and duplicate keys in each versioned input before compaction."""
    landing = Landing(spark, input_dir)
    tables = {
        name: _count_keys_and_versions(
            landing.read(name), key_cols, ARRIVAL_TIME_COLUMNS[name]
        )
        for name, key_cols in VERSIONED_INPUTS.items()
    }
    total_rows = or_default(F.sum("copies"), 0)
    distinct_keys = F.count("copies")
    return summarise_each(
        "table_name",
        tables,
        total_rows.alias("total_rows"),
        distinct_keys.alias("distinct_keys"),
        (total_rows - distinct_keys).alias("duplicates"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count("version").alias("distinct_versions"),
        F.min("version").alias("min_version"),
        F.max("version").alias("max_version"),
    )


def sales_quality_profile(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Count empty, zero, negative and out-of-range values in the current report lines.

    Revenue statistics include only lines with positive revenue.
    """
    tickets = F.col("tickets_sold")
    revenue = F.col("revenue")
    checks = {
        "missing_event_id": F.col("event_id") == "",
        "empty_event_name": F.col("event_name") == "",
        "empty_city": F.col("city") == "",
        "zero_tickets": tickets == 0,
        "zero_revenue": revenue == 0,
        "negative_revenue": revenue < 0,
        "high_tickets": tickets > PLAUSIBLE_TICKETS,
        "high_revenue": revenue > PLAUSIBLE_REVENUE,
        "high_refunds": F.col("refunds_amount") > revenue,
        "future_dates": F.col("event_date") > now.date(),
    }
    positive_revenue = F.when(revenue > 0, revenue)
    report_lines = Datasets(spark, input_dir, warehouse_dir).report_lines()
    return report_lines.agg(
        F.count("*").alias("total_rows"),
        *count_where(checks),
        F.count_distinct("city").alias("cities"),
        F.min("event_date").alias("min_date"),
        F.max("event_date").alias("max_date"),
        F.min(positive_revenue).alias("min_revenue"),
        F.max(positive_revenue).alias("max_revenue"),
        ratio(F.sum(positive_revenue), F.count(positive_revenue)).alias("avg_revenue"),
        sum_money(positive_revenue).alias("total_revenue"),
    )


def sales_distribution(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate current report lines by each of currency, city, report date and business date."""
    dimension_cols = [
        F.col(name).cast("string").alias(name) for name in DISTRIBUTION_DIMENSIONS
    ]
    return (
        Datasets(spark, input_dir, warehouse_dir)
        .report_lines()
        .unpivot(
            ["tickets_sold", "revenue", "net_revenue"],
            dimension_cols,
            "dimension",
            "value",
        )
        .groupBy("dimension", "value")
        .agg(
            F.count("*").alias("report_rows"),
            *sums("tickets_sold"),
            *money_sums("revenue", "net_revenue"),
        )
    )


def utm_coverage(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Compute the percentage of sales in the last seven days with an empty `utm_source`."""
    start = now - timedelta(days=7)
    sales = Datasets(spark, input_dir, warehouse_dir).sales(start.date())
    order_count = F.count("*")
    untagged_count = F.count_if(F.col("utm_source") == "")
    untagged_pct = F.try_divide(untagged_count.cast("decimal(18,0)") * 100, order_count)
    return sales.filter(F.col("sale_ts") >= timestamp_ntz_lit(start)).agg(
        order_count.alias("orders_last_7d"),
        untagged_count.alias("orders_without_utm"),
        or_default(to_money(untagged_pct), 0).alias("pct_without_utm"),
    )
