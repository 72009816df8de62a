"""Retention of the working copies of raw inputs, and compaction of versioned tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.times import to_local_date, timestamp_ntz_lit
from footlights.operators.frames import (
    constant_rows,
    collect_distinct_dates,
    union_with_label,
)
from footlights.plans.ads.export import AD_STAGING
from footlights.plans.ads.figures import AD_ENTRIES
from footlights.plans.ads.search import SEARCH_ADS
from footlights.plans.ads.social import SOCIAL_ADS
from footlights.plans.marts.order_state import ORDER_STATE
from footlights.plans.marts.report_lines import REPORT_LINES
from footlights.plans.ticketing.facts import RECENT_SALES_DAILY
from footlights.plans.ticketing.full_load import TABLES
from footlights.plans.ticketing.inventory import KNOWN_STOCK
from footlights.plans.ticketing.lists import LEGACY_SALES
from footlights.plans.ticketing.orders import SALES
from footlights.plans.ticketing.staging import day_index, sales_behind
from footlights.plans.uploads.mail import MAIL_SALES
from footlights.plans.uploads.sales_plan import SALES_PLAN
from footlights.plans.uploads.sheets import TABS
from footlights.session import run_concurrently
from footlights.sources.landing import ARRIVAL_TIME_COLUMNS, SCHEMAS, Landing
from footlights.streaming.order_changes import DISTINCT_CHANGES
from footlights.streaming.order_totals import CITY_TOTALS, EVENT_TOTALS
from footlights.warehouse import Run, Table, by_load_day, job_run


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention period for a warehouse copy of a landing table, in days since load."""

    name: str
    source: str
    lifetime_days: int

    @property
    def table(self) -> Table:
        """The target table, partitioned by load day so expiry rewrites at most one partition."""
        return Table(
            self.name,
            SCHEMAS[self.source],
            by_load_day(ARRIVAL_TIME_COLUMNS[self.source]),
        )


RETENTION_POLICIES = (
    RetentionPolicy("order_changes", "order_changes", 30),
    RetentionPolicy("ad_stats", "ad_stats", 30),
    RetentionPolicy("sheet_raw", "sheet_reads", 30),
    RetentionPolicy("sheet_staging", "sheet_reads", 7),
)

_SALES_TABLES = tuple(
    map(sales_behind, (RECENT_SALES_DAILY, CITY_TOTALS, EVENT_TOTALS))
)
VERSIONED_TABLES = (
    ORDER_STATE,
    DISTINCT_CHANGES,
    AD_ENTRIES,
    SOCIAL_ADS,
    SEARCH_ADS,
    AD_STAGING,
    REPORT_LINES,
    MAIL_SALES,
    SALES_PLAN,
    KNOWN_STOCK,
    *TABLES,
    *_SALES_TABLES,
    *map(day_index, (SALES, *_SALES_TABLES)),
    *(source.table for source in (LEGACY_SALES, *TABS)),
)


def _store_and_expire(run: Run, input_dir: str, copy: RetentionPolicy) -> DataFrame:
    warehouse, table = run.warehouse, copy.table
    load_time_col = table.layout.source
    cutoff = run.now - timedelta(days=copy.lifetime_days)
    if warehouse.holds(table):
        # Avoid reloading expired rows. Landing rows are immutable, so a partition with a matching
        # row count is complete, even with late-arriving rows or tied timestamps.
        source_df = Landing(
            warehouse.spark, input_dir, cutoff + timedelta.resolution
        ).read(copy.source)
        target_df = warehouse.read(table).filter(
            F.col(load_time_col) > timestamp_ntz_lit(cutoff)
        )
        source_counts, target_counts = (
            df.groupBy(to_local_date(load_time_col).alias("d")).count()
            for df in (source_df, target_df)
        )
        stale_dates = collect_distinct_dates(
            source_counts.exceptAll(target_counts), "d"
        )
        deleted_count = warehouse.expire(table, cutoff)
        warehouse.replace(table, source_df, stale_dates)
    else:
        warehouse.append(table, Landing(warehouse.spark, input_dir).read(copy.source))
        deleted_count = warehouse.expire(table, cutoff)
    run.note(**{f"expired_{copy.name}": deleted_count})
    return warehouse.read(table).select(
        F.count("*").alias("kept_rows"),
        F.lit(deleted_count).cast("bigint").alias("deleted_rows"),
        F.min(load_time_col).alias("oldest_kept"),
    )


def staging_retention(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    copies: Sequence[RetentionPolicy] = RETENTION_POLICIES,
) -> DataFrame:
    """Load staging tables incrementally, expire old rows, and report retained and deleted counts.

    The landing inputs are never modified.
    """
    with job_run("staging_retention", spark, output_dir, now) as run:
        tasks = [
            partial(_store_and_expire, run, input_dir, policy) for policy in copies
        ]
        reports = run_concurrently(spark, tasks)
    return union_with_label(
        "table_name", {policy.name: report for policy, report in zip(copies, reports)}
    )


def compact_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Drop superseded row versions from the append-only tables to keep reads fast."""
    with job_run("compact_versions", spark, output_dir, now) as run:
        for table in filter(run.warehouse.holds, VERSIONED_TABLES):
            run.warehouse.compact(table)
    row_counts = [
        (table.name, run.warehouse.rows_written[table.name])
        for table in VERSIONED_TABLES
    ]
    return constant_rows(spark, "table_name string, kept_rows bigint", row_counts)
