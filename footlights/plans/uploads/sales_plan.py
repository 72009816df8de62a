"""Ingest sales plans from uploaded CSV files. Later uploads update earlier ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import MONEY, read_integer, parse_number
from footlights.functions.text import folded, or_default, trimmed
from footlights.functions.times import ISO_DATE, parse_date
from footlights.operators.frames import with_pushdown_barrier
from footlights.sources.delimited import parse_csv
from footlights.sources.grids import extract_named_columns
from footlights.sources.landing import Landing
from footlights.warehouse import Table, by_month, job_run

SALES_PLAN = Table(
    "sales_plan",
    f"sales_date date, event_id string, city string, plan_tickets bigint, plan_revenue {MONEY}",
    by_month("sales_date"),
    key=("sales_date", "event_id", "city"),
    version=("landed_at", "file_id", "row_no"),
    lineage="landed_at timestamp_ntz, file_id bigint, row_no int",
    versioned=True,
)


def plan_records(files: DataFrame) -> DataFrame:
    """Parse plan files, flagging rows with a valid date as `accepted`. Invalid numbers become 0."""
    grids = files.filter("kind = 'plan'").withColumn("grid", parse_csv("body"))
    records = extract_named_columns(grids, SALES_PLAN.schema.names)
    return with_pushdown_barrier(
        records, "sales_date", parse_date(trimmed("sales_date"), ISO_DATE)
    ).select(
        "sales_date",
        trimmed("event_id").alias("event_id"),
        folded("city").alias("city"),
        or_default(read_integer("plan_tickets"), 0).alias("plan_tickets"),
        or_default(parse_number("plan_revenue"), 0).alias("plan_revenue"),
        *SALES_PLAN.version,
        F.isnotnull("sales_date").alias("accepted"),
    )


def plan_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert uploaded plan files into the sales plan, retaining keys that later files omit."""
    with job_run("plan_load", spark, output_dir, now) as run:
        records = plan_records(Landing(spark, input_dir, since).read("report_files"))
        run.warehouse.upsert(
            SALES_PLAN, run.accepted(records, "records_with_unreadable_date")
        )
    return run.warehouse.read(SALES_PLAN)
