"""Daily sales report lines, deduplicated to the latest version of each restated line."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import MONEY
from footlights.functions.text import or_default
from footlights.sources.landing import Landing
from footlights.warehouse import Table, by_month, job_run

# sheet_row is only populated for lines loaded from a spreadsheet.
REPORT_LINES = Table(
    "report_lines",
    f"""report_date date, event_date date, event_id string, city string, event_name string,
    tickets_sold bigint, revenue {MONEY}, refunds_amount {MONEY}, net_revenue {MONEY},
    currency string, ingested_at timestamp_ntz""",
    by_month("event_date"),
    key=("report_date", "event_date", "event_id", "city", "event_name"),
    version=("ingested_at", "row_id"),
    lineage="row_id bigint, sheet_row int",
    versioned=True,
)


def report_line_versions(reports: DataFrame) -> DataFrame:
    """Return all report line versions. Text is not normalized, so each spelling is a distinct key."""
    versions = reports.withColumns(
        {
            "event_id": or_default(F.col("event_id").cast("string"), ""),
            "net_revenue": F.col("revenue") - F.col("refunds_amount"),
            "sheet_row": F.lit(None),
        }
    )
    return REPORT_LINES.as_stored(versions)


def sales_reports_compaction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert the latest version of each report line, with its net revenue."""
    with job_run("sales_reports_compaction", spark, output_dir, now) as run:
        reports = Landing(spark, input_dir, since).read("sales_reports")
        run.warehouse.upsert(REPORT_LINES, report_line_versions(reports))
    return run.warehouse.read(REPORT_LINES)
