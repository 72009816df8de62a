"""Ingest emailed sales reports from CSV attachments and tables in HTML bodies."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import (
    DEFAULT_CURRENCY,
    MONEY,
    read_count,
    parse_number,
)
from footlights.functions.text import first_non_blank, or_default, trimmed
from footlights.functions.times import DAY_FIRST_DATE, DOTTED_DATE, ISO_DATE, parse_date
from footlights.operators.frames import with_pushdown_barrier
from footlights.sources.delimited import decode_text, sniffed_csv_grid
from footlights.sources.grids import explode_cells, header_row, extract_named_columns
from footlights.sources.html_tables import parse_html_tables
from footlights.sources.landing import Landing
from footlights.warehouse import Table, by_month, job_run

# The English and Russian header names that senders use for each column.
HEADER_SYNONYMS = {
    "event_date": ("date", "дата", "event_date", "дата события"),
    "event_id": ("event_id", "ид события", "идентификатор"),
    "event_name": ("event", "событие", "название события"),
    "city": ("city", "город"),
    "tickets_sold": ("tickets_sold", "продано билетов", "билетов"),
    "revenue": ("revenue", "выручка", "сумма", "сумма продажи"),
    "refunds": ("refunds", "возвраты", "refund"),
    "currency": ("currency", "валюта"),
}
CURRENCY_LENGTH = 8

MAIL_SALES = Table(
    "mail_sales",
    f"""event_date date, city string, event_name string, event_id string, tickets_sold bigint,
    revenue {MONEY}, refunds {MONEY}, currency string""",
    by_month("event_date"),
    key=("event_date", "city_key", "event_name"),
    version=("received_at", "content_id", "table_no", "row_no"),
    lineage="""city_key string, message_id string, row_hash string, received_at timestamp_ntz,
    content_id bigint, table_no int, row_no int""",
    versioned=True,
)
MAIL_STAGING = replace(
    MAIL_SALES,
    name="mail_sales_staging",
    layout=by_month("received_at"),
    key=("content_id", "row_hash"),
    versioned=False,
)

_LINEAGE_COLUMNS = ("content_id", "message_id", "received_at")
_CELL_COLUMNS = ("content_id", "table_no", "row_no", "col_no", "header", "value")


def attachment_grids(contents: DataFrame) -> DataFrame:
    """Parse each CSV attachment into a grid. Filter by extension, as MIME types are unreliable."""
    filename = F.col("filename")
    csv_files = contents.filter(
        F.isnotnull("content") & (filename.endswith(".csv") | filename.endswith(".CSV"))
    )
    return csv_files.withColumn("text", decode_text("content")).select(
        *_LINEAGE_COLUMNS,
        F.lit(1).alias("table_no"),
        sniffed_csv_grid("text").alias("grid"),
    )


def body_grids(contents: DataFrame) -> DataFrame:
    """Parse each data table in the HTML bodies into a grid."""
    bodies = contents.filter(
        "mime_type = 'text/html' AND content IS NOT NULL AND (filename IS NULL OR filename = '')"
    )
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return parse_html_tables(
        bodies.select(*_LINEAGE_COLUMNS, text.alias("text")), "text"
    )


def _resolve_header(header: Column) -> Column:
    """Map a header to its canonical column name, ignoring case and punctuation; null if unknown."""
    synonym_to_column = {
        synonym: name
        for name, synonyms in HEADER_SYNONYMS.items()
        for synonym in synonyms
    }
    lookup = F.map_from_arrays(
        F.lit(list(synonym_to_column)), F.lit(list(synonym_to_column.values()))
    )
    normalised_header = F.trim(
        F.regexp_replace(F.lower(header), r"[^\p{L}\p{N}_ ]", "")
    )
    return F.try_element_at(lookup, normalised_header)


def _normalise_number(col_name: str) -> Column:
    """Normalise a formatted number, e.g. '12 345,67 RUB' to '12345.67'."""
    return F.translate(F.regexp_replace(col_name, "[^0-9.,-]", ""), ",", ".")


@cache
def _typed_cells() -> dict[str, Column]:
    currency = first_non_blank("currency", default=DEFAULT_CURRENCY)
    return {
        "event_date": parse_date(
            trimmed("event_date"), ISO_DATE, DOTTED_DATE, DAY_FIRST_DATE
        ),
        **{name: trimmed(name) for name in ("city", "event_name", "event_id")},
        "tickets_sold": or_default(read_count(_normalise_number("tickets_sold")), 0),
        "revenue": or_default(parse_number(_normalise_number("revenue")), 0),
        "refunds": or_default(parse_number(_normalise_number("refunds")), 0),
        "currency": F.substring(currency, 1, CURRENCY_LENGTH),
    }


def mailed_rows(contents: DataFrame) -> DataFrame:
    """Parse the data rows of all emailed tables, flagging those with a date and city as `accepted`."""
    grids = attachment_grids(contents).unionByName(body_grids(contents))
    header = F.transform(header_row(), _resolve_header)
    rows = extract_named_columns(
        grids, HEADER_SYNONYMS, header, leftmost=True
    ).withColumns(_typed_cells())
    row_hash = F.sha2(F.to_json(F.struct(*MAIL_SALES.schema.names)), 256)
    keyed_rows = rows.withColumns({"city_key": F.lower("city"), "row_hash": row_hash})
    is_complete = F.expr("event_date IS NOT NULL AND city <> ''")
    return with_pushdown_barrier(
        MAIL_SALES.as_stored(keyed_rows), "accepted", is_complete
    )


def mail_csv_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the cells of all CSV attachments, detecting each file's encoding and delimiter."""
    contents = Landing(spark, input_dir).read("mail_contents")
    return explode_cells(attachment_grids(contents)).select(*_CELL_COLUMNS)


def mail_html_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the cells of all data tables in HTML email bodies."""
    contents = Landing(spark, input_dir).read("mail_contents")
    return explode_cells(body_grids(contents)).select(*_CELL_COLUMNS)


def mail_sales_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert emailed reports, keeping one row per date, city and event. A dry run writes nothing."""
    landing = Landing(spark, input_dir, since)
    if dry_run:
        return MAIL_SALES.current(
            mailed_rows(landing.read("mail_contents")).filter("accepted")
        )
    with job_run("mail_sales_ingest", spark, output_dir, now) as run:
        rows = run.cache(
            run.accepted(mailed_rows(landing.read("mail_contents")), "dropped_rows")
        )
        run.warehouse.append_new(MAIL_STAGING, rows)
        run.warehouse.upsert(MAIL_SALES, rows)
    return run.warehouse.read(MAIL_SALES)
