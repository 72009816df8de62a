"""Validate spreadsheet reads and archive their raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import is_number_text, read_integer
from footlights.functions.times import (
    ISO_DATE,
    to_local_date,
    parse_date,
    parse_timestamp,
)
from footlights.operators.frames import collect_distinct_dates
from footlights.sources.grids import (
    cell_at,
    explode_data_rows,
    header_row,
    header_index,
)
from footlights.sources.landing import Landing
from footlights.sources.sheets import check_headers, names_for_tab
from footlights.warehouse import Table, by_month, by_value, job_run

_TYPE_CHECKS = {
    "text": lambda cell: F.lit(True),
    "integer": lambda cell: read_integer(cell).isNotNull(),
    "number": is_number_text,
    "date": lambda cell: parse_date(cell, ISO_DATE).isNotNull(),
    "time": lambda cell: parse_timestamp(cell).isNotNull(),
}


class SheetValidationError(ValueError):
    """Raised when spreadsheet data fails validation."""


@dataclass(frozen=True)
class SheetColumn:
    """A column definition in the schema of a strictly validated tab."""

    name: str
    type: Literal["text", "integer", "number", "date", "time"] = "text"
    required: bool = False

    @classmethod
    def parse(cls, spec: str) -> SheetColumn:
        """Parse a 'name' or 'name:type' spec. A trailing '!' marks the column as required."""
        name, _, type_name = spec.removesuffix("!").partition(":")
        if type_name and type_name not in _TYPE_CHECKS:
            raise ValueError(
                f"unknown type {type_name!r}; choose from {', '.join(_TYPE_CHECKS)}"
            )
        return cls(name, type_name or "text", spec.endswith("!"))

    def problem(self, cell: Column) -> Column:
        """Return the rule the cell violates ('required' or 'type'), or null if it is valid."""
        matches_type = _TYPE_CHECKS[self.type](cell)
        return F.when(cell == "", "required" if self.required else None).when(
            ~matches_type, "type"
        )


SALES_COLUMNS = (
    SheetColumn("date", "date", required=True),
    SheetColumn("event_id", required=True),
    SheetColumn("event_name"),
    SheetColumn("city"),
    SheetColumn("tickets_sold", "number", required=True),
    SheetColumn("revenue", "number", required=True),
    SheetColumn("refunds", "number"),
    SheetColumn("currency"),
)

# The natural key columns of each tab.
KEY_CELLS = {
    "sales": ("date", "event_id", "city"),
    "events": ("event_id", "event_date", "city"),
    "inventory": ("event_id", "city"),
}

SHEET_VIOLATIONS = Table(
    "sheet_violations",
    "read_id bigint, row_no int, field string, problem string, value string",
    by_month("read_at"),
    key=("read_id", "row_no", "field"),
    lineage="read_at timestamp_ntz",
)
SHEET_ARCHIVE = Table(
    "sheet_archive",
    "tab string, key_hash string, read_id bigint, row_no int, payload_json string",
    by_value("tab"),
    key=("tab", "key_hash"),
    version=("read_at", "read_id", "row_no"),
    lineage="read_at timestamp_ntz, sheet_id string",
    first_wins=True,
)


def _sheet_rows(reads: DataFrame) -> DataFrame:
    """Explode the data rows with spreadsheet row numbers, where the header is row 1."""
    return explode_data_rows(reads).withColumn("row_no", F.col("row_no") + 1)


def find_cell_violations(reads: DataFrame, columns: Sequence[SheetColumn]) -> DataFrame:
    """Return one row per invalid cell, or one for the read if its header is not an exact match."""
    lineage_cols = ("read_id", "read_at")
    header_matches = header_row() == F.lit([column.name for column in columns])
    header_violations = reads.filter(
        (F.array_size("grid") > 0) & ~header_matches
    ).selectExpr(
        *lineage_cols,
        "1 AS row_no",
        "'' AS field",
        "'header' AS problem",
        "'' AS value",
    )
    cell_checks = (
        F.struct(
            F.lit(column.name).alias("field"),
            column.problem(cell_at(position)).alias("problem"),
            cell_at(position).alias("value"),
        )
        for position, column in enumerate(columns)
    )
    cells = _sheet_rows(reads.filter(header_matches)).select(
        *lineage_cols, "row_no", F.inline(F.array(*cell_checks))
    )
    return header_violations.unionByName(cells.filter("problem IS NOT NULL"))


def build_archive_rows(
    reads: DataFrame, key_cells: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a key hash and a raw JSON payload for each data row of the reads with a valid header."""
    valid_reads = check_headers(reads).filter(
        F.col("passed") & F.col("tab").isin(*key_cells)
    )
    with_positions = valid_reads.withColumn(
        "names", F.sort_array(F.array_distinct("header"))
    ).withColumns(
        {
            "positions": F.transform("names", lambda name: header_index(name)),
            "key_positions": F.transform(
                names_for_tab(key_cells), lambda name: header_index(name)
            ),
        }
    )
    key_hash = F.sha2(F.array_join(F.transform("key_positions", cell_at), "|"), 256)
    payload = F.to_json(F.map_from_arrays("names", F.transform("positions", cell_at)))
    return _sheet_rows(with_positions).withColumns(
        {"key_hash": key_hash, "payload_json": payload}
    )


def sheet_header_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check every spreadsheet read for its tab's required columns and report the missing ones."""
    return check_headers(Landing(spark, input_dir).read("sheet_reads")).select(
        "read_id",
        "tab",
        "passed",
        F.array_join("missing", ",").alias("missing"),
        F.greatest(F.array_size("grid") - 1, F.lit(0))
        .cast("bigint")
        .alias("data_rows"),
    )


def sheet_cell_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
    tab: str = "sales",
    columns: Sequence[SheetColumn] = SALES_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Validate a tab's cells against its schema and return the violations.

    Stored violations from other reads are retained. Any violation in the checked reads marks the
    run as failed in the run log; with `strict` it also raises `SheetValidationError`.
    """
    with job_run("sheet_cell_validation", spark, output_dir, now) as run:
        reads = (
            Landing(spark, input_dir, since)
            .read("sheet_reads")
            .filter(F.col("tab") == tab)
        )
        violations = run.cache(
            SHEET_VIOLATIONS.as_stored(find_cell_violations(reads, columns))
        )
        read_dates = collect_distinct_dates(
            reads.select(to_local_date("read_at").alias("d")), "d"
        )
        existing = run.warehouse.read(SHEET_VIOLATIONS, read_dates, lineage=True)
        retained = existing.join(reads, "read_id", "left_anti")
        run.warehouse.replace(
            SHEET_VIOLATIONS, violations.unionByName(retained), read_dates
        )
        if violation_count := violations.count():
            run.fail(
                f"{violation_count} violations in tab {tab}; see {run.warehouse.path(SHEET_VIOLATIONS)}"
            )
            if strict:
                raise SheetValidationError(run.failure)
    return run.warehouse.read(SHEET_VIOLATIONS)


def sheet_new_rows_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    since: datetime | None = None,
    key_cells: Mapping[str, Sequence[str]] = KEY_CELLS,
) -> DataFrame:
    """Archive the first occurrence of each spreadsheet row, by key, as raw JSON."""
    with job_run("sheet_new_rows_archive", spark, output_dir, now) as run:
        reads = Landing(spark, input_dir, since).read("sheet_reads")
        run.warehouse.append_new(SHEET_ARCHIVE, build_archive_rows(reads, key_cells))
        archive = run.warehouse.read(SHEET_ARCHIVE)
        if not archive.filter("key_hash IS NULL OR key_hash = ''").isEmpty():
            raise SheetValidationError(
                "the sheet archive holds rows without a key hash"
            )
    return archive
