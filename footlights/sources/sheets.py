"""Header validation and cell parsing for manually maintained spreadsheet tabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.functions.numbers import read_count, parse_number
from footlights.functions.text import folded, or_default, trimmed
from footlights.functions.times import (
    DAY_FIRST_DATE,
    DOTTED_DATE,
    ISO_DATE,
    MONTH_FIRST_DATE,
    parse_date,
)
from footlights.sources.grids import header_row, extract_named_columns

# Headers that each tab must have in order to be loaded.
REQUIRED_HEADERS = {
    "sales": ("date", "event_id", "city", "tickets_sold", "revenue"),
    "events": ("event_id", "event_name", "event_date", "city"),
    "inventory": ("event_id", "city"),
}


def names_for_tab(names_by_tab: dict[str, Sequence[str]]) -> Column:
    """Look up the list of names for each row's `tab`, or null for unknown tabs."""
    arrays = (F.array(*map(F.lit, tab_names)) for tab_names in names_by_tab.values())
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(names_by_tab)), F.array(*arrays)), "tab"
    )


def check_headers(sheet_reads: DataFrame) -> DataFrame:
    """Filter to known tabs and add the normalized `header`, `missing` names and a `passed` flag."""
    return (
        sheet_reads.filter(F.col("tab").isin(*REQUIRED_HEADERS))
        .withColumn("header", F.transform(header_row(), folded))
        .withColumn(
            "missing", F.array_except(names_for_tab(REQUIRED_HEADERS), "header")
        )
        .withColumn("passed", F.array_size("missing") == 0)
    )


def tab_rows(sheet_reads: DataFrame, tab: str, names: Sequence[str]) -> DataFrame:
    """Return a tab's data rows with one column per name, skipping reads with an invalid header."""
    valid_reads = check_headers(sheet_reads.filter(F.col("tab") == tab)).filter(
        "passed"
    )
    return extract_named_columns(valid_reads, names, F.col("header"))


def parse_sheet_date(cell: str) -> Column:
    """Parse a date in any of the four supported formats, preferring day-first when ambiguous."""
    return parse_date(
        trimmed(cell), ISO_DATE, DOTTED_DATE, DAY_FIRST_DATE, MONTH_FIRST_DATE
    )


def parse_sheet_amount(cell: str) -> Column:
    """Parse an amount such as '18 235,00'. Missing or invalid values become 0."""
    return or_default(parse_number(_normalise_number(cell)), 0)


def parse_sheet_count(cell: str) -> Column:
    """Parse a count such as '2 175', truncating toward zero. Missing or invalid values become 0."""
    return or_default(read_count(_normalise_number(cell)), 0)


def _normalise_number(cell: str) -> Column:
    """Replace commas with decimal points and remove spaces."""
    return F.translate(cell, ", ", ".")
