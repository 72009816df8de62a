"""Extract rows and cells from grids with a header row.

Spreadsheets, CSV files and HTML tables are all normalized to a `grid` column of type
array<array<string>> whose first row is the header. Each grid is parsed using its own header.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.functions.text import ColumnOrName, or_default


def header_row() -> Column:
    """Return the grid's first row, or an empty array if there is none."""
    return F.coalesce(F.get("grid", 0), F.array().cast("array<string>"))


def explode_data_rows(grids: DataFrame) -> DataFrame:
    """Explode `grid` into one row per data row, with its `cells` and a 1-based `row_no`."""
    data_rows = F.slice("grid", 2, F.array_size("grid"))
    rows = grids.select("*", F.posexplode(data_rows).alias("row_no", "cells"))
    return rows.drop("grid").withColumn("row_no", F.col("row_no") + 1)


def cell_at(position: ColumnOrName | int) -> Column:
    """Return the cell at a 0-based index, or '' if it is out of bounds or null."""
    return or_default(F.get("cells", position), "")


def header_index(name: Column, leftmost: bool = False) -> Column:
    """Return the 0-based index of `name` in `header` (last match by default), or null if absent."""
    if leftmost:
        return (F.nullifzero(F.array_position("header", name)) - 1).cast("int")
    reverse_position = F.nullifzero(F.array_position(F.reverse("header"), name))
    return (F.array_size("header") - reverse_position).cast("int")


@cache
def _index_and_cell(name: str, leftmost: bool) -> tuple[Column, Column]:
    """Return the header index and a cell lookup that expects that index in column `name`."""
    return header_index(F.lit(name), leftmost), F.when(F.isnotnull(name), cell_at(name))


def extract_named_columns(
    grids: DataFrame,
    names: Iterable[str],
    header: Column | None = None,
    leftmost: bool = False,
) -> DataFrame:
    """Return the data rows with one string column per name, null only if the header lacks it.

    Pass `header` to override the grid's first row when names need normalizing before matching.
    Column indexes are resolved once per grid, not once per row.
    """
    indexes, cells = {}, {}
    for name in names:
        indexes[name], cells[name] = _index_and_cell(name, leftmost)
    with_header = grids.withColumn("header", header_row() if header is None else header)
    return explode_data_rows(with_header.withColumns(indexes)).withColumns(cells)


def explode_cells(grids: DataFrame) -> DataFrame:
    """Unpivot grids to one row per data row and header column: row_no, col_no, header and value."""
    rows = explode_data_rows(grids.withColumn("_header", header_row()))
    return (
        rows.select("*", F.posexplode("_header").alias("col_no", "header"))
        .withColumns({"value": cell_at("col_no"), "col_no": F.col("col_no") + 1})
        .drop("_header", "cells")
    )
