"""Parse the data tables in HTML documents into grids."""

from __future__ import annotations

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.functions.text import collapse_whitespace

_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
# Matches any markup. Groups 2 and 3 capture only table, row and cell tags; '$2$3' strips the rest.
_MARKUP = "(?is)" + "|".join(
    (
        r"<!--.*?(?:-->|\z)",
        r"<(script|style)(?=[\s>]).*?(?:</\1\s*>|\z)",
        rf"(</?(?:table|tr|td|th))(?=[\s/>]){_ATTRIBUTES}(>)",
        rf"</?[a-z]{_ATTRIBUTES}>",
        r"<[!?][^>]*+>",
    )
)
# End tags are optional in HTML, so rows and cells also end where the next one starts.
_INNERMOST_TABLE = r"(?i)<table>((?:[^<]++|<(?!/?table>))*+)(?:</table>|\z)"
_ROW = r"(?i)<tr>((?:[^<]++|<(?!/?tr>))*+)"
_CELL = r"(?i)<t[dh]>((?:[^<]++|<(?!/?t[dh]>))*+)"


def parse_html_tables(documents: DataFrame, html_column: str) -> DataFrame:
    """Explode an HTML column into one row per table, with its `grid` and a 1-based `table_no`.

    Tables that contain nested tables are treated as layout tables and skipped.
    """
    stripped_html = F.regexp_replace(html_column, _MARKUP, "$2$3")
    tables = F.posexplode(F.regexp_extract_all(stripped_html, F.lit(_INNERMOST_TABLE)))
    raw_cells = F.transform(
        F.regexp_extract_all("grid", F.lit(_ROW)),
        lambda row: F.regexp_extract_all(row, F.lit(_CELL)),
    )
    normalized_cells = F.transform(
        "grid",
        lambda row: F.transform(row, lambda cell: F.trim(collapse_whitespace(cell))),
    )
    return (
        documents.select("*", tables.alias("table_no", "grid"))
        .drop(html_column)
        .withColumns(
            {"table_no": F.col("table_no") + 1, "grid": _decode_entities(raw_cells)}
        )
        .withColumn("grid", normalized_cells)
    )


def _decode_entities(grid: Column) -> Column:
    """Decode HTML entities such as &nbsp; and &#171; with a UDF, as Spark has no built-in."""

    # Nested so that they are pickled by value and executors do not need the package installed.
    def unescape(cell: str) -> str:
        try:
            return html.unescape(cell)
        except ValueError:
            # A numeric entity with thousands of digits must not fail the whole batch of emails.
            return cell

    @F.arrow_udf("array<array<string>>")
    def decode_entities(grids: pa.Array) -> pa.Array:
        rows = grids.values
        cells = rows.values
        entity_mask = pc.match_substring(cells, "&")
        decoded = pa.array(
            map(unescape, cells.filter(entity_mask).to_pylist()), cells.type
        )
        cells = pc.replace_with_mask(cells, entity_mask, decoded)
        rows = pa.ListArray.from_arrays(rows.offsets, cells)
        return pa.ListArray.from_arrays(grids.offsets, rows)

    return decode_entities(grid)
