"""Parse CSV and TSV file contents stored in a column into grids.

Spark's file reader requires the same header, delimiter and encoding for all files. These vary per
file here, so files are parsed with column expressions. All regex quantifiers are possessive,
which keeps matching linear and avoids stack overflows on long fields.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from footlights.functions.text import ColumnOrName, as_column

_NON_ASCII_BYTES = bytes(range(0x80, 0x100))
_INSIDE_QUOTES = '(?:[^"]++|"")*+'


def decode_text(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8 and strip any BOM, falling back to Windows-1251 for invalid UTF-8."""
    utf8 = as_column(content).cast("string")
    # Spark cannot decode Windows-1251, but it is single-byte, so decode as Latin-1 and translate.
    cp1251 = F.translate(
        F.decode(content, "ISO-8859-1"),
        _NON_ASCII_BYTES.decode("latin-1"),
        _NON_ASCII_BYTES.decode("cp1251", errors="replace"),
    )
    without_bom = F.regexp_replace(utf8, r"\A\uFEFF", "")
    return F.when(F.is_valid_utf8(utf8), without_bom).otherwise(cp1251)


def parse_tsv(text: ColumnOrName) -> Column:
    """Parse TSV into a grid by splitting on line feeds and tabs. Quoting is not supported."""
    return F.transform(F.split(text, "\n"), lambda line: F.split(line, "\t"))


def parse_csv(text: ColumnOrName, separator: str = ",") -> Column:
    """Parse RFC 4180 CSV with LF or CRLF line endings into a grid, skipping empty lines.

    Quotes escape separators and line breaks only when the field starts with a quote.
    """
    field_re = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^{separator}\r\n]++|\r(?!\n))*+'
    record_re = rf"({field_re}(?:{separator}{field_re})*+)(?:\r?\n|\z)"

    def unquote(value: Column) -> Column:
        quoted_re = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'
        unescaped = F.replace(
            F.regexp_extract(value, quoted_re, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_extract(value, quoted_re, 2))
        return F.when(value.startswith('"'), unquoted).otherwise(value)

    def split_fields(line: Column) -> Column:
        prefixed = F.concat(F.lit(separator), line)
        fields = F.transform(
            F.regexp_extract_all(prefixed, F.lit(f"{separator}({field_re})")), unquote
        )
        return F.when(line.contains('"'), fields).otherwise(F.split(line, separator))

    return F.transform(
        F.array_remove(F.regexp_extract_all(text, F.lit(record_re)), ""), split_fields
    )


@cache
def sniffed_csv_grid(text: str) -> Column:
    """Call `parse_csv` with ';' as the separator if the header line contains one, otherwise ','."""
    uses_semicolon = F.col(text).rlike(r"\A(?:\r?\n)*+[^\n;]*+;")
    return F.when(uses_semicolon, parse_csv(text, ";")).otherwise(parse_csv(text, ","))
