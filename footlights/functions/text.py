"""Trimming, case normalization and fallbacks for manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def or_default(value: ColumnOrName, default: object) -> Column:
    """Replace null with the literal `default`."""
    return F.coalesce(value, F.lit(default))


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Return '' for null."""
    return or_default(F.btrim(text, F.lit(WHITESPACE)), "")


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase text, as used for comparing city names. Return '' for null."""
    return F.lower(trimmed(text))


def first_non_empty(*cols: ColumnOrName, default: str = "") -> Column:
    """Return the first value that is neither null nor '', falling back to `default`."""
    *preferred, fallback = (*cols, F.lit(default)) if default else cols
    empty = F.lit("")
    return F.coalesce(*(F.nullif(text, empty) for text in preferred), fallback, empty)


def first_non_blank(*cols: ColumnOrName, default: str = "") -> Column:
    """Return the first non-blank value, trimmed, falling back to `default`."""
    return first_non_empty(*map(trimmed, cols), default=default)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{SPACE_PATTERN}+", " ")


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike `$`, this does not allow a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def is_trimmed_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches, ignoring leading and trailing whitespace."""
    return is_full_match(text, f"{SPACE_PATTERN}*+(?:{pattern}){SPACE_PATTERN}*+")
