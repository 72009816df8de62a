"""Extract the five UTM parameters from URLs and handle the city_dd_mm content tag format."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from footlights.functions.text import ColumnOrName, first_non_empty, trimmed

TAG_NAMES = ("source", "medium", "campaign", "content", "term")
UTM_COLUMNS = tuple(f"utm_{name}" for name in TAG_NAMES)
UTM_SCHEMA = ", ".join(f"{column} string" for column in UTM_COLUMNS)
UNKNOWN = "unknown"

# A content tag identifies the advertised show by city, day and month, such as 'kazan_14_02'.
# Day and month are range-checked separately, but not validated as a calendar date.
_CITY_CODE_PATTERN = "[a-zA-Zа-яА-Я-]++"
CONTENT_TAG_PATTERN = (
    rf"\A({_CITY_CODE_PATTERN})_(0[1-9]|[12]\d|3[01])_(0[1-9]|1[0-2])\z"
)
LOOSE_CONTENT_TAG_PATTERN = rf"\A{_CITY_CODE_PATTERN}_\d\d_\d\d\z"


def extract_query_param(link: ColumnOrName, name: str) -> Column:
    """Return the first non-empty value of a query parameter, decoded and trimmed, or '' if absent.

    URLs are entered manually and often contain unescaped spaces or percent signs, which cause
    parse_url to reject the entire URL.
    """
    query = F.regexp_extract(link, r"\A[^?#]*+\?([^#]*+)", 1)
    value = F.regexp_extract(query, rf"(?:\A|&){name}=([^&]+)", 1)
    return trimmed(
        F.try_url_decode(F.regexp_replace(value, "%(?![0-9a-fA-F]{2})", "%25"))
    )


@cache
def link_tags(link: str) -> tuple[Column, ...]:
    """Extract the five UTM columns from a URL."""
    return tuple(
        extract_query_param(link, column).alias(column) for column in UTM_COLUMNS
    )


def format_content_tag(
    city: ColumnOrName, day: ColumnOrName, month: ColumnOrName
) -> Column:
    """Format a content tag as city_dd_mm."""
    return F.format_string("%s_%02d_%02d", city, day, month)


def source_or_unknown(source: ColumnOrName) -> Column:
    """Return the traffic source, or 'unknown' for untagged traffic."""
    return first_non_empty(source, default=UNKNOWN)
