"""Date and timestamp parsing, and arithmetic on timezone-naive local timestamps.

Nothing here depends on the session time zone, so results are the same on every cluster.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from footlights.clock import UTC_OFFSET
from footlights.functions.text import (
    ColumnOrName,
    as_column,
    is_trimmed_full_match,
    is_full_match,
    trimmed,
)

ISO_DATE = "yyyy-MM-dd"
DOTTED_DATE = "dd.MM.yyyy"
DAY_FIRST_DATE = "dd/MM/yyyy"
MONTH_FIRST_DATE = "MM/dd/yyyy"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_ISO_TIME_PATTERN = rf"[T ]{_TIME_PATTERN}(?:\.\d+)?"
_DOTTED_DATE_PATTERN = rf"(\d\d)\.(\d\d)\.({_YEAR_PATTERN})"
_EPOCH = datetime(1970, 1, 1)
_GREGORIAN_CUTOVER = date(1582, 10, 1)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. F.lit would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def as_local_time(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to local time, truncated to seconds."""
    return timestamp_ntz_lit(_EPOCH + UTC_OFFSET) + F.unix_seconds(timestamp).cast(
        "interval second"
    )


def to_local_date(timestamp: ColumnOrName) -> Column:
    """Return the date of a local timestamp."""
    return as_column(timestamp).cast("date")


def parse_date(text: ColumnOrName, *formats: str) -> Column:
    """Parse with the first format that matches exactly and yields a valid date, or return null."""

    def try_parse(date_format: str) -> Column:
        pattern = re.sub("dd|MM", r"\\d\\d", re.escape(date_format)).replace(
            "yyyy", _YEAR_PATTERN
        )
        # Spark parses ISO dates much faster when no format is given.
        parsed = F.try_to_date(text, None if date_format == ISO_DATE else date_format)
        return F.when(is_full_match(text, pattern), parsed)

    return F.coalesce(*map(try_parse, formats))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the first ten characters as an ISO date, ignoring the rest. Return null if invalid."""
    return parse_date(F.substring(text, 1, len(ISO_DATE)), ISO_DATE)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ISO 8601 or 'dd.MM.yyyy[ HH:mm:ss]' into local time, truncated to seconds.

    The time defaults to midnight and the time zone to UTC. Invalid input returns null.
    """
    trimmed_text = trimmed(text)
    iso_ts = F.substring_index(trimmed_text, ".", 1).try_cast("timestamp_ntz")
    dotted_ts = F.regexp_replace(
        trimmed_text, _DOTTED_DATE_PATTERN, "$3-$2-$1"
    ).try_cast("timestamp_ntz")
    ts_by_pattern = {
        _ISO_DATE_PATTERN
        + _ISO_TIME_PATTERN
        + _UTC_OFFSET_PATTERN: as_local_time(trimmed_text.try_cast("timestamp_ltz")),
        f"{_ISO_DATE_PATTERN}(?:{_ISO_TIME_PATTERN})?": iso_ts + F.lit(UTC_OFFSET),
        f"{_DOTTED_DATE_PATTERN}(?: {_TIME_PATTERN})?": dotted_ts + F.lit(UTC_OFFSET),
    }
    local_ts = F.coalesce(
        *(
            F.when(is_trimmed_full_match(text, pattern), ts)
            for pattern, ts in ts_by_pattern.items()
        )
    )
    # The start of year 1 and the end of 9999 are common sentinels for "never", and time zone
    # conversion can push them out of range. Clamp before comparing to evaluate `local_ts` once.
    lower_bound = F.expr("TIMESTAMP_NTZ '0000-12-31 23:59:59'")
    upper_bound = timestamp_ntz_lit(datetime.max)
    bounded_ts = F.nullif(F.greatest(local_ts, lower_bound), lower_bound)
    return F.nullif(F.least(bounded_ts, upper_bound), upper_bound)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a local timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return seconds_between(start, end).cast("double") / 3600


def count_time_boundaries(
    start: ColumnOrName, end: ColumnOrName, unit_seconds: int
) -> Column:
    """Count the time unit boundaries, such as minutes or hours, crossed from `start` to `end`."""
    epoch = timestamp_ntz_lit(_EPOCH)
    start_bucket, end_bucket = (
        F.floor(seconds_between(epoch, ts) / unit_seconds) for ts in (start, end)
    )
    return (end_bucket - start_bucket).cast("bigint")


def is_between_dates(
    date_col: ColumnOrName, first: date | None = None, last: date | None = None
) -> Column:
    """Check whether the date is within the bounds, which are inclusive and optional."""
    condition = F.lit(True)
    if first is not None:
        condition &= as_column(date_col) >= first
    if last is not None:
        condition &= as_column(date_col) <= last
    return condition


def is_on_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Check whether a date or timestamp column falls on any of the given dates."""
    dates, date_expr = list(dates), f"CAST({col_name} AS date)"
    if any(day.replace(day=1) == _GREGORIAN_CUTOVER for day in dates):
        # Parquet filter pushdown uses a hybrid calendar that skips ten days of October 1582.
        return F.expr(f"unix_date({date_expr})").isin(
            [(day - _EPOCH.date()).days for day in dates]
        )
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"{date_expr} IN ({date_literals})" if date_literals else "false")


def is_weekend(date_col: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5
