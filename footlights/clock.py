"""Local business time, date ranges and named reporting periods.

All timestamps are timezone-naive and in local time. Jobs take "now" as a parameter and never read
the system clock, so every run is reproducible.
"""

from __future__ import annotations

import re
from calendar import monthrange
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

UTC_OFFSET = timedelta(hours=3)
LOCAL_ZONE = timezone(UTC_OFFSET)
DEFAULT_NOW = datetime(2026, 1, 20, 18)


def read_local_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as naive local time, converting it if it has a UTC offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(LOCAL_ZONE).replace(tzinfo=None) if parsed.tzinfo else parsed
    )


def days_ago(now: datetime, days: int) -> date:
    """Return the date `days` days before `now`."""
    return now.date() - timedelta(days=days)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. Iterating yields the dates in order."""

    first: date
    last: date

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    @classmethod
    def ending(cls, last: date, days: int) -> DateRange:
        """Return the range of `days` days ending on `last`."""
        if days < 1:
            raise ValueError(f"a date range needs at least one day, not {days}")
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def month_of(cls, day: date) -> DateRange:
        """Return the full calendar month containing `day`."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @classmethod
    def month_before(cls, day: date) -> DateRange:
        """Return the full calendar month before the one containing `day`."""
        return cls.month_of(day.replace(day=1) - timedelta(days=1))

    @classmethod
    def opening_within(cls, start: datetime, end: datetime) -> DateRange:
        """Return the dates whose start of day falls in [start, end). The range may be empty."""
        first = start.date() + timedelta(days=0 if start.time() == time.min else 1)
        return cls(first, (end - timedelta.resolution).date())


def resolve_date_range(
    now: datetime, date_from: date | None, date_to: date | None, days: int | None = None
) -> DateRange | None:
    """Build a range that starts at `date_from` or spans `days` days, ending on `date_to` or today.

    Return None, meaning no date filter, if no bounds or length are given.
    """
    if date_from is None and date_to is None and days is None:
        return None
    if (date_from is None) == (days is None):
        raise ValueError("a date range needs either a first day or a number of days")
    end_date = date_to or now.date()
    if date_from is None:
        return DateRange.ending(end_date, days)
    if date_from > end_date:
        raise ValueError(
            f"the date range starts on {date_from}, after its end on {end_date}"
        )
    return DateRange(date_from, end_date)


def resolve_period(name: str, today: date) -> DateRange:
    """Resolve a period such as 'yesterday', 'last_month', '2025-11' or '2025-12-31'."""
    relative_periods = {
        "today": DateRange.ending(today, 1),
        "yesterday": DateRange.ending(today - timedelta(days=1), 1),
        "last_7_days": DateRange.ending(today, 7),
        "last_30_days": DateRange.ending(today, 30),
        "this_month": DateRange(today.replace(day=1), today),
        "last_month": DateRange.month_before(today),
    }
    if name in relative_periods:
        return relative_periods[name]
    if re.fullmatch(r"\d{4}-\d\d", name):
        return DateRange.month_of(date.fromisoformat(f"{name}-01"))
    if re.fullmatch(r"\d{4}-\d\d-\d\d", name):
        return DateRange.ending(date.fromisoformat(name), 1)
    raise ValueError(
        f"unknown period {name!r}; use {', '.join(relative_periods)}, yyyy-MM or yyyy-MM-dd"
    )
