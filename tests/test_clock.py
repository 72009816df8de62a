from datetime import date

import pytest

from footlights.clock import (
    DateRange,
    resolve_period,
    read_local_time,
    resolve_date_range,
)
from tests.inputs import at, jan


@pytest.mark.parametrize(
    ("name", "first", "last"),
    [
        ("today", date(2024, 3, 1), date(2024, 3, 1)),
        ("yesterday", date(2024, 2, 29), date(2024, 2, 29)),
        ("last_7_days", date(2024, 2, 24), date(2024, 3, 1)),
        ("this_month", date(2024, 3, 1), date(2024, 3, 1)),
        ("last_month", date(2024, 2, 1), date(2024, 2, 29)),
        ("2023-12", date(2023, 12, 1), date(2023, 12, 31)),
        ("2023-12-05", date(2023, 12, 5), date(2023, 12, 5)),
    ],
)
def test_resolves_named_periods(name, first, last):
    assert resolve_period(name, date(2024, 3, 1)) == DateRange(first, last)


@pytest.mark.parametrize("name", ["last_year", "2023-13", "2023-02-30", "20231205", ""])
def test_rejects_invalid_periods(name):
    with pytest.raises(ValueError):
        resolve_period(name, jan(20))


def test_converts_timezone_aware_timestamp_to_local_time():
    assert (
        read_local_time("2026-01-20T15:00Z")
        == read_local_time("2026-01-20T18:00")
        == at(20, 18)
    )


def test_date_range_includes_days_starting_within_window():
    assert list(DateRange.opening_within(at(18, 0), at(20, 0))) == [jan(18), jan(19)]
    assert list(DateRange.opening_within(at(19, 18), at(20, 18))) == [jan(20)]
    assert list(DateRange.opening_within(at(20, 6), at(20, 18))) == []


def test_resolves_date_range_from_bounds_or_day_count():
    assert resolve_date_range(at(20), None, None, 2) == DateRange(jan(19), jan(20))
    assert resolve_date_range(at(20), jan(3), jan(5)) == DateRange(jan(3), jan(5))
    assert resolve_date_range(at(20), None, None) is None


@pytest.mark.parametrize(
    "asked",
    [(jan(5), jan(3), None), (jan(3), None, 2), (None, jan(3), None), (None, None, 0)],
)
def test_rejects_invalid_date_range_arguments(asked):
    with pytest.raises(ValueError):
        resolve_date_range(at(20), *asked)
