"""Number parsing and exact monetary arithmetic.

Monetary amounts are always decimals, so totals do not depend on row order. Parsers return null
for invalid input and never raise, regardless of ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from footlights.functions.text import (
    ColumnOrName,
    as_column,
    is_trimmed_full_match,
    or_default,
    trimmed,
)

MONEY = "decimal(18,2)"
MINOR_UNITS_PER_MAJOR = 100
DEFAULT_CURRENCY = "RUB"

_INTEGER_PATTERN = r"-?\d{1,18}"
_NUMBER_PATTERN = r"-?\d{1,12}(?:\.\d+)?"
_ZERO_PATTERN = r"-?0+(?:\.0+)?"


def is_number_text(text: ColumnOrName) -> Column:
    """Check whether the text is a plain decimal number with at most 12 integer digits."""
    return is_trimmed_full_match(text, _NUMBER_PATTERN)


def is_zero_text(text: ColumnOrName) -> Column:
    """Check whether the text represents zero, such as '0' or '-0.00'."""
    return is_trimmed_full_match(text, _ZERO_PATTERN)


def read_integer(text: ColumnOrName) -> Column:
    """Parse an integer of up to 18 digits. Return null for anything else, such as '12.5'."""
    return F.when(
        is_trimmed_full_match(text, _INTEGER_PATTERN), trimmed(text).try_cast("bigint")
    )


def parse_number(text: ColumnOrName, as_type: str = MONEY) -> Column:
    """Parse a plain decimal number. `MONEY` rounds to two decimal places, half away from zero."""
    return F.when(is_number_text(text), trimmed(text).try_cast(as_type))


def read_count(text: ColumnOrName) -> Column:
    """Parse a plain decimal number and truncate it toward zero, so '12.9' becomes 12."""
    integer_part = F.substring_index(trimmed(text), ".", 1)
    return F.when(is_number_text(text), integer_part.try_cast("bigint"))


def to_money(amount: ColumnOrName) -> Column:
    """Cast the amount to `MONEY`."""
    return as_column(amount).cast(MONEY)


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts as `MONEY`."""
    return to_money(F.sum(amount))


def to_minor_units(amount: ColumnOrName) -> Column:
    """Convert a decimal amount to minor currency units exactly, so 0.29 becomes 29."""
    return (as_column(amount) * MINOR_UNITS_PER_MAJOR).cast("bigint")


def from_minor_units(amount: ColumnOrName) -> Column:
    """Convert minor currency units to `MONEY`."""
    return to_money(as_column(amount).cast("decimal(20,0)") / MINOR_UNITS_PER_MAJOR)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1) -> Column:
    """Return scale * numerator / denominator as a double; null on null input or a zero divisor."""
    scaled = as_column(numerator).cast("double") * scale
    return F.try_divide(scaled, as_column(denominator).cast("double"))


def label_by_threshold(
    value: Column, thresholds: Mapping[str, float], default_label: str
) -> Column:
    """Return the first label with value <= threshold, else `default_label` (also for null)."""
    candidates = (
        F.when(value <= threshold, label) for label, threshold in thresholds.items()
    )
    return F.coalesce(*candidates, F.lit(default_label))


def array_sum(values: ColumnOrName, as_type: str) -> Column:
    """Sum the non-null elements of an array. Return 0 for an empty or null array."""
    return F.aggregate(
        F.coalesce(values, F.array()),
        F.lit(0).cast(as_type),
        lambda acc, x: F.try_add(acc, or_default(x, 0)).try_cast(as_type),
    )
