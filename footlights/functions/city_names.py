"""Detect and normalize Russian city names in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footlights.functions.text import (
    SPACE_PATTERN,
    ColumnOrName,
    is_full_match,
    collapse_whitespace,
    trimmed,
)

# Marketing words that often appear alone in ad names and would otherwise match as a city.
MARKETING_WORDS = ("реклама", "продвижение", "маркетинг", "продажи", "акция", "скидка")

_WORD_LETTERS = r"а-яё\-"
# City indicators, matched anywhere: the word for "city", its abbreviation, or "name (region)".
_CITY_INDICATOR_PATTERNS = (
    "город",
    rf"г{SPACE_PATTERN}++[\p{{L}}\p{{N}}_]",
    rf"[{_WORD_LETTERS}]{SPACE_PATTERN}*+\([{_WORD_LETTERS}]++\)",
)


def looks_like_city(text: Column) -> Column:
    """Check whether trimmed, lowercased text is likely to be a city name."""
    has_only_words = is_full_match(text, f"[{_WORD_LETTERS}{SPACE_PATTERN}]++")
    is_plain_name = has_only_words & ~text.isin(*MARKETING_WORDS)
    return (F.length(text) >= 2) & (
        text.rlike("|".join(_CITY_INDICATOR_PATTERNS)) | is_plain_name
    )


def normalize_city_name(city: Column) -> Column:
    """Normalize spaces and hyphens, map ё to е and strip punctuation in a lowercased city name."""
    collapsed = collapse_whitespace(F.translate(city, "ё", "е"))
    hyphenated = F.regexp_replace(collapsed, " ?-+ ?", "-")
    return trimmed(F.regexp_replace(hyphenated, r"[^\p{L}\p{N}_ -]", ""))


def compact_city_name(city: ColumnOrName) -> Column:
    """Lowercase a city name and keep only letters, digits, underscores and hyphens."""
    return F.regexp_replace(F.lower(city), r"[^\p{L}\p{N}_-]", "")
