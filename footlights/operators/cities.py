"""Mapping city codes and spellings to canonical names."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.functions.tags import CONTENT_TAG_PATTERN, LOOSE_CONTENT_TAG_PATTERN
from footlights.functions.text import folded
from footlights.operators.joins import lookup
from footlights.operators.versions import latest_by

SHOW_SCHEMA = "utm_city string, utm_day int, utm_month int"
DEFAULT_TAG_VALUES = {"utm_city": "", "utm_day": 0, "utm_month": 0}


def canonical_city(
    df: DataFrame, aliases: DataFrame, column: str = "city"
) -> DataFrame:
    """Map a trimmed, lower-cased city column to canonical names, keeping unmatched values.

    Aliases are deduplicated to their latest entry, so the join never fans out.
    """
    alias_lookup = aliases.select(
        F.lower("alias").alias(column), folded("city").alias("_canonical"), "alias_id"
    )
    joined = lookup(
        df, latest_by(alias_lookup, [column], ["alias_id"]).drop("alias_id"), column
    )
    return joined.withColumn(column, F.coalesce("_canonical", column)).drop(
        "_canonical"
    )


@cache
def _tag_columns() -> dict[str, Column]:
    city, day, month = (
        F.regexp_extract("utm_content", CONTENT_TAG_PATTERN, group)
        for group in (1, 2, 3)
    )
    fields = (F.lower(city), day.cast("int"), month.cast("int"))
    is_valid, matches_format = (
        F.col("utm_content").rlike(p)
        for p in (CONTENT_TAG_PATTERN, LOOSE_CONTENT_TAG_PATTERN)
    )
    return {
        name: F.when(is_valid, field).when(~matches_format, default)
        for (name, default), field in zip(DEFAULT_TAG_VALUES.items(), fields)
    }


def decode_content_tags(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add utm_city, utm_day and utm_month, parsed from a city_dd_mm tag in utm_content.

    Tags in any other format yield '', 0 and 0. Tags with an invalid day or month yield nulls.
    """
    decoded = canonical_city(df.withColumns(_tag_columns()), aliases, "utm_city")
    # Untagged rows keep an empty city, even if an alias exists for the empty string.
    return decoded.withColumn("utm_city", F.expr("if(utm_day = 0, '', utm_city)"))


def with_advertised_show(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Like `decode_content_tags`, but treat a tag with an invalid day or month as missing."""
    return decode_content_tags(df, aliases).fillna(DEFAULT_TAG_VALUES)
