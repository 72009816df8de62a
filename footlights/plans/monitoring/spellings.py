"""Report city spellings across the sources and flag those that still need an alias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.functions.city_names import compact_city_name
from footlights.functions.text import folded
from footlights.operators.frames import union_by_name
from footlights.operators.joins import lookup
from footlights.sources.landing import Landing

CITY_COLUMNS = {
    "ticket_orders": "city",
    "order_changes": "city",
    "sales_reports": "city",
    "event_catalog": "city",
    "ad_stats": "city_tag",
}


def city_spelling_standardise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every city spelling to a standard name, ignoring case, spaces and punctuation.

    Use the most recently added matching alias, falling back to the normalised spelling.
    """
    landing = Landing(spark, input_dir)
    raw_cities = union_by_name(
        landing.read(table).select(F.col(column).alias("city_text"))
        for table, column in CITY_COLUMNS.items()
    )
    spellings = (
        raw_cities.dropna().groupBy("city_text").agg(F.count("*").alias("row_count"))
    )
    aliases = (
        landing.read("city_aliases")
        .groupBy(compact_city_name("alias").alias("cleaned"))
        .agg(F.max_by(folded("city"), "alias_id").alias("named"))
        .filter("cleaned <> ''")
    )
    normalised_spellings = spellings.withColumn(
        "cleaned", compact_city_name("city_text")
    )
    return lookup(normalised_spellings, aliases, "cleaned").selectExpr(
        "* EXCEPT (named)",
        "named IS NOT NULL AS has_alias",
        "coalesce(named, cleaned) AS standard_city",
    )
