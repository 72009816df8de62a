"""Extract items from the ticketing API's paginated list responses."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.functions import json_values as J
from footlights.functions.deep_json import unfolded
from footlights.sources.landing import Landing

log = logging.getLogger(__name__)

LIST_RESOURCES = (
    "clients",
    "price_shades",
    "discounts",
    "promo_codes",
    "barcodes",
    "partner_tickets",
    "daily_sales",
)
ITEM_VERSION = ("fetched_at", "response_id", "item_no")
ITEM_LINEAGE = (
    "fetched_at timestamp_ntz, response_id bigint, item_no int, item_json string"
)

HTTP_OK = 200
# The API returns these status codes for resources that the account cannot access or does not use.
HTTP_UNAVAILABLE = (403, 404)


def successful_responses(responses: DataFrame, resources: Sequence[str]) -> DataFrame:
    """Return the HTTP 200 responses for the given resources."""
    return responses.filter(
        F.col("resource").isin(*resources) & (F.col("http_status") == HTTP_OK)
    )


def explode_page_items(
    responses: DataFrame, resources: Sequence[str] = LIST_RESOURCES
) -> DataFrame:
    """Explode pages into one row per object, as a VARIANT `item` and an `item_json` string.

    A page is a JSON array, or an object with an array under `data` or `results`. Error responses
    and malformed pages produce no rows.
    """
    # Extract the JSON text from the raw body, because VARIANT would serialize 7.0 as the integer 7.
    candidates = [
        (J.get_array_elements("document"), F.from_json("body", "array<string>"))
    ] + [
        (
            J.get_array_elements("document", f"$.{name}"),
            F.from_json("body", f"{name} array<string>")[name],
        )
        for name in ("data", "results")
    ]
    entries = F.coalesce(
        *(
            F.when(
                items.isNotNull(),
                F.arrays_zip(items.alias("item"), texts.alias("item_json")),
            )
            for items, texts in candidates
        )
    )
    objects = F.filter(entries, lambda entry: J.is_object(entry["item"]))
    page_cols = ["response_id", "resource", "fetched_at"]
    return (
        J.with_parsed_json(successful_responses(responses, resources), "body")
        .select(*page_cols, F.posexplode(objects).alias("position", "entry"))
        .select(
            *page_cols,
            (F.col("position") + 1).alias("item_no"),
            "entry.item",
            "entry.item_json",
        )
        .withColumn("item_json", unfolded("item_json"))
    )


def response_health(responses: DataFrame) -> DataFrame:
    """Count total, failed, unavailable and malformed responses per resource."""
    status = F.col("http_status")
    return (
        J.with_parsed_json(responses, "body")
        .groupBy("resource")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(status != HTTP_OK).alias("refused"),
            F.count_if(status.isin(*HTTP_UNAVAILABLE)).alias("unavailable"),
            F.count_if((status == HTTP_OK) & F.isnull("document")).alias("broken"),
            F.max(F.when(status == HTTP_OK, F.col("fetched_at"))).alias(
                "last_answered_at"
            ),
        )
    )


def api_response_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count failed and malformed responses for every API resource."""
    return response_health(Landing(spark, input_dir).read("api_responses"))


def api_page_unwrap(
    spark: SparkSession, input_dir: str, *, quiet: bool = False
) -> DataFrame:
    """Flatten all API list pages into one row per item, and log failed and malformed page counts.

    `quiet` disables the logging, which avoids an extra scan of the responses.
    """
    responses = Landing(spark, input_dir).read("api_responses")
    health = response_health(responses.filter(F.col("resource").isin(*LIST_RESOURCES)))
    for row in [] if quiet else health.filter("refused + broken > 0").collect():
        log.warning(
            "%s: %d refused and %d broken pages", row.resource, row.refused, row.broken
        )
    return explode_page_items(responses).select(
        "response_id",
        "item_no",
        "resource",
        "fetched_at",
        J.as_text(J.get_field("item", "id")).alias("item_id"),
        "item_json",
    )
