"""Sketch-based approximate aggregations whose cost is independent of cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.functions.text import or_default
from footlights.operators.cities import canonical_city
from footlights.plans.datasets import Datasets
from footlights.plans.marts.order_state import with_capture_lag
from footlights.sources.landing import Landing

# 2^14 buckets give a standard error of 0.8 percent, and small groups are counted exactly.
HLL_LOG2_BUCKETS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (50, 95, 99)


def approx_buyers_by_city(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct paying buyers per city and month, per city, per month and overall.

    HyperLogLog sketches are built once per city and month, then merged for the coarser levels.
    """
    datasets = Datasets(spark, input_dir, warehouse_dir)
    sales = canonical_city(
        datasets.sales().filter("client_id IS NOT NULL"), datasets.aliases()
    )
    month = F.left(F.col("sales_date").cast("string"), F.lit(len("yyyy-MM")))
    sketches = sales.groupBy("city", month.alias("month")).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("client_id", HLL_LOG2_BUCKETS).alias("sketch"),
    )
    grouping_level = F.get(
        F.lit(["city_month", "city", "month", "all"]), F.grouping_id().cast("int")
    )
    totals = sketches.cube("city", "month").agg(
        grouping_level.alias("level"),
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )
    dimension_cols = (or_default(name, "").alias(name) for name in ("city", "month"))
    return totals.select("level", *dimension_cols, "order_count", "buyers")


def approx_load_lag_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between an order change and its capture."""
    changes = with_capture_lag(Landing(spark, input_dir).read("order_changes"))
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("lag_seconds", probabilities, QUANTILE_ACCURACY)
    return (
        changes.select("change_id", "load_date", "lag_seconds")
        .distinct()
        .groupBy("load_date")
        .agg(
            F.count("*").alias("changes"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
    )
