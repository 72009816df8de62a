"""Models of each city's daily sales.

Inputs have one row per city and day, so group size is bounded by the number of days regardless
of order volume. All cities are fitted at once using built-in aggregations.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import ratio
from footlights.functions.text import or_default
from footlights.plans.datasets import Datasets
from footlights.plans.reports.city_returns import roi_daily

# Scale factor and outlier threshold for the Iglewicz-Hoaglin modified z-score.
MAD_TO_Z, OUTLIER_SCORE = 0.6745, 3.5
MIN_DAYS_FOR_SCORE = 7
MIN_DAYS_FOR_FIT = 3


def sales_anomaly_days(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Flag completed days on which a city's ticket sales are an outlier by modified z-score."""
    city_window = Window.partitionBy("city")
    deviation = F.col("tickets_sold") - F.col("median_tickets")
    has_enough_days = F.count("*").over(city_window) >= MIN_DAYS_FOR_SCORE
    return (
        Datasets(spark, input_dir, warehouse_dir)
        .city_sales()
        .filter(F.col("d") < now.date())
        .select("city", "d", "tickets_sold")
        .withColumn("median_tickets", F.median("tickets_sold").over(city_window))
        .withColumn("mad", F.median(F.abs(deviation)).over(city_window))
        .withColumn(
            "score", F.when(has_enough_days, ratio(deviation * MAD_TO_Z, "mad"))
        )
        .withColumn("is_anomaly", or_default(F.abs("score") > OUTLIER_SCORE, False))
    )


def spend_response_model(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Fit revenue = intercept + slope * spend by least squares on each city's daily totals."""
    daily_roi = roi_daily(spark, input_dir, warehouse_dir, now=now).dropna(
        subset=["revenue", "spend"]
    )
    # Compare the exact min and max: the floating-point variance of a constant may not be 0.
    can_fit = (F.count("*") >= MIN_DAYS_FOR_FIT) & (F.min("spend") < F.max("spend"))
    is_r2_defined = can_fit & (F.min("revenue") < F.max("revenue"))
    return daily_roi.groupBy("city").agg(
        F.count("*").alias("days"),
        F.when(can_fit, F.regr_slope("revenue", "spend")).alias("slope"),
        F.when(can_fit, F.regr_intercept("revenue", "spend")).alias("intercept"),
        F.when(is_r2_defined, F.regr_r2("revenue", "spend")).alias("r_squared"),
    )
