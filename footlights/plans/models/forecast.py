"""A two-week forecast of each city's daily ticket sales.

The forecast is a city's level times a weekday factor. The level is the mean of two estimates: the
simple four-week mean, which is stable, and an exponentially weighted mean, which tracks events
going on and off sale. Most cities sell too little to estimate their own weekly seasonality, so the
weekday factors are pooled across cities. Both the weighted mean and the factors are fitted on
daily sales capped at each city's CAP_QUANTILE, so that one bulk order does not skew the fit.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, DateRange, days_ago
from footlights.plans.datasets import Datasets
from footlights.session import checkpoint_frame

log = logging.getLogger(__name__)

BASELINE_DAYS = 28
HALF_LIFE_DAYS = 4
CAP_QUANTILE = 0.95
# Pseudocount of tickets added to every weekday, which shrinks the factors toward 1 on sparse data.
WEEKDAY_PRIOR = 50


def _fill_missing_days(
    tickets: DataFrame, cutoff_date: date, end_date: date
) -> DataFrame:
    """Zero-fill the daily series through `end_date` for each city with sales by `cutoff_date`.

    Each series starts at the earlier of the city's first sale and the start of the baseline window.
    """
    start_date = F.least(
        F.min("d"), F.lit(DateRange.ending(cutoff_date, BASELINE_DAYS).first)
    )
    cities = (
        tickets.filter(F.col("d") <= cutoff_date)
        .groupBy("city")
        .agg(start_date.alias("first"))
    )
    date_spine = cities.select(
        "city", F.explode(F.sequence("first", F.lit(end_date))).alias("d")
    )
    return date_spine.join(tickets, ["city", "d"], "left").fillna(0)


def _fit_levels(history: DataFrame, last_day: date) -> DataFrame:
    age_days = F.datediff(F.lit(last_day), "d")
    # Decimal weights make the sums exact, so the resulting doubles are deterministic across runs.
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS).cast("decimal(9,8)")
    baseline = F.avg(F.when(age_days < BASELINE_DAYS, F.col("tickets")))
    weighted_mean = F.sum(weight * F.col("capped")).cast("double") / F.sum(weight).cast(
        "double"
    )
    return history.groupBy("city").agg(
        baseline.alias("baseline_tickets"),
        ((baseline + weighted_mean) / 2).alias("level"),
    )


def _fit_weekday_factors(history: DataFrame) -> list[float]:
    """Return seasonality factors for Monday through Sunday, normalised to a mean of 1."""
    tickets_by_weekday = dict(history.groupBy(F.weekday("d")).sum("capped").collect())
    weights = [
        tickets_by_weekday.get(weekday, 0) + WEEKDAY_PRIOR for weekday in range(7)
    ]
    return [7 * weight / sum(weights) for weight in weights]


def forecast_tickets(tickets: DataFrame, horizon: DateRange) -> DataFrame:
    """Fit on all (city, d, tickets) rows before `horizon`, and predict each of its days."""
    last_day = horizon.first - timedelta(days=1)
    daily_tickets = checkpoint_frame(
        _fill_missing_days(tickets, last_day, horizon.last)
    )
    cap = F.ceil(F.percentile("tickets", CAP_QUANTILE).over(Window.partitionBy("city")))
    history = daily_tickets.filter(F.col("d") <= last_day).withColumn(
        "capped", F.greatest(F.least("tickets", cap), F.lit(0))
    )
    weekday_factor = F.get(F.lit(_fit_weekday_factors(history)), F.weekday("d"))
    return (
        daily_tickets.filter(F.col("d") > last_day)
        .join(_fit_levels(history, last_day), "city")
        .select(
            "city",
            "d",
            F.col("tickets").alias("actual_tickets"),
            "baseline_tickets",
            F.greatest(F.col("level") * weekday_factor, F.lit(0.0)).alias(
                "predicted_tickets"
            ),
        )
    )


def absolute_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the model and of the four-week mean baseline."""
    prediction_cols = {"model": "predicted_tickets", "baseline": "baseline_tickets"}
    errors = (
        F.sum(F.abs(F.col(column) - F.col("actual_tickets"))).alias(name)
        for name, column in prediction_cols.items()
    )
    return forecast.agg(*errors).first().asDict()


def sales_forecast(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 14,
    last_day: date | None = None,
) -> DataFrame:
    """Forecast `days` days from the preceding history and return predictions with actuals.

    The horizon ends yesterday by default, which makes the run a backtest. The error is logged.
    """
    sales = Datasets(spark, input_dir, warehouse_dir).city_sales()
    tickets = checkpoint_frame(sales.selectExpr("city", "d", "tickets_sold AS tickets"))
    forecast = forecast_tickets(
        tickets, DateRange.ending(last_day or days_ago(now, 1), days)
    )
    log.info("total absolute error in tickets: %s", absolute_errors(forecast))
    return forecast
