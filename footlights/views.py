"""Expose reports as temporary views for dashboards and SQL users."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from inspect import signature

from pyspark.sql import SparkSession

from footlights.catalog import REPORTS
from footlights.clock import DEFAULT_NOW


def register_views(
    spark: SparkSession,
    names: Iterable[str],
    input_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> None:
    """Register each named report as a temporary view of the same name for use in `spark.sql`."""
    options = {"warehouse_dir": warehouse_dir, "now": now}
    for name in names:
        report = REPORTS[name]
        kwargs = {
            key: options[key] for key in signature(report).parameters if key in options
        }
        report(spark, input_dir, **kwargs).createOrReplaceTempView(name)
