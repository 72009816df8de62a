"""Helpers for building, combining and aggregating DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from footlights.clock import DateRange
from footlights.functions.numbers import sum_money


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_by_name`, with a leading column that names each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def summarise_each(
    label_col: str, dfs: Mapping[str, DataFrame], *agg_exprs: Column
) -> DataFrame:
    """Aggregate each named DataFrame to exactly one labelled row, even if it is empty."""
    return union_with_label(
        label_col, {name: df.agg(*agg_exprs) for name, df in dfs.items()}
    )


def sums(*columns: str) -> list[Column]:
    """Build a sum for each count column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def money_sums(*columns: str) -> list[Column]:
    """Build an exact sum for each money column, aliased to the column's name."""
    return [sum_money(column).alias(column) for column in columns]


def constant_array(schema: str, rows: Iterable[Sequence[object]]) -> Column:
    """Build an array of structs from a few parameter rows, passed to Spark as one JSON literal."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    json_literal = F.lit(json.dumps(records, default=lambda value: value.isoformat()))
    return F.from_json(json_literal, ArrayType(row_type), {"mode": "FAILFAST"})


def constant_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a DataFrame of known size from a few parameter rows, without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(constant_array(schema, rows))
    )


def build_calendar(
    spark: SparkSession, date_range: DateRange, output_col: str = "d"
) -> DataFrame:
    """Build a DataFrame with one row per day in the range."""
    return spark.range(1, numPartitions=1).select(
        explode_days(date_range).alias(output_col)
    )


def explode_days(date_range: DateRange) -> Column:
    """Return a generator expression that explodes each row into one row per day in the range."""
    return F.explode(F.sequence(F.lit(date_range.first), F.lit(date_range.last)))


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown, so filtering on it does not repeat any parsing.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    evaluate every regular expression twice. It cannot push the filter below a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted distinct dates. The result is small: at most one item per day."""
    return sorted(df.select(F.collect_set(column)).first()[0])
