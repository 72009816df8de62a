"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim_df: DataFrame, join_key: str) -> DataFrame:
    """Left join `df` to `dim_df`, whose join keys must be unique and non-null.

    Spark broadcasts the dimension table if it is small enough. Otherwise adaptive query execution
    splits a skewed key across tasks, but only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A plain equi-join to a dimension that was just
    grouped by the key meets neither condition. A null-safe join shuffles by derived keys and meets
    both.
    """
    lookup_df = dim_df.withColumnRenamed(join_key, "_lookup_key")
    return df.join(lookup_df, F.expr(f"{join_key} <=> _lookup_key"), "left").drop(
        "_lookup_key"
    )
