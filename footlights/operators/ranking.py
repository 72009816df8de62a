"""Top-n ranking and row numbering without sorting a whole table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footlights.functions.text import ColumnOrName
from footlights.operators.frames import constant_array
from footlights.session import checkpoint_frame

_NUM_BUCKETS = 1024
_FINAL_BUCKET = -1


def top_n(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top `n` rows by `order_by`, numbered from 1 in a leading rank_no column."""
    # Each task keeps its local top n, and the window ranks only the final n rows.
    rank_no = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank_no.alias("rank_no"), "*")


def mark_top_n(
    df: DataFrame,
    output_col: str,
    n: int,
    order_by: Sequence[ColumnOrName],
    key: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Rank the top `n` rows that satisfy `condition`, keeping the rest with a null `output_col`.

    Rows are first ranked within hash buckets of their unique `key`. Only the top `n` of each bucket
    are shuffled to a single partition for the final ranking, and the input is computed once.
    """
    eligible = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    rank = F.row_number().over(
        Window.partitionBy("_heat").orderBy(eligible.desc(), *order_by)
    )
    return (
        df.withColumn("_heat", F.pmod(F.hash(*key), F.lit(_NUM_BUCKETS)))
        .withColumn(
            "_heat",
            F.when(eligible & (rank <= n), _FINAL_BUCKET).otherwise(F.col("_heat")),
        )
        .withColumn(
            output_col, F.when((F.col("_heat") == _FINAL_BUCKET) & (rank <= n), rank)
        )
        .drop("_heat")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Number all rows by `order_by`, sorting range partitions and offsetting them by row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed_df = checkpoint_frame(sorted_df.withColumns(id_columns))
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.count("*"), F.min(output_col)).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=first)
    offsets = {
        partition_id: start - min_id
        for (partition_id, _, min_id), start in zip(partition_stats, starts)
    }
    offset_rows = [
        (offsets.get(partition_id),)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = F.get(constant_array("shift bigint", offset_rows), "_range")["shift"]
    return indexed_df.withColumn(output_col, F.col(output_col) + offset).drop("_range")
