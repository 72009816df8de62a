"""Assign numbered shards to Spark partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_by_shard(
    df: DataFrame, num_shards: int, *sort_columns: str
) -> DataFrame:
    """Repartition by the zero-based `shard` column and sort each shard by `sort_columns`.

    Shards are assigned round-robin to the session's shuffle partitions. Hash partitioning would
    cause skew, giving some tasks several times the work of others.
    """
    num_partitions = max(
        1,
        min(num_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    partitioned = df.repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", *sort_columns)
