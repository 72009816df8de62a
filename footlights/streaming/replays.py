"""Replay historical landing data through the bounded-state streams, one delivery at a time.

Which rows are late, and when a day closes, depends on how often a stream runs. A replay simulates a
given schedule in a new landing zone and warehouse under the shared checkpoint directory. The job is
restarted for each delivery, as it would be by a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.times import timestamp_ntz_lit
from footlights.session import scratch_dir
from footlights.sources import folders
from footlights.sources.landing import ARRIVAL_TIME_COLUMNS, Landing
from footlights.streaming.ad_days import close_ad_days
from footlights.streaming.change_capture import capture_changes
from footlights.streaming.event_feed import publish_event_changes
from footlights.streaming.sales_days import close_sales_days

# The default schedule: rows that landed at or after each timestamp belong to the next delivery.
SPLIT_TIMES = (
    datetime(2025, 11, 15, 18),
    datetime(2025, 12, 20, 18),
    datetime(2026, 1, 10, 18),
    datetime(2026, 1, 16, 18),
    datetime(2026, 1, 19, 18),
)

# A delivery may be a single file, which can be split across tasks only at row group boundaries.
_ROW_GROUP_BYTES = 2 << 20


def _split_into_deliveries(
    landing: Landing, source: str, splits: Sequence[datetime], staging_dir: str
) -> list[str]:
    """Partition a table by delivery in one pass, and return the subdirectory names in order."""
    df = landing.read(source)
    arrival_time = F.col(ARRIVAL_TIME_COLUMNS[source])
    delivery_number = sum(
        ((arrival_time >= timestamp_ntz_lit(split)).cast("int") for split in splits),
        F.lit(1),
    )
    writer = (
        df.withColumn("delivery", delivery_number).filter("delivery IS NOT NULL").write
    )
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        staging_dir, partitionBy="delivery"
    )
    partition_names = [f"delivery={n}" for n in range(1, len(splits) + 2)]
    # Write an empty file for each delivery without rows so that it is still processed.
    for name in set(partition_names).difference(
        folders.list_dir(landing.spark, staging_dir)
    ):
        df.limit(0).write.parquet(f"{staging_dir}/{name}")
    return partition_names


def _move_delivery(spark: SparkSession, delivery_dir: str, table_dir: str) -> None:
    """Move a delivery directory staged by this replay into the job's source table."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    source_path = hadoop_path(delivery_dir)
    table_path = hadoop_path(table_dir)
    file_system = source_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(table_path)
    if not file_system.rename(
        source_path, hadoop_path(table_path, source_path.getName())
    ):
        raise OSError(f"could not move {delivery_dir} into {table_dir}")


def _replay(
    job: Callable[..., DataFrame],
    landing: Landing,
    tables: Sequence[str],
    splits: Sequence[datetime],
    now: datetime,
) -> DataFrame:
    """Run the job on each delivery of the first table and return the final result.

    The other tables are lookups, available in full from the start.
    """
    spark = landing.spark
    replay_dir = scratch_dir(landing.spark, job.__name__)
    (source, *lookups), replay_landing = tables, Landing(spark, f"{replay_dir}/landing")
    for name in lookups:
        landing.read(name).write.parquet(replay_landing.path(name))
    for name in _split_into_deliveries(
        landing, source, splits, f"{replay_dir}/pending"
    ):
        _move_delivery(
            spark, f"{replay_dir}/pending/{name}", replay_landing.path(source)
        )
        result = job(spark, replay_landing.folder, f"{replay_dir}/warehouse", now=now)
    return result


def stream_watermark_dedup(
    spark: SparkSession,
    input_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    splits: Sequence[datetime] = SPLIT_TIMES,
) -> DataFrame:
    """Report which delivery accepts each order change and how many of its rows arrive late."""
    return _replay(
        capture_changes, Landing(spark, input_dir), ["order_changes"], splits, now
    )


def stream_sales_day_close(
    spark: SparkSession,
    input_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    splits: Sequence[datetime] = SPLIT_TIMES,
) -> DataFrame:
    """Report each sales day's closing totals and any later corrections."""
    return _replay(
        close_sales_days, Landing(spark, input_dir), ["ticket_orders"], splits, now
    )


def stream_ad_day_close(
    spark: SparkSession,
    input_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    splits: Sequence[datetime] = SPLIT_TIMES,
) -> DataFrame:
    """Report each ad's finalized daily metrics and any later restatements."""
    tables = ["ad_stats", "ad_objects"]
    return _replay(close_ad_days, Landing(spark, input_dir), tables, splits, now)


def stream_event_change_feed(
    spark: SparkSession,
    input_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    splits: Sequence[datetime] = SPLIT_TIMES,
) -> DataFrame:
    """Return the per-delivery change feed of event sales in the 14 days before `now`."""
    return _replay(
        publish_event_changes, Landing(spark, input_dir), ["ticket_orders"], splits, now
    )
