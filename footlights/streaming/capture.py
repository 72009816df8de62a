"""Process a landing table incrementally as a file stream.

Streams process all available data and then stop, so a scheduler can start them every few minutes.
Spark's checkpoint tracks the processed files. Jobs that use `process_new_rows` accept arbitrarily
late changes, so they store their state in tables; see `deliveries` for bounded-state streams.
On restart Spark replays the unfinished micro-batch, so every batch handler is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footlights.functions.times import timestamp_ntz_lit
from footlights.sources import folders
from footlights.sources.landing import ARRIVAL_TIME_COLUMNS, Landing
from footlights.warehouse import Run, Table, by_value

# Limits how much is reprocessed after a restart during a large backfill.
MAX_FILES_PER_BATCH = 10_000
# Spark ignores new files this much older than the latest one. Copied files can have a 1970 mtime.
MAX_FILE_AGE = "3650000d"

PROGRESS_MARKS = Table(
    "progress_marks",
    "job string, source string, loaded_until timestamp_ntz, marked_at timestamp_ntz",
    by_value("job"),
    key=("job", "source"),
    version=("loaded_until",),
)


def process_new_rows(
    run: Run,
    landing: Landing,
    source: str,
    handler: Callable[[DataFrame], None],
    batches: int,
    drop_cols: Sequence[str] = (),
) -> int:
    """Pass the rows of `source` that this job has not yet processed to `handler` in micro-batches.

    `batches` is the target number of micro-batches for the full table. Returns the number run.
    Spark cannot prune columns across foreachBatch, so `drop_cols` lists the columns not to read.
    """
    spark = landing.spark
    stream_dir = f"{run.warehouse.root}/_streams/{run.job}"
    path = landing.path(source)
    df = landing.read(source).drop(*drop_cols)
    if batches > 1 and folders.is_file(spark, path):
        path = _split_by_arrival_time(
            df, ARRIVAL_TIME_COLUMNS[source], f"{stream_dir}/slices", batches
        )
    files = spark.read.schema(df.schema).parquet(path).inputFiles()
    files_per_batch = max(1, min(math.ceil(len(files) / batches), MAX_FILES_PER_BATCH))
    stream = read_file_stream(
        spark, path, df.schema, maxFilesPerTrigger=files_per_batch
    )
    processed_batch_ids = set()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch)
        processed_batch_ids.add(batch_id)

    try:
        run_until_caught_up(stream, f"{stream_dir}/checkpoint", handle_batch)
    finally:
        run.note(batches=len(processed_batch_ids))
    return len(processed_batch_ids)


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, **options: int
) -> DataFrame:
    """Read a single Parquet file, or all current and future files in a directory, as a stream."""
    reader = spark.readStream.schema(schema).options(maxFileAge=MAX_FILE_AGE, **options)
    return reader.parquet(_to_glob_pattern(path), recursiveFileLookup=True)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> StreamingQuery:
    """Run a stream until all available data is processed, and return the terminated query."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def record_progress(run: Run, source: str, batch: DataFrame) -> None:
    """Upsert the latest arrival time as the high-water mark. Call after the batch is written."""
    progress = batch.select(
        F.lit(run.job).alias("job"),
        F.lit(source).alias("source"),
        F.max(ARRIVAL_TIME_COLUMNS[source]).alias("loaded_until"),
        timestamp_ntz_lit(run.now).alias("marked_at"),
    )
    run.warehouse.upsert(
        PROGRESS_MARKS, progress.filter("loaded_until IS NOT NULL"), unique=True
    )


def _split_by_arrival_time(
    df: DataFrame, arrival_col: str, path: str, batches: int
) -> str:
    """Range-partition a single-file table by arrival time, as micro-batches cannot split a file."""
    if not folders.is_file(df.sparkSession, f"{path}/_SUCCESS"):
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df.repartitionByRange(batches * parallelism, arrival_col).write.mode(
            "append"
        ).parquet(path)
    return path


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching only this path. File streams accept globs but not plain file paths."""
    return f"{path[:-1]}[{path[-1]}]"
