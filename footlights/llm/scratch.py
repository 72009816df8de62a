"""Materialise intermediate tables in shared cluster storage so they survive executor loss."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from footlights.session import scratch_dir

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SINGLE_ROW_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    # Use one partition per file. A row cannot be split, so extra partitions would be empty.
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}
_FILE_PER_ROW_CONF = {"spark.sql.files.maxRecordsPerFile": "1"}


def _write_and_reload(
    df: DataFrame, path: str, conf: dict[str, str], *partition_columns: str
) -> DataFrame:
    """Write `df` to Parquet and read it back, allowing Spark to clean up upstream shuffle files."""
    spark, conf = df.sparkSession, _SHUFFLE_CLEANUP_CONF | conf
    previous_conf = {key: spark.conf.get(key) for key in conf}
    # Skip values that are already set, as another thread may be responsible for restoring them.
    previous_conf = {
        key: value for key, value in previous_conf.items() if value != conf[key]
    }
    try:
        for key in previous_conf:
            spark.conf.set(key, conf[key])
        df.write.parquet(
            path, partitionBy=list(partition_columns) or None, compression="zstd"
        )
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as a new table that is retained for as long as results may be read."""
    return _write_and_reload(df, scratch_dir(df.sparkSession, label), {})


class ScratchDirectory:
    """A temporary directory for one operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = scratch_dir(spark, label)
        self._numbers = count()

    def keep(self, df: DataFrame, large_rows: bool = False) -> DataFrame:
        """Materialise `df` for use inside the `with` block.

        Set `large_rows` when `df` derives from a `keep_large` table, to read it one row at a time.
        """
        return _write_and_reload(
            df, self._new_path(), _SINGLE_ROW_BATCH_CONF if large_rows else {}
        )

    def keep_large(self, df: DataFrame, partition_by: str) -> DataFrame:
        """Like `keep`, but write one file per row, for megabyte-sized rows."""
        return _write_and_reload(df, self._new_path(), _FILE_PER_ROW_CONF, partition_by)

    def _new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
