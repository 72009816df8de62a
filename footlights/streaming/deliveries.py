"""Streams that keep bounded state in Spark's state store using an event-time watermark.

A *delivery* is all data that has landed since a job's last run, read as one batch. The watermark is
the maximum event time of the earlier deliveries minus a delay. Spark evicts state older than the
watermark and silently drops late rows, so those rows also bypass the stateful operator and are
stored separately. This avoids data loss without rereading history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footlights.functions.times import to_local_date, timestamp_ntz_lit, seconds_between
from footlights.operators.frames import constant_array, constant_rows, union_by_name
from footlights.session import cached, run_concurrently
from footlights.sources import folders
from footlights.sources.landing import Landing
from footlights.streaming.capture import run_until_caught_up, read_file_stream
from footlights.warehouse import Run, Table, by_id_block

# Lineage columns of every table that a stream appends to.
BATCH_LINEAGE = "delivery int, batch_id bigint"

_EVENT_TIME = "_event_time"
# Watermarks need zoned timestamps and start in 1970. Event time is therefore measured from one day
# before `datetime.min`, so no row is late initially and windows end at local midnight.
_EVENT_TIME_OFFSET = timedelta(days=1)

# The rows that a batch appends to each table.
Outputs = Mapping[Table, DataFrame]


def delivery_log_table(job: str) -> Table:
    """Define a job's delivery log: start and end watermarks, late row count and state row count."""
    columns = """delivery int, mark timestamp_ntz, next_mark timestamp_ntz, late_rows bigint,
        remembered bigint, last_batch bigint"""
    return Table(
        f"{job}_deliveries", columns, by_id_block("delivery", 1024), key=("delivery",)
    )


def read_landing_stream(landing: Landing, source: str) -> DataFrame:
    """Read a landing table as a stream."""
    return read_file_stream(
        landing.spark, landing.path(source), landing.read(source).schema
    )


def with_watermark(df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
    """Add an event-time watermark based on a column of local timestamps or dates."""
    seconds = seconds_between(
        timestamp_ntz_lit(datetime.min), F.col(time_col).cast("timestamp_ntz")
    )
    event_time = F.timestamp_seconds(seconds + int(_EVENT_TIME_OFFSET.total_seconds()))
    timestamped = df.withColumn(_EVENT_TIME, event_time)
    return timestamped.withWatermark(
        _EVENT_TIME, f"{delay.total_seconds():.0f} seconds"
    )


def get_latest_per_day(
    watermarked: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Emit the latest row per key and day once, when the watermark reaches the end of the day."""
    row = F.struct(*version, *watermarked.drop(_EVENT_TIME, *version).columns)
    daily_groups = watermarked.groupBy(F.window(_EVENT_TIME, "1 day"), *key)
    return daily_groups.agg(F.max(row).alias("latest")).select("latest.*")


@dataclass(frozen=True)
class Checkpoint:
    """Read access to a streaming query's checkpoint."""

    spark: SparkSession
    path: str

    def last_batch(self) -> int:
        """Return the ID of the last started batch, or -1 if there is none."""
        return max(
            map(int, folders.list_dir(self.spark, f"{self.path}/offsets")), default=-1
        )

    def has_state(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(folders.list_dir(self.spark, f"{self.path}/commits"))

    def mark_after(self, batch_id: int) -> datetime | None:
        """Return the local-time watermark up to which the next batch's rows are late, if any."""
        if batch_id < 0:
            return None
        offsets = self.spark.read.json(
            f"{self.path}/offsets/{batch_id}", "batchWatermarkMs long"
        )
        elapsed = (
            timedelta(milliseconds=offsets.dropna().first()[0]) - _EVENT_TIME_OFFSET
        )
        return datetime.min + elapsed if elapsed >= timedelta() else None

    def state(self) -> DataFrame:
        """Read the state store's `key` and `value` rows as of the last committed batch."""
        return self.spark.read.load(self.path, "statestore")

    def open_rows(self, schema: StructType) -> DataFrame:
        """Return the row that the stream's single `max` aggregate holds for each open group."""
        if not self.has_state():
            return self.spark.range(0).select().to(schema)
        return self.state().select("value.max.*").select(schema.names)


class Delivery:
    """The delivery that a run processes. If the run is interrupted, the next run resumes it."""

    def __init__(self, run: Run) -> None:
        self._run = run
        self._warehouse = run.warehouse
        self._log = delivery_log_table(run.job)
        last_entry = self._warehouse.read(self._log).orderBy(F.desc("delivery")).first()
        self.number = last_entry.delivery + 1 if last_entry else 1
        self.mark = last_entry.next_mark if last_entry else None
        self.checkpoint = self.checkpoint_of("checkpoint")
        self._logged_batch = last_entry.last_batch if last_entry else -1
        self._remembered: int | None = None

    def checkpoint_of(self, stream_name: str) -> Checkpoint:
        """Return the checkpoint of one of the job's streams."""
        path = f"{self._warehouse.root}/_streams/{self._run.job}/{stream_name}"
        return Checkpoint(self._warehouse.spark, path)

    def has_arrived(self) -> bool:
        """Return whether any file has been read since the last completed delivery."""
        return self.checkpoint.last_batch() > self._logged_batch

    def take(
        self,
        incoming: DataFrame,
        results: DataFrame,
        route_batch: Callable[[DataFrame, DataFrame, Column], Outputs],
        late_table: Table,
        should_bypass: Callable[[Column], Column],
    ) -> None:
        """Run the stream from `incoming` to its stateful `results`, and complete the delivery.

        `route_batch` receives a batch of both and its watermark, which may be null. It must send
        the rows dropped by the watermark to `late_table`, each with its count in `copies`.
        `should_bypass` maps a watermark to a predicate for the incoming rows that `route_batch`
        stores. Other incoming rows may be filtered out before routing.
        """

        def build_outputs(batch: DataFrame, batch_id: int) -> Outputs:
            watermark = _watermark_to_column(self.checkpoint.mark_after(batch_id - 1))
            branches = (
                batch.filter(condition).drop("is_result")
                for condition in ("NOT is_result", "is_result")
            )
            return route_batch(*branches, watermark)

        # After a restart, the watermark may advance between the retried batch and a later one.
        if not self.has_arrived():
            incoming = incoming.filter(should_bypass(_watermark_to_column(self.mark)))
        bypass = incoming.withColumn("is_result", F.lit(False))
        combined = (
            results.drop(_EVENT_TIME)
            .withColumn("is_result", F.lit(True))
            .unionByName(bypass)
        )
        self.store_stream(combined, self.checkpoint, build_outputs)
        if self.has_arrived():
            late_rows = self._warehouse.stored(late_table).filter(
                F.col("delivery") == self.number
            )
            late_row_count = late_rows.agg(F.zeroifnull(F.sum("copies"))).first()[0]
            next_watermark = self.checkpoint.mark_after(self.checkpoint.last_batch())
            self.finish(self.checkpoint, next_watermark, late_row_count)

    def store_stream(
        self,
        df: DataFrame,
        checkpoint: Checkpoint,
        build_outputs: Callable[[DataFrame, int], Outputs],
        mode: str = "append",
    ) -> None:
        """Append each batch's outputs idempotently. Only a retried batch reads existing rows."""
        warehouse = self._warehouse
        last_started_id = checkpoint.last_batch()

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            is_retry = batch_id <= last_started_id
            append = (
                partial(warehouse.append_new, unique=True)
                if is_retry
                else warehouse.append
            )
            lineage = {"delivery": F.lit(self.number), "batch_id": F.lit(batch_id)}
            # AQE is off in a stateful stream's session; the union uses the job's session instead.
            with cached(
                union_by_name([warehouse.spark.range(0).select(), batch])
            ) as emitted:
                if emitted.count():
                    outputs = build_outputs(emitted, batch_id).items()
                    writes = [
                        partial(append, table, rows.withColumns(lineage))
                        for table, rows in outputs
                    ]
                    run_concurrently(warehouse.spark, writes)

        query = run_until_caught_up(df, checkpoint.path, write_batch, mode)
        operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        self._remembered = operators[-1].numRowsTotal if operators else None
        self._run.note(
            dropped_by_watermark=sum(op.numRowsDroppedByWatermark for op in operators)
        )

    def finish(
        self,
        state_checkpoint: Checkpoint,
        next_watermark: datetime | None,
        late_row_count: int = 0,
    ) -> None:
        """Record the delivery in the job's log. Call this after all its rows are written."""
        state_row_count = self._remembered
        if state_row_count is None:
            state_row_count = (
                state_checkpoint.state().count() if state_checkpoint.has_state() else 0
            )
        last_batch = self.checkpoint.last_batch()
        entry = (
            self.number,
            self.mark,
            next_watermark,
            late_row_count,
            state_row_count,
            last_batch,
        )
        row = constant_rows(self._warehouse.spark, self._log.columns, [entry])
        self._warehouse.append(self._log, row)
        self._run.note(**dict(zip(self._log.schema.names, entry, strict=True)))

    def closed_in(self, date_col: str) -> Column:
        """Return the delivery that first moved the watermark past a date, or null if still open."""
        by_day = self._warehouse.read(self._log).groupBy(to_local_date("next_mark"))
        first_deliveries = by_day.agg(F.min("delivery")).collect()
        cutoffs = constant_array("open_from date, delivery int", first_deliveries)
        later_cutoffs = F.filter(
            cutoffs, lambda cutoff: cutoff["open_from"] > F.col(date_col)
        )
        return F.array_min(later_cutoffs["delivery"])


def _watermark_to_column(watermark: datetime | None) -> Column:
    return (
        timestamp_ntz_lit(watermark) if watermark else F.lit(None).cast("timestamp_ntz")
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as `copies`."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))
