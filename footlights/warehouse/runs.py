"""Job run logging: each run appends one record with its status, row count and metrics."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footlights.functions.times import timestamp_ntz_lit
from footlights.operators.frames import constant_rows
from footlights.session import cached, scratch_dir
from footlights.sources.landing import SCHEMAS
from footlights.warehouse.store import Warehouse
from footlights.warehouse.tables import Table, by_value

log = logging.getLogger(__name__)

# Run logs contain both spellings of each status; jobs in this project write the first.
SUCCESS_STATUSES = ("success", "ok")
FAILURE_STATUSES = ("error", "failed")

JOB_RUNS = Table("job_runs", SCHEMAS["job_runs"], by_value("job"), key=("run_id",))


class Run:
    """Context for a single job run: its warehouse, cached DataFrames and metrics."""

    def __init__(
        self, job: str, warehouse: Warehouse, now: datetime, caches: ExitStack
    ) -> None:
        self.job = job
        self.warehouse = warehouse
        self.now = now
        self.metrics: dict[str, object] = {}
        self.failure: str | None = None
        self._caches = caches
        self._rejects: dict[str, tuple[Observation, DataFrame]] = {}
        self._started = time.monotonic()

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the run ends."""
        return self._caches.enter_context(cached(df))

    def note(self, **metrics: object) -> None:
        """Log metrics and add them to the run record."""
        self.metrics.update(metrics)
        log.info("%s: %s", self.job, metrics)

    def fail(self, message: str) -> None:
        """Mark the run as failed without aborting it."""
        self.failure = message
        log.error("%s: %s", self.job, message)

    def accepted(self, df: DataFrame, metric_name: str) -> DataFrame:
        """Return the rows where `accepted` is true. The caller must write the result.

        An observation counts the rejected rows under `metric_name`, avoiding an extra scan.
        """
        observation = Observation()
        self._rejects[metric_name] = (observation, df.filter("NOT accepted"))
        return df.observe(
            observation, F.expr("count_if(NOT accepted) AS rejects")
        ).filter("accepted")

    def count_rejects(self) -> None:
        """Add the counts of rows rejected by `accepted` to the run's metrics."""
        for metric_name, (observation, rejected_df) in self._rejects.items():
            try:
                rejected_count = observation.get["rejects"]
            except Py4JJavaError:
                # Spark prunes empty stages from the plan, along with their observed metrics.
                rejected_count = rejected_df.count()
            self.note(**{metric_name: rejected_count})

    def last_success(self) -> datetime | None:
        """Return the start time of this job's last successful run before `now`, or None."""
        prior_runs_df = self.warehouse.read(JOB_RUNS).filter(
            (F.col("job") == self.job)
            & F.col("status").isin(*SUCCESS_STATUSES)
            & (F.col("started_at") < timestamp_ntz_lit(self.now))
        )
        return prior_runs_df.select(F.max("started_at")).first()[0]

    def is_overtaken(self) -> bool:
        """Return whether this run is a backfill, i.e. the job has already run for a later time."""
        is_later = (F.col("job") == self.job) & (
            F.col("started_at") > timestamp_ntz_lit(self.now)
        )
        return not self.warehouse.read(JOB_RUNS).filter(is_later).isEmpty()

    def record(self) -> None:
        """Append the run to the run log."""
        elapsed = timedelta(seconds=time.monotonic() - self._started)
        rows_written = self.warehouse.rows_written
        metrics = {
            "duration": int(elapsed.total_seconds()),
            "written": rows_written,
            **self.metrics,
        }
        record = (
            str(uuid.uuid4()),
            self.job,
            self.now,
            self.now + elapsed,
            FAILURE_STATUSES[0] if self.failure else SUCCESS_STATUSES[0],
            rows_written.total(),
            self.failure or "",
            json.dumps(metrics, ensure_ascii=False, default=str),
        )
        run_df = JOB_RUNS.as_stored(
            constant_rows(self.warehouse.spark, JOB_RUNS.columns, [record])
        )
        # Write directly to the job's partition so that different jobs can commit concurrently.
        partition_path = f"{self.warehouse.path(JOB_RUNS)}/job={self.job}"
        run_df.drop("job").write.mode("append").parquet(partition_path)


@contextmanager
def job_run(
    job: str, spark: SparkSession, output_dir: str | None, now: datetime
) -> Iterator[Run]:
    """Run a block as the named job and record the run, whether it succeeds or raises.

    Without `output_dir`, the job writes to a new warehouse under the shared checkpoint directory.
    """
    with ExitStack() as caches:
        run = Run(
            job, Warehouse(spark, output_dir or scratch_dir(spark, job)), now, caches
        )
        try:
            yield run
            run.count_rejects()
        except Exception as error:
            run.failure = f"{type(error).__name__}: {error}"
            try:
                run.record()
            except Exception:
                log.exception("%s: the failed run could not be recorded", job)
            raise
        run.record()
