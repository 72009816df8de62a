"""Warehouse table definitions, read and write operations, and the job run log."""

from footlights.warehouse.runs import JOB_RUNS, Run, job_run
from footlights.warehouse.store import Warehouse
from footlights.warehouse.tables import (
    DELETED,
    Table,
    by_day,
    by_hash,
    by_id_block,
    by_load_day,
    by_month,
    by_value,
)

__all__ = [
    "DELETED",
    "JOB_RUNS",
    "Run",
    "Table",
    "Warehouse",
    "by_day",
    "by_hash",
    "by_id_block",
    "by_load_day",
    "by_month",
    "by_value",
    "job_run",
]
