"""Command-line interface with one subcommand per job and report, plus `sql` to query reports.

Each subcommand's options are generated from its function's keyword-only parameters.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.catalog import JOBS, REPORTS
from footlights.clock import read_local_time
from footlights.plans.monitoring.alerts import ServiceLevelObjective
from footlights.plans.uploads.sheet_checks import SheetColumn
from footlights.runner import scheduled_job_runner
from footlights.session import build_session
from footlights.views import register_views
from footlights.warehouse.runs import FAILURE_STATUSES

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    str: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": read_local_time, "metavar": "YYYY-MM-DDTHH:MM"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[datetime]: {"nargs": "+", "type": read_local_time},
    Sequence[ServiceLevelObjective]: {
        "nargs": "+",
        "type": ServiceLevelObjective.parse,
        "metavar": "MART:METRIC:N:N",
    },
    Sequence[SheetColumn]: {
        "nargs": "+",
        "type": SheetColumn.parse,
        "metavar": "NAME:TYPE!",
    },
    Mapping[str, Sequence[str]]: {"type": json.loads, "metavar": "JSON"},
}
_ARGPARSE_KWARGS_BY_TYPE |= {
    hint | None: kwargs for hint, kwargs in _ARGPARSE_KWARGS_BY_TYPE.items()
}


def _run_sql(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    query: str,
    now: datetime,
) -> DataFrame:
    """Run a Spark SQL query that can reference reports as tables."""
    referenced_reports = REPORTS.keys() & set(re.findall(r"\w+", query))
    register_views(spark, referenced_reports, input_dir, warehouse_dir, now)
    return spark.sql(query)


_COMMANDS = {"run": scheduled_job_runner, "sql": _run_sql, **JOBS, **REPORTS}


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(function).parameters
    hints = typing.get_type_hints(function)
    parser.add_argument(
        "--input", dest="input_dir", required=True, help="the landing area"
    )
    if "output_dir" in parameters:
        parser.add_argument(
            "--warehouse", dest="output_dir", required=True, help="where to write"
        )
    elif "warehouse_dir" in parameters:
        parser.add_argument(
            "--warehouse", dest="warehouse_dir", help="read its stored tables"
        )
    for name, parameter in parameters.items():
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and hints[name] in _ARGPARSE_KWARGS_BY_TYPE
        ):
            # The scheduler must pass --now explicitly; a default would silently become stale.
            required = name == "now" or parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_ARGPARSE_KWARGS_BY_TYPE[hints[name]],
            )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--save", help="write the whole result as Parquet into this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="or print this many rows of it"
    )
    parser.add_argument(
        "--fail-if", metavar="SQL", help="exit with 1 if a result row meets this"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="footlights", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Jobs output a run record and exit 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    master = options.pop("master")
    save_path = options.pop("save")
    max_rows = options.pop("show")
    fail_if = options.pop("fail_if")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footlights").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master)

    # Route single jobs through the runner too, so that a failure triggers an alert.
    if name in JOBS and not options.get("dry_run"):
        runner_options = {
            key: options.pop(key) for key in ("input_dir", "output_dir", "now")
        }
        name, options = "run", {
            **runner_options,
            "jobs": [name],
            "options": {name: options},
        }
    result_df = _COMMANDS[name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(max_rows, truncate=60)
    failure_condition = F.expr(fail_if or "false")
    if name == "run":
        failure_condition |= F.col("status").isin(*FAILURE_STATUSES)
    return int(not result_df.filter(failure_condition).isEmpty())
