"""Test helpers for inspecting results and running the reference SQL queries in DuckDB."""

from __future__ import annotations

import io
import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import footlights
from footlights.sources.landing import SCHEMAS
from footlights.warehouse import JOB_RUNS, Table, Warehouse

SQL_FILES = {
    path.stem: path for path in Path(footlights.__file__).parent.rglob("*.sql")
}


class Definitions:
    """In-process DuckDB database with a view per landing table and a table per reference query."""

    def __init__(self, input_dir: str) -> None:
        self.db = duckdb.connect()
        self._built: set[str] = set()
        for table in SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self.db.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        self.db.execute(SQL_FILES["reading_values"].read_text(encoding="utf-8"))

    def result(self, name: str) -> duckdb.DuckDBPyRelation:
        """Return the result of a reference query, materializing its dependencies first."""
        if name not in self._built:
            sql = SQL_FILES[name].read_text(encoding="utf-8")
            for dependency in set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)) & set(
                SQL_FILES
            ):
                self.result(dependency)
            self.db.execute(f"CREATE TABLE {name} AS {sql}")
            self._built.add(name)
        return self.db.table(name)

    def assert_matches(self, df: DataFrame, name: str) -> None:
        """Assert that a DataFrame has the same schema and rows as a reference query."""
        expected = self.result(name)
        schema = from_arrow_schema(
            expected.to_arrow_table().schema, prefer_timestamp_ntz=True
        )
        assert df.schema.simpleString() == schema.simpleString()
        assert_same_rows(df.collect(), expected.fetchall())


@contextmanager
def computed_ahead(
    work: Mapping[str, Callable[[], DataFrame]],
) -> Iterator[dict[str, Future]]:
    """Precompute small queries concurrently, since a single query leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            name: pool.submit(lambda run: run().checkpoint(), run)
            for name, run in work.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_params(request: pytest.FixtureRequest, parameter: str) -> list[str]:
    """Return a parameter's distinct values across the module's selected tests, in run order."""
    tests = [item for item in request.session.items if item.module is request.module]
    values = (
        item.callspec.params.get(parameter)
        for item in tests
        if hasattr(item, "callspec")
    )
    return list(dict.fromkeys(filter(None, values)))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted query plan, which lists each scan's filters and columns in full."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_last_run(spark: SparkSession, output: str) -> dict:
    """Return the latest run log record with its metrics merged in as top-level fields."""
    record = (
        Warehouse(spark, output)
        .read(JOB_RUNS)
        .orderBy("started_at", "finished_at")
        .tail(1)[0]
    )
    return record.asDict() | json.loads(record.metrics)


def list_parquet_files(directory: str) -> set[Path]:
    """List Parquet files recursively. Rewritten data always gets new file names."""
    return set(Path(directory).rglob("*.parquet"))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal regardless of order, with a rounding tolerance for floats only."""

    def get_sort_key(row: Sequence) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return type(a) is type(b) and a == b

    actual = sorted(actual, key=get_sort_key)
    expected = sorted(expected, key=get_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def stopping_at(table: Table, write_no: int = 1) -> Iterator[None]:
    """Inject a failure just before the n-th write to a table and assert that the block raises."""
    original_write = Warehouse._write
    write_counter = count(1)

    def write_or_fail(warehouse: Warehouse, target: Table, *args: object) -> object:
        if target.name == table.name and next(write_counter) == write_no:
            raise RuntimeError("stopped by the test")
        return original_write(warehouse, target, *args)

    with patch.object(Warehouse, "_write", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def brute_force_groups(memberships: Iterable[tuple]) -> dict:
    """Map each node to the minimum node in its connected component, linking on shared IDs."""
    components, first_node_by_id = {}, {}
    for node, identifier in memberships:
        neighbour = first_node_by_id.setdefault(identifier, node)
        merged = components.setdefault(node, {node}) | components[neighbour]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
