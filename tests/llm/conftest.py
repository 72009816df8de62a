"""Shared fixtures for the training-data operator tests."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import edge_case_rows
from tests.support import assert_same_rows


@pytest.fixture(params=["odd", "empty"])
def edge_rows(request: pytest.FixtureRequest) -> list[tuple]:
    return edge_case_rows() if request.param == "odd" else []


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def assert_matches_sql(corpus_dir: str) -> Callable[[DataFrame, str], None]:
    def assert_matches(actual_df: DataFrame, query_name: str) -> None:
        conn = duckdb.connect()
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(
            (files("footlights.llm") / f"{query_name}.sql").read_text("utf-8")
        )
        assert_same_rows(
            actual_df.select(expected.columns).collect(), expected.fetchall()
        )

    return assert_matches
