"""Spark session and landing area fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footlights.session import build_session
from tests.inputs import append_landing_rows
from tests.messy_inputs import MessyInputs
from tests.messy_pages import MessyPages


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # A non-UTC, non-local zone with DST: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = MessyInputs(1).tables() | {"raw_pages": MessyPages(1).pages()}
    return append_landing_rows(tmp_path_factory.mktemp("messy"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_landing_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def inputs(spark: SparkSession, tmp_path: Path) -> str:
    """Create a landing area with empty tables for the test to populate."""
    return append_landing_rows(tmp_path / "landing")


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return a warehouse path that does not exist yet."""
    return str(tmp_path / "warehouse")
