"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from contextlib import chdir
from pathlib import Path

import pytest

from lendlake.session import get_session
from tests.awkward import generate_edge_case_tables
from tests.support import as_if_large, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST and a half-hour UTC offset expose any result that depends on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Start Spark outside the repo so that Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = get_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Path:
    """Sample tables with 20,000 loans."""
    return _get_data_folder() / "sf0.01"


@pytest.fixture(scope="session")
def large_sample() -> Path:
    """Sample tables with 200,000 loans."""
    return _get_data_folder() / "sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Small edge-case tables with many nulls, boundary values and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Factory that writes the given tables, leaves the rest empty, and returns the directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def large(spark):
    """Force small tables through the code paths meant for very large ones."""
    with as_if_large(spark):
        yield


def _get_data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]).absolute()
