"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder that holds the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``
table sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tunestar.session import prepare

TABLES = ["song_records", "log_events", "event_csv", "log_lines"]


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the sf0.001 / sf0.01 / odd table sets", 2)
    return root


def table_set(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tunestar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tunestar-tests-"))
    prepare(session)
    yield session


@pytest.fixture(scope="session")
def small():
    return table_set("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return table_set("odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tunestar-run-")
