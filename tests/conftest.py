"""Shared fixtures for the test suite."""

import os
from pathlib import Path

import pytest

from kerbflow.jobs.outputs import OutputFolder
from kerbflow.runtime import create_session_builder


@pytest.fixture(scope="session")
def spark():
    session = (
        create_session_builder("kerbflow-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        # A half-hour offset with daylight saving exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "outputs"))


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic query plans on large data."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in options.items():
        spark.conf.set(key, value)
    yield
    for key in options:
        spark.conf.unset(key)
