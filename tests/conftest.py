"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest

from salesmart.session import build_session
from tests import datasets
from tests.support import LARGE_DATA_CONF, overridden, write_tables


def sample_tables(scale_factor):
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(data_dir, scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "salesmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Directory with about 50,000 sales, including realistic patterns and data quality issues."""
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory with about 500,000 sales, enough for model evaluation."""
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(datasets.make_edge_case_tables(), []),
    )
