"""Shared fixtures for the Spark session and market data captures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tests.support import start_session, write_capture


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_capture() -> str:
    """A sample capture with three days of exchange feed data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_capture(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small capture of edge cases: ties, nulls, duplicates and boundary timestamps."""
    return write_capture(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture(scope="session")
def empty_capture(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A capture with a product list but no feed data."""
    return write_capture(tmp_path_factory.mktemp("empty"), products=odd_data.products())
