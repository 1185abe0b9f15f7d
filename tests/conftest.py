"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablewise.operators.joins import BROADCAST_LIMIT_SETTING
from tablewise.operators.running import MIN_CHUNK_ROWS_SETTING
from tablewise.session import build_session, overridden
from tablewise.sources.tables import create_scratch_schema
from tests.awkward_data import write_edge_case_tables

# Force small inputs through the code paths intended for large and skewed data.
LARGE_DATA_SETTINGS = {MIN_CHUNK_ROWS_SETTING: "2", BROADCAST_LIMIT_SETTING: "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=9)
    return str(output_dir)


@pytest.fixture
def schema(spark: SparkSession) -> str:
    return create_scratch_schema(spark, "test")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield
