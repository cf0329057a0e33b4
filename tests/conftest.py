"""Shared fixtures for the Spark session and input table directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_learnable_series
from tests.support import write_raw_csv_files, write_table
from timepoint import schemas
from timepoint.session import get_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with task retries that exposes time zone dependencies and accidental cross joins."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = get_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins so small tables behave like large ones."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory for scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the sample data directory for scale factor 0.1, for tests that need many rows or series."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables with nulls, duplicates, hot keys and malformed text."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic series with a learnable pattern, mixed with empty, short, constant and duplicate series."""
    folder = tmp_path_factory.mktemp("learnable")
    write_learnable_series(folder)
    return str(folder)


@pytest.fixture(scope="session")
def delivered_files(
    awkward_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> tuple[str, dict[str, str]]:
    """Write the edge-case CSV lines to files; return the directory and each period's file name."""
    folder = tmp_path_factory.mktemp("deliveries")
    return str(folder), write_raw_csv_files(awkward_dir, folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty table for each input schema."""
    folder = tmp_path_factory.mktemp("empty")
    for name in schemas.TABLE_SCHEMAS:
        write_table(folder, name, [])
    return str(folder)
