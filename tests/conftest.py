"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from fitloom.session import build_session
from tests import odd_rows
from tests.support import read_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a local session that retries a failed task once, to mimic a cluster."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "FATAL",
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with build_session("local[*,2]", spark_conf) as session:
        yield session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """Return a data directory containing the sf0.01 tables plus synthetic edge-case rows."""
    tables = {
        name: read_rows(data_root / "sf0.01", name) + rows
        for name, rows in odd_rows.TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
