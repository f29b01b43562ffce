"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from gustline.session import build_session
from tests.odd_fleet import write_sample_with_edge_case_stations


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # A large, fractional-hour UTC offset exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory with the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_fleet(samples, tmp_path_factory) -> str:
    """Return a data directory with a sample fleet that includes edge-case stations."""
    data_dir = tmp_path_factory.mktemp("odd-fleet")
    write_sample_with_edge_case_stations(samples / "sf0.01", data_dir)
    return str(data_dir)
