"""Shared Spark session and test archive fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from raidmeter.scaling import limits
from raidmeter.session import build_session
from tests import odd_archive
from tests.support import write_archive

# Thresholds low enough that a few hundred rows exercise the hot-key and large-table code paths.
TIGHT_LIMITS = {
    limits.BLOCK_LINES.key: 64,
    limits.BLOCK_SECONDS.key: 16,
    limits.TASK_ROWS.key: 20,
    limits.BROADCAST_BYTES.key: 0,
    limits.WHOLE_FILE_BYTES.key: 2_000,
    limits.INLINE_TERMS.key: 2,
    limits.INLINE_IDS.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.maxPartitionBytes": 16_000,
    "spark.sql.files.openCostInBytes": 1_000,
    "spark.sql.shuffle.partitions": 3,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark) -> SparkSession:
    """A session with broadcast joins disabled and thresholds that treat every group as large."""
    session = spark.newSession()
    for key, value in TIGHT_LIMITS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request) -> SparkSession:
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """An archive with about 55,000 events."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """An archive with about 550,000 events."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A small archive consisting mostly of edge cases."""
    return write_archive(tmp_path_factory.mktemp("odd"), **odd_archive.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An archive with empty tables."""
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_dir", "large_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the edge-case and large archives."""
    return request.getfixturevalue(request.param)
