"""Shared fixtures for the Spark session and the input data directories."""

import os

import pytest

from tests import odd_fleet
from tests.support import LARGE_DATA_CONF
from tidemark.session import build_session
from tidemark.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # A time zone with daylight saving exposes accidental timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
            # The optimising JIT compiler is not worth its overhead on tiny tables.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Without its native library, Hadoop starts a process for every file and checksum file.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample fleet dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to a dataset one tenth the size of the sample fleet."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, spark):
    """Write a small synthetic fleet dataset with many edge cases and return its path."""
    folder = tmp_path_factory.mktemp("odd_fleet")
    odd_fleet.write(folder, seed=1)
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store."""
    return Store(spark, tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: disable broadcasts and treat small groups as hot keys."""
    for name, value in LARGE_DATA_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_CONF:
        spark.conf.unset(name)


@pytest.fixture
def unmerged_partitions(spark):
    """Disable adaptive coalescing of shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the default and the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["sample", "odd"])
def fleet_dir(request):
    """Use the sample fleet on default code paths and the edge-case fleet on large-data paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
