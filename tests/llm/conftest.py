"""Fixtures that exercise the large-data code paths on small tables."""

import pytest


@pytest.fixture
def tiny_batches(spark):
    """Use many partitions and small Arrow batches, so that groups of rows span their boundaries."""
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name in conf:
        spark.conf.unset(name)
