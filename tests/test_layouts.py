"""Tests that table storage layouts limit the data each job reads and shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from tests.event_log import measured
from tests.support import append, at, make_journal_row, append_rows, key, rows
from tidemark.plans import history, replicas
from tidemark.sources.store import Store
from tidemark.sources.tables import ENTITIES, ITEM_LOG, JOURNAL, VERSION_LOG


def _create_range_df(spark, start: int, end: int, value: int = 0):
    return spark.range(start, end).withColumn("value", F.lit(value))


@pytest.mark.parametrize("refresh", [False, True])
def test_bucketed_replica_is_not_shuffled(spark, store, as_if_large, refresh):
    table = replicas.create_replica(
        store, "copy", _create_range_df(spark, 0, 5_000), keys=["id"]
    )
    append_rows(
        store,
        JOURNAL,
        [
            make_journal_row(n, version)
            for version in (1, 2)
            for n in range(4_990, 5_010)
        ],
    )
    for version in (1, 2):
        store = Store(spark, store.root)
        incoming = _create_range_df(spark, 4_990, 5_010, version)
        with measured(spark) as metrics:
            if refresh:
                replicas.refresh_replica(store, table, 1, incoming, ["id"], version)
            else:
                replicas.merge_rows(store, table, incoming, ["id"], ["value"])
        assert metrics.shuffled_rows <= (200 if refresh else 20)
    assert rows(store.read(table)) == [(n, 2 * (n >= 4_990)) for n in range(5_010)]
    assert (
        len(store.read(table).inputFiles()) <= 16 and spark.catalog.listTables() == []
    )


@pytest.mark.parametrize("partitions", ["3", "20"])
def test_bucketing_is_independent_of_session_shuffle_partitions(
    spark, store, partitions
):
    table = replicas.create_replica(
        store, "copy", _create_range_df(spark, 0, 100), keys=["id"]
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", partitions)
    other_store = Store(other_session, store.root)
    replicas.merge_rows(
        other_store,
        table,
        _create_range_df(other_session, 50, 150, 1),
        ["id"],
        ["value"],
    )
    replicas.merge_rows(
        store, table, _create_range_df(spark, 100, 200, 2), ["id"], ["value"]
    )
    assert rows(store.read(table)) == [(n, min(n // 50, 2)) for n in range(200)]


def test_history_update_shuffles_only_new_export(spark, store):
    def create_export(snapshot_no: int, row_count: int):
        metadata_cols = {
            "snapshot_no": F.lit(snapshot_no),
            "taken_at": F.lit(at(snapshot_no)).cast("timestamp_ntz"),
        }
        return _create_range_df(spark, 0, row_count).withColumns(
            metadata_cols | {"id": F.nullif("id", F.lit(0))}
        )

    history.apply_export(store, create_export(1, 5_000), ["id"])
    with measured(spark) as metrics:
        history.apply_export(store, create_export(2, 10), ["id"])
    assert metrics.shuffled_rows < 100
    periods = history.read_history(store, create_export(2, 0))
    assert rows(periods.groupBy("ended_by").count()) == [(None, 10), ("D", 4_990)]
