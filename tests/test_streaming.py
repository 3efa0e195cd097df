"""Tests that streams apply each micro-batch exactly once across failures and restarts."""

import re
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.event_log import measured
from tests.support import (
    append,
    at,
    make_journal_row,
    error_counts,
    fail_on_write,
    create_df,
    key,
    explain_plan,
    register_tables,
    make_envelope,
    rows,
)
from tidemark.errors import Problem
from tidemark.plans.bookkeeping import all_or_nothing, committed_items
from tidemark.sources.store import Store
from tidemark.sources.tables import (
    ENTITIES,
    ENVELOPES,
    ITEM_LOG,
    JOURNAL,
    REGISTRY_TABLES,
    SNAPSHOTS,
    VERSION_LOG,
)
from tidemark.streaming import extraction, feeds, releases, runner, snapshots
from tidemark.streaming.live_tables import MergeOnReadTable
from tidemark.streaming.replay import Recording, replay


def _create_recording(spark, table, *batches):
    column_names = table.schema.names
    records = [
        (row if isinstance(row, dict) else dict(zip(column_names, row)))
        | {"batch": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    return Recording(
        table, create_df(spark, f"{table.ddl}, batch int", records), F.col("batch")
    )


def _fail_before_checkpoint_commit(monkeypatch, start_query, source):
    """Apply the first batch, then fail before the checkpoint commit so Spark replays it."""

    @contextmanager
    def commit_then_fail(store, name):
        with all_or_nothing(store, name):
            yield
        raise OSError("Connection lost")

    source.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "all_or_nothing", commit_then_fail)
        start_query(source.stream).awaitTermination()


def _collect_batch_metrics(store, start_query, *sources, **options):
    """Feed batches to a running query and return per-batch metrics and Spark progress updates."""
    streams = (source.stream for source in sources)
    query = start_query(store, *streams, {"processingTime": "0 seconds"}, **options)
    batch_metrics = []
    try:
        for batch_id in sorted(sources[0].batches):
            with measured(store.spark) as metrics:
                for source in sources:
                    last_applied = store.position(f"stream/{start_query.__name__}")
                    source.deliver(batch_id)
                    while (
                        store.position(f"stream/{start_query.__name__}") == last_applied
                    ):
                        query.processAllAvailable()
            batch_metrics.append(metrics)
        return batch_metrics, [
            batch for batch in query.recentProgress if batch.numInputRows
        ]
    finally:
        query.stop()


def _assert_constant_workload(batch_metrics, settled_after, slack=0):
    """Assert that rows read and shuffled stop growing after ``settled_after`` batches.

    Cached partitions count as rows read; ``slack`` allows for their varying number.
    """
    for metric_name in ("read_rows", "shuffled_rows"):
        values = [getattr(batch, metric_name) for batch in batch_metrics]
        assert (
            0 < max(values[settled_after:]) <= max(values[:settled_after]) + slack
        ), values


def _commit_sizes(store):
    """Return the length of each commit file, with every number normalized to one digit."""
    commits = sorted(Path(store.root, "commits").glob("*.json"))
    return [len(re.sub(r"\d+", "0", path.read_text())) for path in commits]


def test_replayed_batch_is_extracted_exactly_once(spark, store, monkeypatch):
    register_tables(store, 1)
    journal = _create_recording(
        spark,
        JOURNAL,
        [
            make_journal_row("a", 5, "I"),
            make_journal_row("a", 6),
            make_journal_row(None, 7),
        ],
        [
            make_journal_row("a", 8),
            make_journal_row("late", 6),
            make_journal_row("a", 1, entity=77),
        ],
    )
    start_query = partial(extraction.stream_extract, store)
    _fail_before_checkpoint_commit(monkeypatch, start_query, journal)
    journal.deliver(1)
    start_query(journal.stream).awaitTermination()

    assert rows(committed_items(store), "version", "operation") == [(6, "I"), (8, "U")]
    assert rows(store.read(VERSION_LOG), "mark_before", "version") == [(0, 6), (6, 8)]
    assert error_counts(store) == {
        Problem.MISSING_KEY.number: 1,
        Problem.LATE_CHANGE.number: 1,
    }


def test_batch_with_only_late_changes_logs_one_empty_run(spark, store):
    register_tables(store, 1, 2)
    late_changes = [
        make_journal_row("b", 2, landed=7),
        make_journal_row("c", 3, landed=9),
        make_journal_row("c", 3, landed=9),
    ]
    journal = _create_recording(
        spark, JOURNAL, [make_journal_row("a", 5, landed=1)], late_changes
    )
    replay(partial(extraction.stream_extract, store), journal)
    runs = store.read(VERSION_LOG)
    assert rows(
        runs, "entity_id", "mark_before", "version", "change_count", "landed_until"
    ) == [
        (1, 0, 5, 1, at(1)),
        (1, 5, None, 0, at(9)),
    ]


def test_extraction_batch_workload_is_independent_of_log_size(spark, store):
    register_tables(store, 1)
    batches = (
        [make_journal_row("a", version), make_journal_row(None, version)]
        for version in range(1, 9)
    )
    journal = _create_recording(spark, JOURNAL, *batches)
    batch_metrics, _ = _collect_batch_metrics(store, extraction.stream_extract, journal)
    _assert_constant_workload(batch_metrics, settled_after=3)
    assert len(set(_commit_sizes(store)[-7:])) == 1
    assert rows(store.read(VERSION_LOG), "mark_before", "version") == [
        (n, n + 1) for n in range(8)
    ]


def test_batch_items_share_run_range_partition(spark, store):
    ids = spark.range(1, 20_001).toDF("entity_id")
    store.append(ENTITIES, ids.withColumn("active", F.lit(True)))
    changes = ids.crossJoin(
        create_df(spark, JOURNAL, [make_journal_row("a", 1)]).drop("entity_id")
    )
    replay(
        partial(extraction.stream_extract, store), Recording(JOURNAL, changes, F.lit(0))
    )
    assert rows(store.read(ITEM_LOG).groupBy("run_range").count()) == [(0, 20_000)]


def test_out_of_order_envelopes_do_not_rescan_earlier_batches(spark, store):
    batches = (
        [make_envelope(n) for n in (*range(batch_id, 200, 8), 999)]
        for batch_id in range(8)
    )
    envelopes = _create_recording(spark, ENVELOPES, *batches)
    batch_metrics, _ = _collect_batch_metrics(
        store, extraction.stream_envelopes, envelopes
    )
    _assert_constant_workload(batch_metrics, settled_after=1, slack=10)
    assert rows(store.read(ITEM_LOG), "version") == [(n,) for n in (*range(200), 999)]
    assert len(set(_commit_sizes(store))) == 1


def test_partially_failed_batch_is_retried_on_restart(spark, store, monkeypatch):
    register_tables(store, 1)
    journal = _create_recording(spark, JOURNAL, [make_journal_row("a", 5)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_on_write(patch, store, VERSION_LOG)
        replay(partial(extraction.stream_extract, store), journal)
    assert store.is_blank(ITEM_LOG)
    extraction.stream_extract(store, journal.stream).awaitTermination()
    assert rows(store.read(ITEM_LOG), "version") == [(5,)]


def test_lost_checkpoint_fails_stream_instead_of_skipping_rows(spark, store):
    store.set_position("stream/stream_late_changes", 7)
    journal = _create_recording(spark, JOURNAL, [make_journal_row("a", 5)])
    with pytest.raises(StreamingQueryException, match="older than its store"):
        replay(partial(feeds.stream_late_changes, store), journal)


def test_net_state_handles_replayed_batch_and_out_of_order_changes(
    spark, store, monkeypatch
):
    journal = _create_recording(
        spark,
        JOURNAL,
        [make_journal_row("a", 9, context=b"new")],
        [make_journal_row("a", 2, "I", context=b"old")],
    )
    start_query = partial(feeds.stream_net_state, store)
    _fail_before_checkpoint_commit(monkeypatch, start_query, journal)
    assert rows(feeds.NET_STATE.read(store)) == [(1, key("a"), 9, 9, "U", b"new")]
    journal.deliver(1)
    start_query(journal.stream).awaitTermination()
    assert rows(feeds.NET_STATE.read(store)) == [(1, key("a"), 2, 9, "I", b"new")]


def test_hourly_counts_are_current_after_every_batch(spark, store):
    insert_row = make_journal_row("a", 1, "I", hour=0.9)
    journal = _create_recording(
        spark,
        JOURNAL,
        [insert_row],
        [insert_row, make_journal_row("b", 2, hour=0.5, landed=30)],
        [insert_row],
    )
    for batch_id, counts in enumerate([(1, 0, 0, 1), (1, 1, 0, 2), (1, 1, 0, 2)]):
        journal.deliver(batch_id)
        feeds.stream_hourly_volume(store, journal.stream).awaitTermination()
        assert rows(feeds.HOURLY_VOLUME.read(store)) == [(1, at(0), *counts)]


@pytest.mark.parametrize(
    "start", [feeds.stream_hourly_volume, feeds.stream_tracked_feed]
)
def test_out_of_order_batch_workload_does_not_grow(spark, store, monkeypatch, start):
    register_tables(store, 1)
    batches = [
        [
            make_journal_row(n, 1),
            make_journal_row(n, 2, hour=99),
            make_journal_row("repeat", 1),
        ]
        for n in range(10)
    ]
    journal = _create_recording(spark, JOURNAL, *batches)
    tables_read = set()
    original_read = Store.read_batches
    monkeypatch.setattr(
        Store,
        "read_batches",
        lambda self, table: tables_read.add(table) or original_read(self, table),
    )
    batch_metrics, progress = _collect_batch_metrics(store, start, journal)
    shuffled_rows = [batch.shuffled_rows for batch in batch_metrics]
    assert 0 < max(shuffled_rows[2:]) <= max(shuffled_rows[:2])
    assert tables_read <= set(REGISTRY_TABLES)
    assert [batch.stateOperators[-1].numRowsUpdated for batch in progress[:9]] == [
        3
    ] + [2] * 8


def test_read_feed_filters_by_authority(spark, store):
    register_tables(store, 1)
    journal = _create_recording(
        spark,
        JOURNAL,
        [make_journal_row("a", 2), make_journal_row("b", 0)],
        [make_journal_row("a", 2), make_journal_row("a", 1)],
    )
    replay(partial(feeds.stream_tracked_feed, store), journal)
    assert rows(feeds.read_feed(store, 1), "version") == [(1,), (2,)]
    assert rows(feeds.read_feed(store, 1 + feeds.FEED_BUCKETS)) == []
    assert "PartitionFilters: [isnotnull(authority_bucket" in explain_plan(
        feeds.read_feed(store, 1)
    )
    assert error_counts(store) == {Problem.INVALID_VERSION.number: 1}


@pytest.mark.parametrize("patience", [0, 4])
def test_items_and_runs_are_matched_in_either_arrival_order(
    spark, store, monkeypatch, patience
):
    items = _create_recording(
        spark, ITEM_LOG, [(1, 10), (2, 20), (3, 99)], [], [(4, 10), (5, 30)]
    )
    runs = _create_recording(
        spark, VERSION_LOG, [(10, 1)], [(20, 1), (30, 1)], [(20, 1)]
    )
    start_query = partial(
        releases.stream_committed_items, store, runs=runs.stream, patience=patience
    )
    runs.deliver(0)
    _fail_before_checkpoint_commit(monkeypatch, start_query, items)
    assert rows(store.read(releases.RELEASED_ITEMS), "item_id") == [(1,)]
    for batch_id, expected_ids in enumerate([[1, 2], [1, 2, 4, 5]], 1):
        items.deliver(batch_id)
        runs.deliver(batch_id)
        start_query(items.stream).awaitTermination()
        assert rows(store.read(releases.RELEASED_ITEMS), "item_id") == [
            (n,) for n in expected_ids
        ]
    assert rows(releases.read_unreleased_items(store), "item_id", "overdue") == [
        (3, patience == 0)
    ]


def test_releasing_items_does_not_shuffle_stored_runs_or_pending_items(spark, store):
    run_ids = [range(batch_id, 200, 10) for batch_id in range(10)]
    runs = _create_recording(
        spark, VERSION_LOG, *([(run, 1) for run in ids] for ids in run_ids)
    )
    # Each item batch spans the full run ID range, and half of its items have no matching run.
    item_batches = (
        [(n, n) for run in ids for n in (run, run + 1000)] for ids in run_ids[::-1]
    )
    items = _create_recording(spark, ITEM_LOG, *item_batches)
    batch_metrics, _ = _collect_batch_metrics(
        store, releases.stream_committed_items, items, runs
    )
    rows_per_batch = 20 + 40
    assert max(batch.shuffled_rows for batch in batch_metrics) <= rows_per_batch
    assert rows(store.read(releases.RELEASED_ITEMS), "item_id") == [
        (n,) for n in range(200)
    ]
    assert rows(releases.read_unreleased_items(store), "item_id") == [
        (n,) for n in range(1000, 1200)
    ]


def test_old_runs_and_items_from_crashed_runs_are_not_rescanned(spark, store):
    # Every other run has crashed.
    run_ids = [range(first_id, first_id + 40) for first_id in range(0, 320, 40)]
    runs = _create_recording(
        spark, VERSION_LOG, *([(run, 1) for run in ids[::2]] for ids in run_ids)
    )
    items = _create_recording(
        spark, ITEM_LOG, *([(run, run) for run in ids] for ids in run_ids)
    )
    batch_metrics, _ = _collect_batch_metrics(
        store, releases.stream_committed_items, items, runs, patience=2
    )
    _assert_constant_workload(batch_metrics, settled_after=3, slack=10)
    assert rows(store.read(releases.RELEASED_ITEMS), "item_id") == [
        (n,) for n in range(0, 320, 2)
    ]
    assert len(set(_commit_sizes(store)[-8:])) == 1


def test_snapshots_in_same_batch_are_upserted_in_order(spark, store):
    def make_bin_row(snapshot_no, sku):
        return (
            snapshot_no,
            at(snapshot_no),
            snapshot_no,
            1,
            sku,
            f"code {snapshot_no}",
            snapshot_no,
        )

    exports = _create_recording(
        spark,
        SNAPSHOTS,
        [make_bin_row(3, "a"), make_bin_row(1, "a"), make_bin_row(2, "b")],
    )
    bins = snapshots.build_upsert_table("bins", exports.stream)
    replay(
        partial(
            snapshots.stream_snapshot_upsert,
            store,
            bins,
            keys=["sku"],
            update_cols=["quantity"],
        ),
        exports,
    )
    assert rows(
        store.read(bins), "sku", "barcode", "quantity", "last_snapshot", "active"
    ) == [
        ("a", "code 1", 3, 3, True),
        ("b", "code 2", 2, 2, False),
    ]


def test_merge_on_read_compaction_preserves_data(spark, store):
    table = MergeOnReadTable("live", "id int, value int", ("id",), compact_every=2)
    expected = {}
    for i, value in enumerate([1, 2, None, 4, 5]):
        expected[i % 2] = value
        table.update(store, create_df(spark, table.ddl, [(i % 2, value)]))
        assert dict(rows(table.read(store))) == expected
        assert len(store.batches(table.revisions)) <= 2
