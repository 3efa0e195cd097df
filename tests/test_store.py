"""Tests that the store commits writes atomically and never corrupts existing data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import append, error_counts, create_df, collect_dicts, rows
from tidemark.errors import ConcurrentWriteError, Problem, TidemarkError
from tidemark.plans.bookkeeping import job
from tidemark.session import broadcast_threshold, run_in_parallel
from tidemark.sources.scratch import new_scratch_path
from tidemark.sources.store import Store
from tidemark.sources.tables import ENTITIES, ENTITY_KEYS, ERRORS, JOURNAL, Table

LEFT = Table("left", "n int")
RIGHT = Table("right", "n int")


def test_unwritten_table_reads_as_empty_with_schema(store):
    assert store.read(JOURNAL).dtypes[-3:] == [
        ("landed_ts", "timestamp_ntz"),
        ("commit_date", "date"),
        ("entity_bucket", "int"),
    ]
    assert rows(store.read(JOURNAL)) == []


def test_transaction_commits_writes_atomically(spark, store):
    reader = Store(spark, store.root)
    with store.transaction():
        append(store, LEFT, [(1,)])
        append(store, RIGHT, [(2,)])
        assert rows(store.read(LEFT)) == [(1,)]
        assert reader.is_blank(LEFT)
    assert rows(reader.read(LEFT)) + rows(reader.read(RIGHT)) == [(1,), (2,)]


def test_failed_job_rolls_back_and_logs_error(spark, store):
    @job
    def renumber(store):
        store.set_position("done", True)
        run_in_parallel(
            spark,
            lambda: store.replace(LEFT, create_df(spark, LEFT, [(2,)])),
            lambda: 1 / 0,
        )

    append(store, LEFT, [(1,)])
    with pytest.raises(ZeroDivisionError):
        renumber(store)

    assert rows(store.read(LEFT)) == [(1,)]
    assert store.position("done") is None
    assert error_counts(store) == {Problem.JOB_FAILED.number: 1}
    (record,) = collect_dicts(store.read(ERRORS))
    assert (
        record["procedure_name"] == "renumber"
        and "ZeroDivisionError" in record["payload"]
    )
    assert len(list(store.unused_folders())) == 1


def test_nested_transaction_rolls_back_with_outer_transaction(spark, store):
    with pytest.raises(KeyError), store.transaction():
        with store.transaction():
            store.set_position("inner", 2)
        assert Store(spark, store.root).position("inner") is None
        raise KeyError
    assert store.position("inner") is None


def test_concurrent_write_conflict_rolls_back_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction():
        store.set_position("winner", "slow")
        append(store, LEFT, [(1,)])
        with (concurrent_writer := Store(spark, store.root)).transaction():
            concurrent_writer.set_position("winner", "fast")
            append(concurrent_writer, LEFT, [(2,)])
        append(store, LEFT, [(3,)])
    assert store.position("winner") == "fast"
    append(store, LEFT, [(4,)])
    assert rows(store.read_batches(LEFT)) == [(2, 2), (4, 4)]
    assert [path[-2:] for path in store.unused_folders()] == ["=1", "=3"]


def test_commit_size_is_constant_across_batches(spark, store):
    for batch_id in range(1, 101):
        with store.transaction():
            append(store, LEFT, [(batch_id,)])
            store.set_position("step", batch_id)
        assert Store(spark, store.root).position("step") == batch_id
    commits = [path.read_text() for path in Path(store.root, "commits").glob("*.json")]
    assert (
        len(commits) == 100
        and len({re.sub(r"\d+", "0", text) for text in commits}) == 1
    )
    assert rows(store.read_batches(LEFT)) == [
        (batch_id, batch_id) for batch_id in range(1, 101)
    ]


def test_read_batches_lists_only_requested_batch_files(store):
    for batch_id in (1, 2, 3):
        append(store, LEFT, [(batch_id,)])
    recent = store.read_batches(LEFT, range(3, 99))
    assert rows(recent) == [(3, 3)] and len(recent.inputFiles()) == 1


def test_external_files_are_read_in_place_and_never_modified(store, small_dir):
    original_bytes = Path(ENTITIES.path_in(small_dir)).read_bytes()
    store.adopt(small_dir, ENTITIES)
    append(store, ENTITIES, [(-1,)])
    assert store.read(ENTITIES).count() == len(collect_dicts(small_dir, ENTITIES)) + 1

    store.clear(ENTITIES)
    store.adopt(small_dir, ENTITIES)
    assert store.is_blank(ENTITIES)
    assert Path(ENTITIES.path_in(small_dir)).read_bytes() == original_bytes


def test_highest_id_persists_after_rows_are_deleted(store):
    append(store, ENTITY_KEYS, [(7, 1, "a")])
    store.replace(ENTITY_KEYS, store.read(ENTITY_KEYS).filter("false"))
    assert store.highest_id(ENTITY_KEYS, "entity_key_id") == 7
    store.clear(ENTITY_KEYS, restart_ids=True)
    assert store.highest_id(ENTITY_KEYS, "entity_key_id") == 0


def _stub_session(master, checkpoint_dir):
    """Return a minimal SparkSession stub for resolving the scratch directory."""
    context = SimpleNamespace(master=master, applicationId="app", chosen=None)
    context.getCheckpointDir = lambda: context.chosen
    context.setCheckpointDir = lambda path: setattr(context, "chosen", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_checkpoint_dir():
    assert new_scratch_path(_stub_session("yarn", "hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/tide"
    )
    local_session = _stub_session("local[2]", None)
    assert new_scratch_path(local_session, "x").startswith(
        local_session.sparkContext.chosen
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(TidemarkError, match="spark.checkpoint.dir"):
            new_scratch_path(_stub_session(master, None), "x")


@pytest.mark.parametrize(
    ("setting", "size"), [("10485760b", 10 << 20), ("64MB", 64 << 20), ("-1", -1)]
)
def test_broadcast_threshold_parses_size_units(setting, size):
    session = SimpleNamespace(conf={"spark.sql.autoBroadcastJoinThreshold": setting})
    assert broadcast_threshold(session) == size
