"""Tests for key-based merges and replica refreshes."""

import pytest

from tests.support import make_journal_row, append_rows, create_df, rows
from tidemark.errors import DuplicateKeyError, OutdatedSnapshotError
from tidemark.operators import merge
from tidemark.plans import replicas
from tidemark.sources.tables import ENTITIES, JOURNAL

ROW_SCHEMA = "id string, a int, b int"


def test_upsert_updates_only_selected_columns_and_is_idempotent(spark, store):
    table = replicas.create_replica(
        store, "copy", create_df(spark, ROW_SCHEMA, [("x", 1, 1), ("y", 2, 2)])
    )
    incoming = create_df(
        spark, ROW_SCHEMA, [("x", None, 9), ("x", None, 9), ("Y", 3, 3)]
    )
    for _ in range(2):
        replicas.merge_rows(store, table, incoming, ["id"], ["a"])
        assert rows(store.read(table)) == [("Y", 3, 3), ("x", None, 1), ("y", 2, 2)]


def test_merge_rejects_conflicting_rows_with_same_key(spark, store):
    table = replicas.create_replica(
        store, "copy", create_df(spark, ROW_SCHEMA, [("x", 1, 1)])
    )
    with pytest.raises(DuplicateKeyError):
        replicas.merge_rows(
            store,
            table,
            create_df(spark, ROW_SCHEMA, [("x", 2, None), ("x", 2, 0)]),
            ["id"],
            ["a"],
        )
    assert rows(store.read(table)) == [("x", 1, 1)]


def test_ignore_case_normalizes_key_case_and_trailing_spaces(spark):
    target = create_df(spark, ROW_SCHEMA, [("é", 1, 1)])
    incoming = create_df(spark, ROW_SCHEMA, [("É ", 2, 1), ("e", 3, 1)])
    merged = merge.upsert_rows(target, incoming, ["id"], ["a"], ignore_case=True)
    assert rows(merged) == [("e", 3, 1, "inserted"), ("é", 2, 1, "updated")]
    conflicts = merge.find_key_conflicts(
        target, incoming, ["id"], ["b"], ignore_case=True
    )
    assert rows(conflicts) == [("E", 1, 1, 1), ("É", 1, 0, 1)]


def test_merge_operators_are_idempotent(spark):
    ddl = "id string, active boolean"
    target = create_df(
        spark, ddl, [("a", None), ("b", None), ("c", True), ("d", False)]
    )
    incoming = create_df(spark, ddl, [("a", False), ("e", True), ("E ", None)])
    parents = create_df(spark, "id string", [("a",), ("c",)])
    cases = [
        (
            lambda df: merge.insert_missing(
                df, incoming, ["id"], ["id"], {"active": False}
            ),
            [("E", False), ("a", None), ("b", None), ("c", True), ("d", False)],
        ),
        (
            lambda df: merge.reconcile_active(df, incoming, ["id"]),
            [("a", True), ("b", None), ("c", False), ("d", False)],
        ),
        (
            lambda df: merge.replace_children(df, incoming, parents, ["id"]),
            [("a", False), ("b", None), ("d", False)],
        ),
    ]
    for apply_merge, expected in cases:
        merged = apply_merge(target).select(*target.columns)
        assert rows(merged) == rows(apply_merge(merged), *target.columns) == expected


def test_replica_refresh_applies_only_changed_keys(spark, store):
    initial = create_df(
        spark,
        ROW_SCHEMA,
        [(name, 0, 0) for name in ("updated", "deleted", "vanished", "silent")],
    )
    source = create_df(
        spark,
        ROW_SCHEMA,
        [(name, 1, 1) for name in ("updated", "deleted", "silent", "new")],
    )
    append_rows(
        store,
        JOURNAL,
        [
            make_journal_row("updated", 11),
            make_journal_row("deleted", 12, "D"),
            make_journal_row("vanished", 13),
            make_journal_row("new", 20, "I"),
            make_journal_row("silent", 10),
            make_journal_row("silent", 21),
        ],
    )
    replica = replicas.create_replica(store, "copy", initial, version=10)
    for _ in range(2):
        replicas.refresh_replica(store, replica, 1, source, ["id"], 20)
        assert rows(store.read(replica)) == [
            ("new", 1, 1),
            ("silent", 0, 0),
            ("updated", 1, 1),
        ]
        assert store.position("replica/copy") == 20


def test_refresh_rejects_replica_older_than_retention_window(spark, store):
    append_rows(store, ENTITIES, [(1, 1, "S", "T", True, 11)])
    source = create_df(spark, ROW_SCHEMA, [("x", 1, 1)])
    replica = replicas.create_replica(store, "copy", source, version=10)
    with pytest.raises(OutdatedSnapshotError):
        replicas.refresh_replica(store, replica, 1, source, ["id"], 20)
