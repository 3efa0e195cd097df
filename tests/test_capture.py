"""Tests for change data capture from full table snapshots."""

import pytest

from tests.support import at, create_df, key, rows
from tidemark.errors import DuplicateKeyError
from tidemark.operators.snapshots import capture_changes
from tidemark.plans.capture import CAPTURED_JOURNAL, capture_snapshots, extract_captured


def _create_exports_df(spark, *snapshots):
    ddl = "snapshot_no int, taken_at timestamp_ntz, source_version bigint, id int, value string"
    return create_df(
        spark,
        ddl,
        [
            (n, at(n), 10 * n, *row)
            for n, snapshot in enumerate(snapshots, 1)
            for row in snapshot
        ],
    )


def test_detects_case_whitespace_and_null_changes(spark):
    ddl = "id int, a string, b string"
    before_df = create_df(
        spark,
        ddl,
        [
            (1, None, None),
            (2, "x", None),
            (3, "x", "y"),
            (4, "x", "y"),
            (5, "", ""),
            (6,),
        ],
    )
    after_df = create_df(
        spark,
        ddl,
        [
            (1, None, None),
            (2, None, "x"),
            (3, "X", "y"),
            (4, "x ", "y"),
            (5, "", None),
            (7,),
        ],
    )
    expected = [(2, "U"), (3, "U"), (4, "U"), (5, "U"), (6, "D"), (7, "I")]
    assert rows(capture_changes(before_df, after_df, ["id"], 9, at(1), b"job")) == [
        (row_id, 9, operation, b"job", at(1)) for row_id, operation in expected
    ]


def test_handles_empty_before_or_after_snapshot(spark):
    populated_df, empty_df = (create_df(spark, "id int", data) for data in ([(1,)], []))
    assert rows(
        capture_changes(empty_df, populated_df, ["id"], 9, at(1)), "operation"
    ) == [("I",)]
    assert rows(
        capture_changes(populated_df, empty_df, ["id"], 9, at(1)), "operation"
    ) == [("D",)]


def test_captures_and_extracts_each_snapshot_exactly_once(spark, store):
    exports_df = _create_exports_df(
        spark, [(1, "a"), (2, "a")], [(1, "b"), (2, "a")], [(1, "a"), (3, "a")]
    )
    item_columns = ("row_key", "operation", "version")

    capture_snapshots(store, 1, exports_df.filter("snapshot_no <= 2"), ["id"])
    assert rows(extract_captured(store, 1).items, *item_columns) == [(key(1), "U", 20)]
    with pytest.raises(ValueError, match="Export 2 is needed"):
        capture_snapshots(store, 1, exports_df.filter("snapshot_no = 3"), ["id"])

    assert capture_snapshots(store, 1, exports_df, ["id"]).count() == 3
    assert capture_snapshots(store, 1, exports_df, ["id"]).count() == 0
    assert rows(extract_captured(store, 1).items, *item_columns) == [
        (key(1), "U", 30),
        (key(2), "D", 30),
        (key(3), "I", 30),
    ]
    assert rows(extract_captured(store, 1).runs, "version", "change_count") == [
        (None, 0)
    ]


def test_rejects_snapshot_with_duplicate_keys(spark, store):
    with pytest.raises(DuplicateKeyError, match='"id":1'):
        capture_snapshots(
            store,
            1,
            _create_exports_df(spark, [(1, "a"), (1, "b")], [(2, "a")]),
            ["id"],
        )
    assert store.is_blank(CAPTURED_JOURNAL) and store.position("captured/1") is None
