"""Tests for the corrections produced by reconciling key exports."""

from tests.support import (
    at,
    make_journal_row,
    append_rows,
    create_df,
    key,
    explain_plan,
    rows,
)
from tidemark.plans.reconciliation import read_corrections, reconcile_keys
from tidemark.sources.tables import ITEM_LOG, JOURNAL, KEY_EXPORTS, VERSION_LOG


def test_corrects_only_out_of_sync_keys_without_pending_changes(spark, store):
    earliest_keys = ["stays", "vanished", "pending", "old item"]
    latest_keys = ["stays", "appeared", "came back", "old item", "newer"]
    exports = [(1, 10, at(1), key(name)) for name in earliest_keys]
    exports += [(1, 20, at(2), key(name)) for name in latest_keys * 2]
    exports += [(2, 20, at(2), key("never told")), (3, 20, at(2), None)]
    items = [
        (1, 1, 9, "D", None, key("old item")),
        (2, 1, 12, "I", None, key("came back")),
        (3, 1, 12, "D", None, key("came back")),
        (4, 1, 21, "D", None, key("newer")),
        (5, 99, 13, "I", None, key("of a crashed run")),
        (6, 3, 5, "U", None, key("of an emptied table")),
    ]
    append_rows(store, VERSION_LOG, [(1, 1, 15), (3, 3, 5)])
    append_rows(store, ITEM_LOG, items)
    append_rows(
        store,
        JOURNAL,
        [make_journal_row("came back", 14, "I"), make_journal_row("pending", 16, "D")],
    )

    for _ in range(2):
        assert rows(reconcile_keys(store, create_df(spark, KEY_EXPORTS, exports))) == [
            (1, key("appeared"), "I", 20, 10, False),
            (1, key("came back"), "I", 20, 12, True),
            (1, key("vanished"), "D", 20, 10, False),
            (3, key("of an emptied table"), "D", 20, 5, False),
        ]
    assert rows(read_corrections(store, 3), "operation") == [("D",)]
    assert "PartitionFilters: [isnotnull(entity_bucket" in explain_plan(
        read_corrections(store, 3)
    )
    assert store.batches(VERSION_LOG) == store.batches(ITEM_LOG) == [0]
