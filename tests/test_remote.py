"""Tests for live database extraction, using a fake source instead of a real database."""

import re

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    at,
    error_counts,
    append_rows,
    create_df,
    register_tables,
    rows,
)
from tidemark.errors import Problem
from tidemark.plans import remote
from tidemark.plans.bookkeeping import committed_items
from tidemark.sources.database import SourceDatabase
from tidemark.sources.tables import VERSION_LOG

KEY_CATALOG = [
    ("s", "t1", 0, 9, 2, "line]no."),
    ("s", "t1", 0, 9, 1, "version"),
    ("s", "t2", 0, 9, 1, "version"),
    ("s", "t3", 4, 9, 1, "version"),
]
CHANGE_TABLE = [
    (5, "I", None, 1, "a"),
    (9, "D", b"job", 2, "b"),
    (10, "U", None, 3, "c"),
]


class FakeRemoteSource(SourceDatabase):
    """Fake database that returns fixed rows and records CHANGETABLE statements."""

    statements = []

    def query(self, statement, **options):
        if "CHANGETABLE" not in statement:
            ddl = "schema_name string, name string, min_valid_version bigint, "
            ddl += "current_version bigint, ordinal int, column_name string"
            return create_df(self.spark, ddl, KEY_CATALOG)
        self.statements.append(statement)
        since, until = map(
            int, re.search(r", (\d+)\) AS c .* <= (\d+)", statement).groups()
        )
        assert (options["lowerBound"], options["upperBound"]) == (since, until)
        ddl = "SYS_CHANGE_VERSION bigint, SYS_CHANGE_OPERATION string, SYS_CHANGE_CONTEXT binary"
        changes = [row for row in CHANGE_TABLE if since < row[0] <= until]
        return create_df(self.spark, f"{ddl}, version int, `line]no.` string", changes)


def test_each_table_is_read_from_its_own_high_water_mark(spark, store, monkeypatch):
    monkeypatch.setattr(remote, "TABLES_PER_PLAN", 1)
    register_tables(store, 1, 2, 3, 4)
    append_rows(store, VERSION_LOG, [(1, 1, 5, 0, at(0), 0)])
    database = FakeRemoteSource(spark, "jdbc:unused")

    runs = remote.extract_from_database(store, 1, database)
    assert rows(runs, "entity_id", "mark_before", "version", "change_count") == [
        (1, 5, 9, 1),
        (2, 0, 9, 2),
    ]
    assert rows(
        committed_items(store).filter("entity_id = 1"),
        "row_key",
        "operation",
        "context",
    ) == [('{"version":"2","line]no.":"b"}', "D", b"job")]
    assert any(
        "[version], [line]]no.] FROM CHANGETABLE(CHANGES [s].[t1], 5)" in statement
        for statement in database.statements
    )
    assert error_counts(store) == {Problem.STALE.number: 1, Problem.UNTRACKED.number: 1}


def test_feed_from_database_does_not_write_to_store(spark, store):
    register_tables(store, 2, 3, 4)
    feed = remote.feed_from_database(store, 1, FakeRemoteSource(spark, "jdbc:unused"))
    assert rows(feed.changes, "entity_id", "version", "operation") == [
        (2, 5, "I"),
        (2, 9, "D"),
    ]
    assert rows(feed.stale, "entity_id") == [(3,)]
    assert store.is_blank(VERSION_LOG) and not error_counts(store)


def test_jdbc_options_pass_validation_and_reach_driver_lookup(spark):
    database = SourceDatabase(
        spark, "jdbc:nonesuch://host.invalid", {"fetchsize": "1000"}
    )
    with pytest.raises(Py4JJavaError, match="No suitable"):
        database.changes("s", "t", ["id"], since=5, until=9)
