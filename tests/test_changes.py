"""Tests for net changes, change summaries and row keys."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest

from tests.support import create_df, explain_plan, rows
from tidemark.functions.names import fold, quote_identifier
from tidemark.functions.row_keys import encode_key, is_json_object
from tidemark.functions.times import truncate_to_hour, seconds_between
from tidemark.operators.changes import (
    net_changes_since,
    summarize_changes,
    explode_keys,
    with_key_columns,
)

EVENTS_SCHEMA = "id string, version bigint, operation string, context binary"


def _create_journal_df(spark, histories):
    return create_df(
        spark,
        EVENTS_SCHEMA,
        [(h, n, op) for h in histories for n, op in enumerate(h, 1)],
    )


def test_net_operation_depends_on_first_and_last_change(spark):
    expected = {
        "I": "I",
        "IU": "I",
        "IDI": "I",
        "UU": "U",
        "DI": "U",
        "UD": "D",
        "ID": "D",
    }
    assert (
        dict(
            rows(
                net_changes_since(_create_journal_df(spark, expected), ["id"]),
                "id",
                "operation",
            )
        )
        == expected
    )


def test_net_change_depends_on_version_range(spark):
    journal_df = create_df(
        spark,
        EVENTS_SCHEMA,
        [("a", 1, "I", b"x"), ("a", 4, "U", None), ("a", 2**40, "D", b"")],
    )
    assert rows(net_changes_since(journal_df, ["id"], 0, 4)) == [("a", 4, None, "I")]
    assert rows(net_changes_since(journal_df, ["id"], 1, 4)) == [("a", 4, None, "U")]
    assert rows(net_changes_since(journal_df, ["id"], 4)) == [("a", 2**40, b"", "D")]
    assert rows(net_changes_since(journal_df, ["id"], 2**40)) == []


@pytest.mark.parametrize(("since", "until"), [(1, 3), (2, 6), (4, 5)])
def test_applying_net_changes_produces_new_key_set(spark, since, until):
    invalid_transitions = ("II", "UI", "DU", "DD")
    histories = ["".join(ops) for ops in product("IUD", repeat=6)]
    histories = [
        h for h in histories if not any(pair in h for pair in invalid_transitions)
    ]
    live_keys = {h for h in histories if h[since - 1] != "D"}
    for row_id, operation in rows(
        net_changes_since(_create_journal_df(spark, histories), ["id"], since, until),
        "id",
        "operation",
    ):
        assert operation == "D" or (row_id in live_keys) == (operation == "U")
        (live_keys.discard if operation == "D" else live_keys.add)(row_id)
    assert live_keys == {h for h in histories if h[until - 1] != "D"}


def test_net_changes_without_context_avoid_sort(spark):
    assert "Sort" not in explain_plan(
        net_changes_since(_create_journal_df(spark, ["IU"]).drop("context"), ["id"])
    )


def test_empty_summary_has_null_version_and_zero_counts(spark):
    journal_df = _create_journal_df(spark, ["IUU"])
    assert rows(summarize_changes(journal_df.filter("false"))) == [(None, 0, 0, 0, 0)]
    groups_df = create_df(spark, "id string", [("IUU",), ("quiet",)])
    assert rows(summarize_changes(journal_df, ["id"], groups_df)) == [
        ("IUU", 3, 3, 1, 2, 0),
        ("quiet", None, 0, 0, 0, 0),
    ]


def test_key_encoding_round_trips_all_types(spark):
    ddl = "t timestamp_ntz, z timestamp, d date, m decimal(9,2), b binary, f boolean, s string"
    ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    values = (
        ts,
        ts.replace(tzinfo=UTC),
        date(2024, 1, 2),
        Decimal("1.50"),
        b"\x01\xff",
        True,
    )
    typed_df = create_df(spark, ddl, [(*values, ' é"\\\n\x01/'), (*values, None)])
    encoded_df = typed_df.select(
        encode_key(typed_df.schema, typed_df.columns).alias("row_key")
    )
    expected_key = (
        '{"t":"2024-03-10 02:30:00.000001","z":"2024-03-10 02:30:00.000001","d":"2024-01-02",'
        '"m":"1.50","b":"Af8=","f":"true","s":" é\\"\\\\\\n\\u0001/"}'
    )
    assert rows(encoded_df) == [(None,), (expected_key,)]
    assert rows(with_key_columns(encoded_df, typed_df.schema).drop("row_key")) == rows(
        typed_df.dropna()
    )


def test_is_json_object_accepts_only_well_formed_objects(spark):
    valid_keys = [
        "{}",
        '{"a":"b"}',
        ' { "a" : [1, {"b": null}] } ',
        '{"a":"' + '\\"x' * 20_000 + '"}',
    ]
    invalid_keys = [
        "",
        "null",
        "[]",
        '{"a":"b"',
        '{"a":"b"}x',
        '{"a":"b"}]',
        "{},{}",
        "{},0]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\n"}',
    ]
    keys_df = create_df(
        spark, "text string", [(text,) for text in valid_keys + invalid_keys]
    )
    assert dict(rows(keys_df.select("text", is_json_object("text")))) == {
        text: text in valid_keys for text in valid_keys + invalid_keys
    }


def test_explode_keys_preserves_order_and_duplicate_names(spark):
    items_df = create_df(
        spark, "row_key string", [('{"z":" a ","y":null,"x":[1, 2],"w":true,"z":7}',)]
    )
    assert rows(explode_keys(items_df)) == [
        (1, "z", " a "),
        (2, "y", None),
        (3, "x", "[1,2]"),
        (4, "w", "true"),
        (5, "z", "7"),
    ]


def test_fold_normalizes_only_case_and_trailing_spaces(spark):
    names_df = create_df(spark, "name string", [(" é]  ",), ("straße\t",), ("ﬁn",)])
    assert rows(names_df.select(fold("name"), quote_identifier("name"))) == [
        (" É]", "[ é]]  ]"),
        ("FIN", "[ﬁn]"),
        ("STRASSE\t", "[straße\t]"),
    ]


def test_seconds_between_counts_boundaries_regardless_of_session_time_zone(spark):
    across_epoch = datetime(1969, 12, 31, 23, 59, 59, 900_000), datetime(
        1970, 1, 1, 0, 0, 0, 100
    )
    dst_transition = datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30)
    intervals_df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [across_epoch, dst_transition]
    )
    assert rows(
        intervals_df.select(seconds_between("a", "b"), truncate_to_hour("b"))
    ) == [
        (1, datetime(1970, 1, 1)),
        (3600, datetime(2024, 3, 10, 2)),
    ]
