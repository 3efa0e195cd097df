"""Tests for parsing, serializing and round-tripping XML envelopes and manifests."""

import json
from itertools import groupby

import pytest

from tests import by_hand
from tests.support import (
    at,
    make_journal_row,
    create_df,
    sort_rows,
    collect_dicts,
    rows,
    run_sql,
)
from tidemark.operators import envelopes
from tidemark.operators.changes import explode_keys
from tidemark.plans import publishing
from tidemark.queries import all_queries, documents
from tidemark.queries.common import NET_COLUMNS_SQL, PENDING_CTE
from tidemark.sources.tables import (
    CATALOG,
    ENTITIES,
    ENVELOPES,
    ITEM_LOG,
    JOURNAL,
    VERSION_LOG,
)


def _to_compact_json(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


@pytest.mark.parametrize(
    "name",
    [
        "ingest_change_envelopes",
        "shred_envelope_headers",
        "shred_key_manifests",
        "stream_envelope_ingest",
    ],
)
def test_parsing_matches_row_by_row_reference(spark, fleet_dir, name):
    expected = sort_rows(getattr(by_hand, name)(fleet_dir))
    assert expected and rows(all_queries()[name](spark, fleet_dir)) == expected


def test_exported_envelopes_contain_pending_changes_in_order(
    store, fleet_dir, tmp_path
):
    store.adopt(fleet_dir, ENTITIES, JOURNAL, VERSION_LOG)
    exported = rows(
        publishing.export_envelopes(store, str(tmp_path / "out"), chunk_size=7)
    )
    _, net_changes = run_sql(
        fleet_dir,
        f"""WITH {PENDING_CTE} SELECT entity_id, {NET_COLUMNS_SQL}, row_key FROM pending
        WHERE json_type(try_cast(row_key AS JSON)) = 'OBJECT'
        GROUP BY ALL ORDER BY 1, 2, row_key""",
    )
    pending_by_entity = {
        entity_id: [
            (*row[1:-1], _to_compact_json(json.loads(row[-1]))) for row in group
        ]
        for entity_id, group in groupby(net_changes, lambda row: row[0])
    }

    expected = []
    for entity in (
        entity for entity in collect_dicts(fleet_dir, ENTITIES) if entity["active"]
    ):
        changes = pending_by_entity.get(entity["entity_id"], [])
        for chunk_no, start in enumerate(range(0, len(changes) or 1, 7), 1):
            chunk = changes[start : start + 7]
            qualified_name = f"{entity['schema_name']}.{entity['name']}"
            expected.append(
                (
                    entity["entity_id"],
                    chunk_no,
                    qualified_name,
                    chunk[-1][0] if chunk else None,
                    len(chunk),
                    chunk,
                )
            )

    actual = []
    for *columns, body in exported:
        parsed = by_hand.parse_envelope(body)
        assert columns[2:] == [
            parsed["entity"],
            parsed["max_version"],
            parsed["change_count"],
        ]
        actual.append((*columns, parsed["changes"]))
    assert actual == sort_rows(expected)


def _create_envelopes_df(spark, *key_fragments, processed="2024-05-01T00:00:02"):
    header = f"<processed>{processed}</processed><change_count>1</change_count>"
    bodies = (
        f'<entity_changes entity="S.T">{header}<all_changes><change version="4" operation="U">'
        f"{key_xml}</change></all_changes></entity_changes>"
        for key_xml in key_fragments
    )
    return create_df(
        spark, ENVELOPES, [(n, 1, at(0), body) for n, body in enumerate(bodies)]
    )


def _parse_row_keys(envelopes_df) -> list[str]:
    items_df = envelopes.envelope_items(envelopes.parse_envelopes(envelopes_df))
    return [row_key for _, row_key in rows(items_df, "envelope_id", "row_key")]


def test_parses_key_columns_verbatim(spark):
    expected_by_xml = {
        "<lot_x202405_no>1</lot_x202405_no>": {"lot_x202405_no": "1"},
        "<pos_x1000_mm>&#50;</pos_x1000_mm>": {"pos_x1000_mm": "2"},
        '<id encoding="base64">/w==</id>': {"id": "/w=="},
        '<id tidemark-member="/w==">3</id><empty/>': {"id": "3", "empty": ""},
    }
    assert _parse_row_keys(_create_envelopes_df(spark, *expected_by_xml)) == list(
        map(_to_compact_json, expected_by_xml.values())
    )


def test_typical_envelopes_bypass_xml_parser(spark, monkeypatch):
    monkeypatch.setattr(envelopes, "_parse_body", lambda body: None)
    expected_by_xml = {
        '\n <context></context>\n <a> "\\&quot;&amp;lt;$1 </a>\n': {
            "a": ' "\\"&lt;$1 '
        },
        "<change>é</change><max_version></max_version>": {
            "change": "é",
            "max_version": "",
        },
        "": {},
    }
    assert _parse_row_keys(_create_envelopes_df(spark, *expected_by_xml)) == list(
        map(_to_compact_json, expected_by_xml.values())
    )


def test_numeric_key_values_preserve_precision(spark):
    values = [
        "12345678901234567.89",
        "12345678901234567.88",
        "0.0001",
        "1e999",
        '[1.10,{"a":" "}]',
    ]
    items = [
        (n, f'{{ "k" : {value.replace(",", " , ")} }}')
        for n, value in enumerate(values)
    ]
    result_df = explode_keys(
        create_df(spark, "n int, row_key string", [*items, (9, "{}")]), "n"
    )
    assert rows(result_df, "n", "key_value") == list(enumerate(values))


def test_exported_manifests_round_trip(spark, fleet_dir):
    keys = by_hand.registered_keys(fleet_dir)
    expected = {}
    for entity in sorted(
        collect_dicts(fleet_dir, ENTITIES), key=lambda row: row["entity_id"]
    ):
        names = entity["schema_name"], entity["name"], f"pk_{entity['name'].lower()}"
        if columns := [(*names, column) for column in keys[entity["entity_id"]]]:
            expected.setdefault(entity["authority_id"], []).append(columns)

    exported = rows(documents.export_key_manifests(spark, fleet_dir))
    assert [(*row[:3], by_hand.parse_manifest(row[3])) for row in exported] == [
        (authority_id, len(tables), sum(map(len, tables)), sum(tables, []))
        for authority_id, tables in sorted(expected.items())
    ]
