"""Pure-Python reference implementations for testing queries that cannot be expressed in SQL."""

import base64
import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import collect_dicts
from tidemark.sources.tables import (
    AUTHORITIES,
    CATALOG,
    ENTITIES,
    ENTITY_KEYS,
    ENVELOPES,
    ITEM_LOG,
    JOURNAL,
    KEY_EXPORTS,
    REQUESTS,
    VERSION_LOG,
)


def child_elements(parent, tag=None):
    return [
        n
        for n in parent.childNodes
        if n.nodeType == n.ELEMENT_NODE and tag in (None, n.tagName)
    ]


def text(node):
    return "".join(child.data for child in node.childNodes)


def get_attribute(node, name):
    return node.getAttribute(name) if node.hasAttribute(name) else None


def child_text(parent, tag):
    return next((text(node) for node in child_elements(parent, tag)), None)


def parse_manifest(manifest_xml):
    """Return (schema, entity, key name, column) per key column, or ``[]`` for malformed XML."""
    try:
        root = minidom.parseString(manifest_xml or "").documentElement
    except ExpatError:
        return []
    return [
        (
            get_attribute(entity, "schema"),
            get_attribute(entity, "entity"),
            get_attribute(key, "name"),
            text(column),
        )
        for entity in child_elements(root, "entity")
        for key in child_elements(entity, "primary_keys")
        for column in child_elements(key, "column_name")
    ]


def parse_envelope(body):
    """Return the envelope's header fields and changes, or ``None`` if the body is invalid."""
    try:
        root = minidom.parseString(body).documentElement
        max_version = child_text(root, "max_version")
        envelope = {
            "entity": get_attribute(root, "entity"),
            "max_version": None if max_version is None else int(max_version),
            "processed": datetime.fromisoformat(child_text(root, "processed")),
            "change_count": int(child_text(root, "change_count")),
            "changes": [
                _parse_change(node) for node in root.getElementsByTagName("change")
            ],
        }
    except (ExpatError, TypeError, ValueError):
        return None
    return envelope if root.tagName == "entity_changes" else None


def _parse_change(node):
    context = child_text(node, "context")
    key = {}
    for column in child_elements(node):
        if encoded_member := get_attribute(column, "tidemark-member"):
            key |= json.loads(b"{%b}" % base64.b64decode(encoded_member))
        elif column.tagName != "context":
            key[column.tagName] = text(column)
    return (
        int(get_attribute(node, "version")),
        get_attribute(node, "operation"),
        context and base64.b64decode(context, validate=True).hex().upper(),
        json.dumps(key, ensure_ascii=False, separators=(",", ":")),
    )


def _load_envelopes(folder):
    rows_by_id = {row["envelope_id"]: row for row in collect_dicts(folder, ENVELOPES)}
    return [(row, parse_envelope(row["body"])) for row in rows_by_id.values()]


def ingest_change_envelopes(folder):
    for row, envelope in _load_envelopes(folder):
        for ordinal, change in enumerate(envelope["changes"] if envelope else [], 1):
            yield row["envelope_id"], ordinal, row["entity_id"], *change


def shred_envelope_headers(folder):
    for row, envelope in _load_envelopes(folder):
        values = [None] * 6
        if envelope:
            *header, changes = envelope.values()
            start, end = (
                t.replace(microsecond=0) for t in (row["requested_at"], header[2])
            )
            values = [*header, len(changes), int((end - start).total_seconds())]
        yield row["envelope_id"], row["entity_id"], bool(envelope), *values


def stream_envelope_ingest(folder):
    by_entity = defaultdict(list)
    for row, envelope in _load_envelopes(folder):
        by_entity[row["entity_id"]].append(envelope)
    for entity_id, envelopes in by_entity.items():
        runs = [envelope for envelope in envelopes if envelope]
        sizes = [len(run["changes"]) for run in runs]
        watermark = max((run["max_version"] or 0 for run in runs), default=0)
        last_processed = max((run["processed"] for run in runs), default=None)
        yield entity_id, len(runs), sizes.count(0), sum(sizes), envelopes.count(
            None
        ), watermark, last_processed


def shred_key_manifests(folder):
    for table in collect_dicts(folder, CATALOG):
        for ordinal, column in enumerate(parse_manifest(table["key_manifest"]), 1):
            yield table["server_name"], table["database_name"], table[
                "table_no"
            ], ordinal, *column


def _normalize_name(name):
    return name and name.rstrip(" ").upper()


def _location_key(row):
    return _normalize_name(row["server_name"]), _normalize_name(row["database_name"])


def _load_catalog_keys(folder):
    """Return each table's key columns, indexed by (location, schema, table name)."""
    keys_by_table = {}
    catalog = collect_dicts(folder, CATALOG)
    for table in sorted(
        catalog, key=lambda t: (t["table_no"], t["server_name"], t["database_name"])
    ):
        columns = [column[-1] for column in parse_manifest(table["key_manifest"])]
        keys_by_table.setdefault(
            (
                _location_key(table),
                _normalize_name(table["schema_name"]),
                _normalize_name(table["name"]),
            ),
            columns,
        )
    return keys_by_table


def registered_keys(folder):
    """Return each entity's registered key columns, ordered by ``entity_key_id``."""
    keys = defaultdict(list)
    for row in sorted(
        collect_dicts(folder, ENTITY_KEYS), key=lambda row: row["entity_key_id"]
    ):
        keys[row["entity_id"]].append(row["column_name"])
    return keys


def enable_entities(folder):
    locations = {
        row["authority_id"]: _location_key(row)
        for row in collect_dicts(folder, AUTHORITIES)
    }
    catalog = _load_catalog_keys(folder)
    keys_by_entity = registered_keys(folder)
    for entity in collect_dicts(folder, ENTITIES):
        active = entity["active"]
        columns = keys_by_entity[entity["entity_id"]]
        if location := locations.get(entity["authority_id"]):
            table_key = (
                location,
                _normalize_name(entity["schema_name"]),
                _normalize_name(entity["name"]),
            )
            active = True if table_key in catalog else active and False
            columns = catalog.get(table_key, [])
        key_list = ", ".join(columns) if columns else None
        yield entity["entity_id"], active, active != entity["active"], len(
            columns
        ), key_list


def _parse_requested_tables(request):
    entries = (
        entry.strip(" ").split(".")
        for entry in (request["table_list"] or "").split(",")
    )
    return {
        tuple(map(_normalize_name, parts))
        for parts in entries
        if len(parts) == 2 and all(parts)
    }


def initialise_registry(folder):
    catalog = _load_catalog_keys(folder)
    databases = {table_key[0] for table_key in catalog}
    owners = {}
    original_names = {}
    locations = {}
    requested_tables = set()
    for request in sorted(
        collect_dicts(folder, REQUESTS), key=lambda row: row["request_id"]
    ):
        name, location = _normalize_name(request["name"]), _location_key(request)
        if (
            name is None
            or owners.setdefault(location, name) != name
            or location not in databases
        ):
            continue
        original_names.setdefault(name, request["name"])
        locations[name] = location
        requested_tables |= {
            (name, *table) for table in _parse_requested_tables(request)
        }
    for name, schema, table in requested_tables:
        columns = catalog.get((locations[name], schema, table))
        yield original_names[name], schema, table, columns is not None, (
            ", ".join(columns) if columns else None
        )


def _table_name_key(row):
    return _normalize_name(row["schema_name"]), _normalize_name(row["name"])


def _group_by_entity(folder, table):
    grouped = defaultdict(list)
    for row in collect_dicts(folder, table):
        grouped[row["entity_id"]].append(row)
    return grouped


def _upsert_authorities(authorities, requests, databases):
    owners = defaultdict(set)
    for authority in authorities.values():
        owners[_location_key(authority)].add(_normalize_name(authority["name"]))
    for request in requests:
        name, location = _normalize_name(request["name"]), _location_key(request)
        if (
            name is None
            or location not in databases
            or owners.setdefault(location, {name}) != {name}
        ):
            continue
        matches = [
            row for row in authorities.values() if _normalize_name(row["name"]) == name
        ]
        for authority in matches:
            authority |= {
                column: request[column] for column in ("server_name", "database_name")
            }
        if not matches:
            active = None not in (request["endpoint"], request["broker"])
            authorities[f"new {name}"] = request | {"active": active}


def _register_entities(entities, authorities, requests):
    existing_keys = {
        (entity["authority_id"], *_table_name_key(entity)) for entity in entities
    }
    requested_keys = {
        (authority_id, *table)
        for request in requests
        for authority_id, authority in authorities.items()
        if _normalize_name(authority["name"]) == _normalize_name(request["name"])
        for table in _parse_requested_tables(request)
    }
    defaults = {
        "entity_id": None,
        "active": False,
        "min_valid_version": 0,
        "keys": [],
        "reseeds": 0,
    }
    for key in requested_keys - existing_keys:
        key_fields = dict(zip(("authority_id", "schema_name", "name"), key))
        entities.append(defaults | key_fields | {"runs": [], "journal": []})


def tracking_lifecycle(folder, poll_times):
    authorities = {
        row["authority_id"]: row for row in collect_dicts(folder, AUTHORITIES)
    }
    requests = sorted(
        collect_dicts(folder, REQUESTS), key=lambda row: row["request_id"]
    )
    catalog = _load_catalog_keys(folder)
    keys = registered_keys(folder)
    tracked = {
        (_location_key(t), *_table_name_key(t))
        for t in collect_dicts(folder, CATALOG)
        if t["tracked"]
    }
    journal, runs, exports = (
        _group_by_entity(folder, table) for table in (JOURNAL, VERSION_LOG, KEY_EXPORTS)
    )
    item_counts = Counter(row["run_id"] for row in collect_dicts(folder, ITEM_LOG))
    entities = collect_dicts(folder, ENTITIES)
    for entity in entities:
        logged_runs = [
            (run["version"], item_counts[run["run_id"]])
            for run in runs[entity["entity_id"]]
        ]
        entity |= {
            "keys": keys[entity["entity_id"]],
            "runs": logged_runs,
            "journal": [],
            "reseeds": 0,
        }

    def get_table_key(entity):
        return _location_key(authorities[entity["authority_id"]]), *_table_name_key(
            entity
        )

    def get_watermark(entity):
        return max(
            (version for version, _ in entity["runs"] if version is not None), default=0
        )

    def get_status(entity):
        if entity["authority_id"] not in authorities:
            return "no_authority"
        checks = {
            "inactive": entity["active"],
            "no_key": entity["keys"],
            "untracked": get_table_key(entity) in tracked,
            "stale": get_watermark(entity) >= entity["min_valid_version"],
        }
        return next((reason for reason, passed in checks.items() if not passed), "ok")

    def poll(entity, since, poll_time):
        entity["journal"] += {
            (row["row_key"], row["version"], row["commit_ts"])
            for row in journal[entity["entity_id"]]
            if since <= row["landed_ts"] < poll_time
            and row["operation"] in ("I", "U", "D")
            if row["row_key"] is not None and (row["version"] or 0) > 0
        }
        if get_status(entity) == "ok":
            new_changes = [
                change
                for change in entity["journal"]
                if change[1] > get_watermark(entity)
            ]
            max_version = max((version for _, version, _ in new_changes), default=None)
            entity["runs"].append(
                (max_version, len({key for key, _, _ in new_changes}))
            )
        hours = authorities.get(entity["authority_id"], {}).get("retention_hours")
        cutoff = datetime.min if hours is None else poll_time - timedelta(hours=hours)
        expired = [
            version for _, version, commit_ts in entity["journal"] if commit_ts < cutoff
        ]
        entity["min_valid_version"] = max([entity["min_valid_version"], *expired])
        entity["journal"] = [
            change for change in entity["journal"] if change[2] >= cutoff
        ]
        export_rows = [
            row for row in exports[entity["entity_id"]] if row["taken_at"] < poll_time
        ]
        version = max((row["source_version"] for row in export_rows), default=-1)
        if get_status(entity) == "stale" and version >= entity["min_valid_version"]:
            exported_keys = {
                row["row_key"]
                for row in export_rows
                if row["source_version"] == version
            }
            entity["runs"].append((version, len(exported_keys - {None})))
            entity["reseeds"] += 1

    for since, poll_time in zip([datetime.min, *poll_times], poll_times):
        for entity in entities:
            poll(entity, since, poll_time)
        if poll_time == poll_times[0]:
            _upsert_authorities(
                authorities, requests, {table_key[0] for table_key in catalog}
            )
            _register_entities(entities, authorities, requests)
            for entity in (
                row for row in entities if row["authority_id"] in authorities
            ):
                entity |= {
                    "active": get_table_key(entity) in catalog,
                    "keys": catalog.get(get_table_key(entity)),
                }
                tracked.add(get_table_key(entity))

    for entity in entities:
        authority = authorities.get(entity["authority_id"], {})
        if authority.get("active") is False:
            entity |= {"active": False, "journal": []}
        yield (
            *(
                entity["entity_id"],
                authority.get("name"),
                entity["schema_name"],
                entity["name"],
            ),
            *(
                get_status(entity),
                get_watermark(entity),
                entity["min_valid_version"],
                len(entity["runs"]),
            ),
            *(
                sum(count for _, count in entity["runs"]),
                entity["reseeds"],
                len(entity["journal"]),
            ),
        )
