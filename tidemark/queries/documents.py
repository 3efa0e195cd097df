"""Queries for XML envelopes and manifests, JSON row keys, delimited lists and templates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.changes import explode_keys
from tidemark.operators.text import format_template, split_distinct
from tidemark.plans import loading, publishing
from tidemark.queries.common import LINE_BYTES, context_hex, create_store
from tidemark.sources.scratch import new_scratch_path
from tidemark.sources.tables import (
    CATALOG,
    ENTITIES,
    ENTITY_KEYS,
    ENVELOPES,
    ITEM_LOG,
    JOURNAL,
    STATEMENTS,
    VERSION_LOG,
)

EXPORT_TIME = datetime(2024, 5, 7)


def ingest_change_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the sources' XML responses into the logs and return the logged items."""
    logged = loading.ingest_envelopes(
        create_store(spark, folder), ENVELOPES.read(spark, folder)
    )
    return logged.items.select(
        "envelope_id",
        "change_no",
        "entity_id",
        "version",
        "operation",
        context_hex(),
        "row_key",
    )


def shred_envelope_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse envelope headers into typed columns, flagging malformed XML and count mismatches."""
    headers = loading.inspect_envelopes(
        create_store(spark, folder), ENVELOPES.read(spark, folder)
    )
    return headers.drop("requested_at")


def export_change_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each active table's pending net changes as XML documents of bounded size."""
    store = create_store(spark, folder, ENTITIES, JOURNAL, VERSION_LOG)
    return publishing.export_envelopes(
        store, new_scratch_path(spark, "envelopes"), EXPORT_TIME
    )


def shred_key_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the source catalogs' XML manifests into one row per primary key column."""
    return loading.inspect_manifests(create_store(spark, folder, CATALOG))


def export_key_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each source's registered primary keys as one XML manifest."""
    store = create_store(spark, folder, ENTITIES, ENTITY_KEYS)
    return publishing.export_manifests(store, new_scratch_path(spark, "manifests"))


def export_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each source's manifest as ordered text files of any size; return their parts."""
    store = create_store(spark, folder, ENTITIES, ENTITY_KEYS)
    return publishing.export_manifest_files(
        store, new_scratch_path(spark, "manifests"), LINE_BYTES
    )


def _xml_escape_sql(text: str, in_attribute: bool = True) -> str:
    """Build a SQL expression that escapes ``text`` for XML content or an attribute value."""
    escapes = {"&": "amp", "<": "lt", ">": "gt", "\r": "#13", "\n": "#10"}
    escapes |= {'"': "quot", "\t": "#9"} if in_attribute else {}
    for character, name in escapes.items():
        text = f"replace({text}, chr({ord(character)}), '&{name};')"
    return text


EXPORT_MANIFEST_FILES_SQL = f"""
WITH keys AS (
    SELECT entity_id, count(*) AS key_columns, string_agg(
        '<column_name>' || {_xml_escape_sql("column_name", in_attribute=False)} || '</column_name>', ''
        ORDER BY entity_key_id) AS content
    FROM entity_keys GROUP BY entity_id),
elements AS (
    SELECT authority_id, entity_id, key_columns, printf(
        '<entity schema="%s" entity="%s"><primary_keys name="pk_%s">%s</primary_keys></entity>',
        {_xml_escape_sql("schema_name")}, {_xml_escape_sql("name")}, {_xml_escape_sql("lower(name)")}, content) AS xml
    FROM entities JOIN keys USING (entity_id)),
placed AS (
    SELECT *, (sum(strlen(xml)) OVER (PARTITION BY authority_id ORDER BY entity_id)
        - strlen(xml))::BIGINT AS place
    FROM elements)
SELECT authority_id, place // {LINE_BYTES} + 1 AS part_no, min(place) AS start,
    count(*) AS entity_count, sum(key_columns)::BIGINT AS column_count,
    string_agg(xml, '' ORDER BY place) AS text
FROM placed GROUP BY ALL"""


def decode_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the logged keys of all tables into one row per key column for row lookups."""
    return explode_keys(ITEM_LOG.read(spark, folder), "item_id")


DECODE_ROW_KEYS_SQL = """
SELECT item_id, generate_subscripts(json_keys(key), 1)::INT AS ordinal,
    unnest(json_keys(key)) AS column_name, unnest(json_extract_string(key, '$.*')) AS key_value
FROM (SELECT item_id, try_cast(row_key AS JSON) AS key FROM item_log)
WHERE json_type(key) = 'OBJECT'"""


def split_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Split each parameter list into trimmed, deduplicated tokens with an index and a label."""
    return split_distinct(
        STATEMENTS.read(spark, folder).select("statement_id", "params"), "params"
    )


_TOKENS = """parts AS (
    SELECT statement_id, trim(unnest(parts), ' ') AS token,
        generate_subscripts(parts, 1) AS place, len(parts) AS places
    FROM (SELECT statement_id, string_split(params, ',') AS parts FROM statement_calls)),
tokens AS (
    SELECT statement_id,
        row_number() OVER (PARTITION BY statement_id ORDER BY min(place))::INT AS token_index,
        first(token ORDER BY place) AS token
    FROM parts WHERE token != '' OR place < places GROUP BY statement_id, upper(token))"""
SPLIT_DISTINCT_TOKENS_SQL = f"""
WITH {_TOKENS}
SELECT *, chr(65 + token_index // 26) || chr(64 + token_index % 26) AS alpha FROM tokens"""


def format_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Render statement templates from ``param_list``, falling back to comma-separated ``params``."""
    calls = STATEMENTS.read(spark, folder)
    rendered = format_template(
        calls, "template", ["param_list", "params"], "statement_text"
    )
    return rendered.select("statement_id", "statement_text")


FORMAT_TEMPLATES_SQL = f"""
WITH RECURSIVE {_TOKENS},
lists AS (SELECT statement_id, list(token ORDER BY token_index) AS split FROM tokens GROUP BY ALL),
steps(statement_id, statement_text, parameters, done) AS (
    SELECT statement_id, template, coalesce(param_list, split, []), 0
    FROM statement_calls LEFT JOIN lists USING (statement_id)
    UNION ALL
    SELECT statement_id,
        coalesce(replace(statement_text, '{{' || done || '}}', parameters[done + 1]),
            statement_text),
        parameters, done + 1
    FROM steps WHERE done < len(parameters))
SELECT statement_id, statement_text FROM steps WHERE done = len(parameters)"""
