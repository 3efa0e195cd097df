"""Change envelopes: the XML documents in which a source reports one table's net changes.

    <entity_changes entity="DEPOT.BIN">
      <max_version>9</max_version>
      <processed>2024-05-07T08:00:00.250</processed>
      <change_count>1</change_count>
      <all_changes>
        <change version="9" operation="U"><context>AQI=</context><site_no>7</site_no></change>
      </all_changes>
    </entity_changes>

Apart from the base64 ``context``, the children of a change are its key columns, whose names and
values are read verbatim. If an element cannot represent a column losslessly (its name is not a
valid XML name, or its value is not a string or contains characters that XML forbids), the export
adds a ``tidemark-member`` attribute with the column's base64-encoded JSON. Readers use that
attribute instead of the element's name and text.
"""

import base64
import json
from contextlib import suppress
from datetime import datetime
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidemark.functions import xml
from tidemark.functions.row_keys import (
    escape_quotes,
    is_json_object,
    unquote_json_string,
    extract_raw_members,
)
from tidemark.functions.times import seconds_between
from tidemark.operators.changes import KEY_COLUMNS, net_changes
from tidemark.operators.skew import SkewAwareGroups, PrecedingAggregator, join_lookup
from tidemark.operators.text import ordered_list

CHANGES_PER_ENVELOPE = 1000

_CHANGE_TEXTS = pa.struct(
    dict.fromkeys(["version", "operation", "context", "row_key"], pa.string())
)
_HEADER_ELEMENTS = ["max_version", "processed", "change_count"]
_ENVELOPE_TEXTS = pa.struct(
    dict.fromkeys(["entity", *_HEADER_ELEMENTS], pa.string())
    | {"changes": pa.list_(_CHANGE_TEXTS)}
)

_EXACT_MEMBER = "tidemark-member"

# The envelope layout used by nearly all sources. A matching body is well-formed and can be parsed
# with regexes: it has no comments, character references, extra attributes or nested key columns.
_GAP = r"[ \t\r\n]*+"
_NAME = r"[A-Za-z_][\w.-]*+"
_CHARACTERS = r'[^<>&"\x00-\x1F\x{FFFE}\x{FFFF}]++|&(?:lt|gt|quot|apos|amp);'
_USUAL_HEADER = (
    rf'\A{_GAP}<entity_changes entity="((?:{_CHARACTERS})*+)">{_GAP}'
    rf"(?:<max_version>(\w++)</max_version>{_GAP})?"
    rf"<processed>([\w:. -]*+)</processed>{_GAP}<change_count>(\w*+)</change_count>{_GAP}"
)
_USUAL_CHANGE = (
    rf'<change version="([\w.-]*+)" operation="([\w ]*+)">{_GAP}'
    rf"(?:<context(>[\w+/=]*+)</context>{_GAP})?"
    rf'((?:<(?!context>)(?<name>{_NAME})>(?:{_CHARACTERS}|")*+</\k<name>>{_GAP})*+)</change>'
)
_USUAL_BODY = (
    rf"{_USUAL_HEADER}(?:<all_changes>{_GAP}(?:{_USUAL_CHANGE}{_GAP})*+</all_changes>{_GAP})?"
    rf"</entity_changes>{_GAP}\z"
)

# Most keys need no escaping and can be converted to XML with a single regex replacement.
_SIMPLE_MEMBER = r'"(?!context")[A-Za-z_]\w*+":"[ -~&&[^"\\&<>]]*+"'
_SIMPLE_KEY = rf"\A\{{{_SIMPLE_MEMBER}(?:,{_SIMPLE_MEMBER})*+\}}\z"

_READABLE = r"""
    texts.processed RLIKE r'\A\s*\d{4}-\d\d-\d\d'
    AND try_cast(texts.processed AS TIMESTAMP_NTZ) IS NOT NULL
    AND try_cast(texts.change_count AS BIGINT) IS NOT NULL
    AND (texts.max_version IS NULL OR try_cast(texts.max_version AS BIGINT) IS NOT NULL)
    AND forall(texts.changes, change -> try_cast(change.version AS BIGINT) IS NOT NULL
        AND (change.context IS NULL OR (length(change.context) % 4 = 0
            AND change.context RLIKE r'\A[A-Za-z0-9+/]*+={0,2}\z')))"""


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse each ``body`` once, for use by ``envelope_headers`` and ``envelope_items``.

    A body is ``readable`` only if all of it is valid. The raw body is retained only if unreadable.
    Bodies in the standard layout are parsed with built-in functions; the rest fall back to a full
    XML parser.
    """
    parse_udf = F.arrow_udf(_parse_bodies, from_arrow_type(_ENVELOPE_TEXTS))
    raw_fields = F.when(F.col("usual"), _parse_body_fast_path()).otherwise(
        parse_udf(F.expr("IF(usual, NULL, body)"))
    )
    # The generator blocks filter pushdown, so the XML is parsed once rather than once per use.
    return (
        envelopes.withColumn("usual", F.col("body").rlike(_USUAL_BODY))
        .select(*envelopes.columns, raw_fields.alias("texts"))
        .withColumn(
            "texts", F.explode(F.array(F.when(F.expr(_READABLE), F.col("texts"))))
        )
        .withColumn("readable", F.col("texts").isNotNull())
        .withColumn("body", F.expr("IF(readable, NULL, body)"))
    )


def envelope_headers(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one typed header per envelope. Parsed fields are null for unreadable envelopes."""
    return parsed.selectExpr(
        "envelope_id",
        "entity_id",
        "requested_at",
        "readable",
        "texts.entity",
        "try_cast(texts.max_version AS BIGINT) AS max_version",
        "try_cast(texts.processed AS TIMESTAMP_NTZ) AS processed",
        "try_cast(texts.change_count AS BIGINT) AS change_count",
        "CAST(array_size(texts.changes) AS BIGINT) AS items_found",
        *extra_cols,
    ).withColumn("duration_s", seconds_between("requested_at", "processed"))


def envelope_items(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one typed row per change in readable envelopes, numbered in document order."""
    return parsed.select(
        "envelope_id", *extra_cols, F.posexplode("texts.changes")
    ).selectExpr(
        "envelope_id",
        "pos + 1 AS change_no",
        *extra_cols,
        "try_cast(col.version AS BIGINT) AS version",
        "col.operation",
        "unbase64(col.context) AS context",
        "col.row_key",
    )


def unreadable_envelopes(parsed: DataFrame) -> DataFrame:
    """Return the raw envelopes whose body is null or cannot be parsed."""
    return parsed.where("NOT readable").select(
        "envelope_id", "entity_id", "requested_at", "body"
    )


def encode_envelopes(
    changes: DataFrame,
    entities: DataFrame,
    processed: datetime,
    chunk_size: int = CHANGES_PER_ENVELOPE,
) -> DataFrame:
    """Serialize the net changes of ``entities`` as envelopes of at most ``chunk_size`` changes.

    Each entity's chunks are ordered by version, then key. An entity without changes gets one empty
    envelope. Keys that are not JSON objects have no columns to serialize and are skipped.
    """
    entity_changes = join_lookup(
        changes, entities.select("entity_id"), "entity_id", "left_semi"
    )
    chunks = SkewAwareGroups(entity_changes, ["entity_id"]).process(
        entity_changes, partial(_build_chunks, chunk_size)
    )
    content = F.concat_ws(
        "",
        xml.build_element("max_version", F.col("max_version").cast("string")),
        xml.build_element("processed", F.lit(processed.isoformat())),
        xml.build_element("change_count", F.col("change_count").cast("string")),
        xml.build_element("all_changes", F.col("all_changes")),
    )
    body = xml.build_element("entity_changes", content, entity=F.col("entity"))
    return (
        entities.select(
            "entity_id", F.concat_ws(".", "schema_name", "name").alias("entity")
        )
        .join(chunks, "entity_id", "left")
        .fillna({"chunk_no": 1, "change_count": 0})
        .select(
            "entity_id",
            "chunk_no",
            "entity",
            "max_version",
            "change_count",
            body.alias("body"),
        )
    )


def _build_chunks(
    chunk_size: int, changes: DataFrame, preceding: PrecedingAggregator
) -> DataFrame:
    netted = net_changes(changes.where(is_json_object("row_key")), KEY_COLUMNS)
    numbered = preceding(netted, ["version", "row_key"], earlier=(F.sum, F.lit(1)))
    chunk_no = F.expr(
        f"CAST(coalesce(earlier, 0) DIV {chunk_size} + 1 AS INT) AS chunk_no"
    )
    return ordered_list(
        numbered,
        ["entity_id", chunk_no],
        ["earlier"],
        separator="",
        measures=[
            F.max("version").alias("max_version"),
            F.count("*").alias("change_count"),
        ],
        all_changes=_change_element(),
    )


def _change_element() -> Column:
    escaped_key_xml = F.array_join(
        F.transform(extract_raw_members("row_key"), _key_element), ""
    )
    simple_key_xml = F.regexp_replace(
        "row_key", r'[{,]"(\w+)":"([^"]*)"\}?', "<$1>$2</$1>"
    )
    key_xml = F.when(F.col("row_key").rlike(_SIMPLE_KEY), simple_key_xml).otherwise(
        escaped_key_xml
    )
    start_tag = F.expr(
        """concat('<change version="', version, '" operation="', operation, '">')"""
    )
    context = xml.build_element("context", xml.encode_base64("context"))
    return F.concat_ws("", start_tag, context, key_xml, F.lit("</change>"))


def _key_element(member: Column) -> Column:
    column_name = unquote_json_string(member.key)
    text = unquote_json_string(member.value)
    # Escape the first letter of a key column named "context" to avoid a clash with <context>.
    tag = F.when(column_name == "context", "_x0063_ontext").otherwise(
        xml.escape_name(column_name)
    )
    is_lossless = (
        (tag == column_name)
        & member.value.startswith('"')
        & ~text.rlike(xml.FORBIDDEN_CHARACTERS)
    )
    encoded_member = xml.encode_base64(
        F.concat_ws(":", member.key, member.value).cast("binary")
    )
    return xml.build_element(
        tag,
        xml.escape_text(text),
        **{_EXACT_MEMBER: F.when(~is_lossless, encoded_member)},
    )


def _parse_body_fast_path() -> Column:
    """Parse a ``body`` matching ``_USUAL_BODY`` with regexes. Equivalent to ``_parse_body``."""

    def build_change_struct(match: Column) -> Column:
        escaped = escape_quotes(F.replace(match.columns, F.lit("&quot;"), F.lit('"')))
        members = F.regexp_replace(
            escaped, rf"<({_NAME})>([^<]*+)<[^>]++>{_GAP}", ',"$1":"$2"'
        )
        row_key = F.concat(
            F.lit("{"), F.substr(xml.unescape(members), F.lit(2)), F.lit("}")
        )
        return F.struct(
            match.version.alias("version"),
            match.operation.alias("operation"),
            F.when(match.context != "", F.substr(match.context, F.lit(2))).alias(
                "context"
            ),
            row_key.alias("row_key"),
        )

    entity, max_version, processed, change_count = (
        F.regexp_extract("body", _USUAL_HEADER, group) for group in range(1, 5)
    )
    field_arrays = (
        F.regexp_extract_all("body", F.lit(_USUAL_CHANGE), group).alias(name)
        for group, name in enumerate(["version", "operation", "context", "columns"], 1)
    )
    return F.struct(
        xml.unescape(entity).alias("entity"),
        F.nullif(max_version, F.lit("")).alias("max_version"),
        processed.alias("processed"),
        change_count.alias("change_count"),
        F.transform(F.arrays_zip(*field_arrays), build_change_struct).alias("changes"),
    )


def _parse_bodies(bodies: pa.Array) -> pa.Array:
    """Parse bodies in Python, since ``from_xml`` loses the order of children not in its schema."""
    parsed = [_parse_body(body) if body else None for body in bodies.to_pylist()]
    return pa.array(parsed, _ENVELOPE_TEXTS)


def _parse_body(body: str) -> tuple | None:
    try:
        root = ElementTree.fromstring(body)
    except (ElementTree.ParseError, ValueError):
        return None
    if root.tag != "entity_changes":
        return None
    changes = [_parse_change(change) for change in root.iterfind("all_changes/change")]
    return (root.get("entity"), *map(root.findtext, _HEADER_ELEMENTS), changes)


def _parse_change(change: ElementTree.Element) -> tuple:
    context = change.findtext("context")
    key = (
        "{"
        + ",".join(_to_json_member(child) for child in change if child.tag != "context")
        + "}"
    )
    return (
        change.get("version"),
        change.get("operation"),
        context and "".join(context.split()),
        key,
    )


def _to_json_member(element: ElementTree.Element) -> str:
    with suppress(KeyError, ValueError):
        decoded_member = base64.b64decode(element.attrib[_EXACT_MEMBER]).decode()
        if len(json.loads("{" + decoded_member + "}")) == 1:
            return decoded_member
    name_and_value = element.tag, "".join(element.itertext())
    return ":".join(json.dumps(text, ensure_ascii=False) for text in name_and_value)
