"""Row keys: primary keys of any schema serialised as compact JSON, so all tables can share one log."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType, TimestampNTZType, TimestampType

from tidemark.functions.names import identifier

KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path that matches nearly every key: a compact JSON object of strings without escapes.
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER_PATTERN = f"{_PLAIN_STRING_PATTERN}:{_PLAIN_STRING_PATTERN}"
_PLAIN_OBJECT_PATTERN = (
    rf"\A\{{{_PLAIN_MEMBER_PATTERN}(?:,{_PLAIN_MEMBER_PATTERN})*+\}}\z"
)

_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}:,]|[^\s"\[\]{}:,]++'
# These control characters are safe delimiters because valid JSON never contains them unescaped.
_AFTER_NAME, _AFTER_VALUE = "\x01", "\x02"


def encode_key(schema: StructType, key_columns: Sequence[str]) -> Column:
    """Pack key columns as in ``{"site_no":"7","sku":"KA-1"}``; null if any of them is null.

    Timestamps keep all six decimals and binary values are base64, so no two keys share a text.
    """
    json_formatted_types = (TimestampNTZType, TimestampType, BinaryType)
    all_not_null = F.lit(True)
    fields = []
    for name in key_columns:
        value = F.col(identifier(name))
        all_not_null &= value.isNotNull()
        skip_cast = isinstance(schema[name].dataType, json_formatted_types)
        fields.append((value if skip_cast else value.cast("string")).alias(name))
    options = {
        "timestampNTZFormat": KEY_TIME_FORMAT,
        "timestampFormat": KEY_TIME_FORMAT,
        "timeZone": "UTC",
    }
    return F.when(all_not_null, F.to_json(F.struct(*fields), options))


def is_json_object(column: str) -> Column:
    """Return whether the string is exactly one well-formed JSON object, or null for null input."""
    return F.col(column).rlike(_PLAIN_OBJECT_PATTERN) | _parses_as_object(F.col(column))


def parse_key_to_map(column: str) -> Column:
    """Parse a row key into a map of column name to string, in key order, or null if malformed.

    Values other than strings and nulls become compact JSON, keeping the original number formatting.
    """

    def stringify_member(member: Column) -> Column:
        quoted = F.concat(F.lit('"'), escape_quotes(member.value), F.lit('"'))
        is_string_or_null = member.value.startswith('"') | (member.value == "null")
        return F.concat_ws(
            ":", member.key, F.when(is_string_or_null, member.value).otherwise(quoted)
        )

    text = F.col(column)
    members = F.transform(extract_raw_members(column), stringify_member)
    normalised_json = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    fast_path = F.when(text.rlike(_PLAIN_OBJECT_PATTERN), text)
    return _parse_json_map(fast_path.when(_parses_as_object(text), normalised_json))


def extract_raw_members(column: str) -> Column:
    """Extract the ``key`` and ``value`` of each member of a well-formed object as compact JSON."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        output_token = (
            F.when((acc.depth == 0) | (depth == 0), "")
            .when((depth == 1) & (token == ":"), _AFTER_NAME)
            .when((depth == 1) & (token == ","), _AFTER_VALUE)
            .otherwise(token)
        )
        return F.struct(
            depth.alias("depth"), F.concat(acc.text, output_token).alias("text")
        )

    def split_member(member: Column) -> Column:
        return F.struct(
            F.substring_index(member, _AFTER_NAME, 1).alias("key"),
            F.substring_index(member, _AFTER_NAME, -1).alias("value"),
        )

    tokens = F.regexp_extract_all(column, F.lit(_JSON_TOKEN_PATTERN), 0)
    delimited = F.aggregate(
        tokens, F.expr("named_struct('depth', 0, 'text', '')"), consume_token
    ).text
    return F.transform(
        F.array_remove(F.split(delimited, _AFTER_VALUE), ""), split_member
    )


def escape_quotes(text: Column) -> Column:
    """Escape backslashes and double quotes for a JSON string. Assumes no control characters."""
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')
    )


def unquote_json_string(value: Column) -> Column:
    """Decode a JSON string literal. Other JSON values are returned unchanged."""
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")
    return F.when(value.startswith('"'), parsed[0]).otherwise(value)


def _parses_as_object(text: Column) -> Column:
    """Return whether the text parses as a single JSON object.

    Spark's parser stops after the first value, so trailing content is detected by wrapping the
    text in an array and checking its length.
    """

    def array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return (
        _parse_json_map(text).isNotNull()
        & array_length("]").eqNullSafe(1)
        & array_length(",0]").eqNullSafe(2)
    )


def _parse_json_map(text: Column) -> Column:
    return F.from_json(text, "map<string,string>", STRICT_JSON_OPTIONS)
