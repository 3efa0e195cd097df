"""XML serialisation with element names taken from the data, which ``to_xml`` cannot escape."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escapes for characters that a parser would otherwise normalise or read as markup.
_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ATTRIBUTE_ESCAPES = _TEXT_ESCAPES | {'"': "&quot;", "\n": "&#10;", "\t": "&#9;"}

# Characters that are invalid in XML 1.0, even when escaped.
FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

# Letters that every edition of XML allows in names: Latin, Greek, Cyrillic, kana, Han and Hangul.
_NAME_START_CHARS = (
    r"A-Za-z_\xC0-\xD6\xD8-\xF6\xF8-\x{131}\x{134}-\x{13E}\x{141}-\x{148}\x{14A}-\x{17E}"
    r"\x{38E}-\x{3A1}\x{3A3}-\x{3CE}\x{401}-\x{40C}\x{40E}-\x{44F}\x{451}-\x{45C}"
    r"\x{3041}-\x{3094}\x{30A1}-\x{30FA}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
)
_NAME_CHARS = _NAME_START_CHARS + r"0-9.\-"
_ESCAPED_NAME_CHARACTER = r"_x([0-9A-F]{4,6})_"


def escape_text(text: Column | str) -> Column:
    """Escape element content so that it round-trips through an XML parser."""
    return _escape(text, _TEXT_ESCAPES)


def unescape(text: Column) -> Column:
    """Decode the five predefined XML entities."""
    for name, character in {
        "lt": "<",
        "gt": ">",
        "quot": '"',
        "apos": "'",
        "amp": "&",
    }.items():
        text = F.replace(text, F.lit(f"&{name};"), F.lit(character))
    return text


def escape_name(name: Column) -> Column:
    """Escape a column name as an XML element name: ``Unit Cost`` becomes ``Unit_x0020_Cost``."""

    def escape_character(character: Column, index: Column) -> Column:
        is_allowed = character.rlike(f"[{_NAME_START_CHARS}]") | (
            (index > 0) & character.rlike(f"[{_NAME_CHARS}]")
        )
        escaped = F.format_string("_x%04X_", F.ascii(character))
        return F.when(is_allowed & (character != "_"), character).otherwise(escaped)

    is_safe_name = name.rlike(
        rf"\A(?!.*{_ESCAPED_NAME_CHARACTER})[{_NAME_START_CHARS}][{_NAME_CHARS}]*+\z"
    )
    escaped_name = F.array_join(F.transform(F.split(name, ""), escape_character), "")
    return F.when(is_safe_name, name).otherwise(escaped_name)


def encode_base64(value: Column | str) -> Column:
    """Encode as base64, removing the line breaks that Spark inserts every 76 characters."""
    return F.replace(F.base64(value), F.lit("\r\n"))


def build_element(
    name: Column | str, content: Column, /, **attributes: Column
) -> Column:
    """Wrap ``content``, which must already be valid markup, in an XML element.

    Returns null if the content is null. Null attributes are omitted.
    """
    name = F.lit(name)
    rendered_attributes = [
        F.concat(F.lit(f' {key}="'), _escape(value, _ATTRIBUTE_ESCAPES), F.lit('"'))
        for key, value in attributes.items()
    ]
    start_tag = F.concat_ws("", F.lit("<"), name, *rendered_attributes, F.lit(">"))
    return F.concat(start_tag, content, F.lit("</"), name, F.lit(">"))


def _escape(text: Column | str, escapes: dict[str, str]) -> Column:
    text = F.regexp_replace(text, FORBIDDEN_CHARACTERS, "\N{REPLACEMENT CHARACTER}")
    for character, reference in escapes.items():
        text = F.replace(text, F.lit(character), F.lit(reference))
    return text
