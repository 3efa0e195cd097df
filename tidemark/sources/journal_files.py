"""Read journal files in JSON Lines format: one change per line, with a base64-encoded context."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.row_keys import STRICT_JSON_OPTIONS, is_json_object
from tidemark.sources.tables import JOURNAL

_IS_VALID_ROW = """row._corrupt_record IS NULL
    AND row.entity_id IS NOT NULL AND row.commit_ts IS NOT NULL AND row.landed_ts IS NOT NULL"""

# from_json would silently drop a second record on the same line. Fast path: a line whose only braces
# outside strings are its first and last characters has no second record and can skip the full check.
_FLAT_JSON_OBJECT_PATTERN = r'\A\{(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+\}\z'


def read_journal_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse every non-blank line under ``path`` into the journal columns.

    A line that does not match the schema, or lacks the entity ID or a timestamp, is preserved
    verbatim in ``unreadable_line``, which is null for valid lines.
    """
    parsed_row = F.from_json(
        "value", f"{JOURNAL.ddl}, _corrupt_record string", STRICT_JSON_OPTIONS
    )
    is_single_object = F.col("value").rlike(_FLAT_JSON_OBJECT_PATTERN) | is_json_object(
        "value"
    )
    unreadable_line = F.when(
        ~(F.expr(_IS_VALID_ROW) & is_single_object), F.col("value")
    )
    return (
        spark.read.text(str(path))
        .filter("trim(value) != ''")
        .select("value", parsed_row.alias("row"))
        .select("row.*", unreadable_line.alias("unreadable_line"))
        .drop("_corrupt_record")
    )
