"""Audit trails: all logged changes for a key, formatted as a string such as ``I@120, U@135``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import KEY_COLUMNS
from tidemark.operators.parts import PART_BYTES, concat_parts, build_ordered_parts
from tidemark.operators.skew import SkewAwareGroups, PrecedingAggregator

SEPARATOR = ", "


def audit_trail_parts(items: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Return each key's trail in parts, with their ``entries`` count and ``first_reported`` time.

    See ``build_ordered_parts`` for the part format. ``items`` are logged items with their run's
    entity and ``started`` time. A change logged by several runs is deduplicated to one entry. Even
    a hot key that holds most of the items is distributed across all tasks.
    """
    build_parts = partial(_build_trail_parts, part_bytes=part_bytes)
    return SkewAwareGroups(items, KEY_COLUMNS).process(
        items, build_parts, distinct_by=["version"]
    )


def audit_trails(items: DataFrame) -> DataFrame:
    """Return each key's full ``trail`` as one string. Use ``audit_trail_parts`` for huge trails."""
    aggregations = F.sum("entries").alias("entries"), F.min("first_reported").alias(
        "first_reported"
    )

    def build_full_trails(df: DataFrame, preceding: PrecedingAggregator) -> DataFrame:
        return concat_parts(
            _build_trail_parts(df, preceding, PART_BYTES),
            KEY_COLUMNS,
            SEPARATOR,
            aggregations,
        )

    trails = SkewAwareGroups(items, KEY_COLUMNS).process(
        items, build_full_trails, distinct_by=["version"]
    )
    return trails.withColumnRenamed("text", "trail")


def _build_trail_parts(
    items: DataFrame, preceding: PrecedingAggregator, part_bytes: int
) -> DataFrame:
    entry_columns = ["version", "operation"]
    entries = items.groupBy(*KEY_COLUMNS, *entry_columns).agg(
        F.min("started").alias("started")
    )
    aggregations = F.count("*").alias("entries"), F.min("started").alias(
        "first_reported"
    )
    entry_text = F.concat_ws("@", "operation", "version")
    return build_ordered_parts(
        entries,
        preceding,
        KEY_COLUMNS,
        entry_columns,
        entry_text,
        SEPARATOR,
        part_bytes,
        aggregations,
    )
