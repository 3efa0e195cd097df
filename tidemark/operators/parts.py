"""Ordered string aggregation into numbered, size-bounded parts, for text too long for one value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import PrecedingAggregator
from tidemark.operators.text import ordered_list

PART_BYTES = 1 << 20


def build_ordered_parts(
    df: DataFrame,
    preceding: PrecedingAggregator,
    by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    separator: str = "",
    part_bytes: int = PART_BYTES,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Build each group's ``ordered_list`` in parts, skipping null values.

    Returns one row per part with ``part_no``, ``start``, ``text`` and ``measures``. Each value is
    assigned to the ``part_bytes`` range containing its start offset, so a part exceeds that size by
    at most one value, and oversized values can leave gaps in the part numbers. ``start`` is the
    part's UTF-8 byte offset in the full text. Concatenating the parts in order with ``separator``
    reproduces that text.

    Offsets are a running sum computed by ``preceding``, which ``SkewAwareGroups.process`` supplies.
    It range-partitions hot groups so that no task processes an entire hot group. The result does
    not depend on the partition boundaries.
    """
    if part_bytes < 1:
        raise ValueError("A part must have room for at least one byte.")
    non_null_rows = df.withColumn("_value", value).filter("_value IS NOT NULL")
    size_bytes = F.octet_length("_value").cast("bigint") + len(separator.encode())
    with_offsets = preceding(
        non_null_rows, order_by, _start=(F.sum, size_bytes)
    ).fillna(0, "_start")
    return ordered_list(
        with_offsets,
        [*by, F.expr(f"_start DIV {part_bytes} + 1 AS part_no")],
        ["_start"],
        separator,
        [F.min("_start").alias("start"), *measures],
        text="_value",
    )


def concat_parts(
    parts: DataFrame,
    by: Sequence[str],
    separator: str = "",
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Concatenate each group's parts in a single task. Spark limits the full ``text`` to 2 GB."""
    return ordered_list(parts, by, ["part_no"], separator, measures, text="text")
