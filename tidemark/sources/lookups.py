"""Look up IDs in a large stored table without a full scan.

A join cannot skip files, but a literal predicate can: Parquet checks it against the min/max
statistics of each row group and page, and against the Bloom filter of a sorted ID column. The
lookup IDs, however many, are therefore summarized as a bounded number of ranges and single values.
This only narrows the scan; an exact join always follows.
"""

import operator
from collections.abc import Collection
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import Store
from tidemark.sources.tables import Table

# IDs are binned by their distance from the max ID on a log scale, with this many bins per doubling.
# This gives recent IDs a fine resolution and caps the number of bins at 4,097.
_CELLS_PER_BIT = 64
MAX_RANGES = 16

IdRanges = list[tuple[int, int]]


def compute_id_ranges(ids_df: DataFrame, column: str, max_id: int) -> IdRanges:
    """Return sorted ``(first, last)`` ranges covering all IDs in ``ids_df`` up to ``max_id``.

    At most ``MAX_RANGES`` ranges span multiple values. They are split at the widest gaps.
    """
    distance = F.lit(max_id).cast("decimal(20, 0)") - F.col(column)
    bins_df = (
        ids_df.filter(F.col(column) <= max_id)
        .groupBy(F.floor(_CELLS_PER_BIT * F.log2(distance + 1)))
        .agg(F.min(column), F.max(column))
    )
    bounds = sorted((first, last) for _, first, last in bins_df.collect())
    spans = [(first, last) for first, last in bounds if first < last]
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    splits = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(spans)})
    merged = [(spans[start][0], spans[end - 1][1]) for start, end in pairwise(splits)]
    return sorted(merged + [(first, last) for first, last in bounds if first == last])


def in_ranges(column: str, ranges: IdRanges) -> Column:
    """Build a predicate matching any of the ranges that can be pushed down to the file scan."""
    in_filter = F.col(column).isin([first for first, last in ranges if first == last])
    range_filters = (
        F.col(column).between(first, last) for first, last in ranges if first < last
    )
    return reduce(operator.or_, range_filters, in_filter)


def read_candidate_rows(
    store: Store,
    table: Table,
    column: str,
    ids_df: DataFrame,
    batches: Collection[int] | None = None,
) -> DataFrame | None:
    """Read rows whose ID may be in ``ids_df`` from ``batches`` (all batches by default).

    Returns ``None`` if no row can match. IDs above the max stored ID are guaranteed to be new, so
    monotonically increasing IDs require no table read.
    """
    if not (store.batches(table) if batches is None else batches):
        return None
    ranges = compute_id_ranges(ids_df, column, store.highest_id(table, column))
    return (
        store.read_batches(table, batches).filter(in_ranges(column, ranges))
        if ranges
        else None
    )
