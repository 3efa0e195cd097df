"""Skew-aware joins and running aggregates for tables with hot keys.

Grouped aggregations need no skew handling, since Spark partially aggregates before the shuffle.
Joins and windows do: by default they send all rows of a key to the same task.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import identifier
from tidemark.session import (
    broadcast_threshold,
    group_row_limit,
    shuffle_partitions,
    task_rows,
)
from tidemark.sources.scratch import materialize

BLOCK_COL = "_block"
_FOUND_COL = "_found"
_SALT_COL = "_salt"
_BUCKETS_PER_PARTITION = 16
_MIN_BUCKETS = 8192
_SALTS_PER_PARTITION = 4
# Maximum in-memory size of a broadcast lookup, as a multiple of the broadcast threshold.
_MEMORY_FACTOR = 2
# Skip the in-memory size check for files no larger than this fraction of the threshold.
_NEGLIGIBLE_SHARE = 1 / 8
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")

Order = Sequence[Column | str]
Measure = tuple[Callable[[Column | str], Column], Column | str]
PrecedingAggregator = Callable[..., DataFrame]

# Functions that combine an aggregate over prior blocks with its value within the current block.
_COMBINERS = {
    F.sum: lambda prior, current: F.coalesce(prior + current, prior, current),
    F.max: F.greatest,
    F.min: F.least,
}


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` that has few rows per key.

    The lookup is broadcast only if it is within the session's broadcast threshold. If the
    optimizer's estimate exceeds the threshold, the lookup is materialized and its file size is used
    instead. Files can decompress to many times their size, so the in-memory size is checked too.
    A larger lookup uses a shuffle join with salted hot keys; ``skewed_like`` is an optional table
    in which those keys are cheaper to detect than in ``rows``. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    threshold = broadcast_threshold(rows.sparkSession)
    lookup_bytes = _estimated_bytes(lookup)
    negligible_bytes = _NEGLIGIBLE_SHARE * threshold
    if 0 < threshold < lookup_bytes:
        if (rows_bytes := _estimated_bytes(rows)) <= threshold:
            # In an inner join, Spark would broadcast ``rows`` based on file size alone.
            avoid_broadcast = how == "inner" and rows_bytes > negligible_bytes
            return rows.join(
                lookup.hint("merge") if avoid_broadcast else lookup, keys, how
            )
        lookup = materialize(lookup)
        lookup_bytes = _estimated_bytes(lookup)
    memory_limit = _MEMORY_FACTOR * threshold
    if lookup_bytes <= threshold and (
        lookup_bytes <= negligible_bytes or _in_memory_bytes(lookup) <= memory_limit
    ):
        return rows.join(F.broadcast(lookup), keys, how)
    groups = SkewAwareGroups(rows if skewed_like is None else skewed_like, keys)
    return groups.join(rows, lookup.hint("merge"), how)


def split_by_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with and without a match in ``lookup``, checking its size once."""
    lookup_keys = lookup.groupBy(*on).agg(F.lit(True).alias(_FOUND_COL))
    joined = join_lookup(rows, lookup_keys, on, "left")
    matched = joined.filter(_FOUND_COL)
    unmatched = joined.filter(F.col(_FOUND_COL).isNull())
    return matched.select(*rows.columns), unmatched.select(*rows.columns)


class SkewAwareGroups:
    """Group a table by key columns and detect the groups that are too large for one task.

    The constructor scans ``rows`` once and counts them per hash bucket of the group key. The number
    of buckets depends on the shuffle partition count, not the data. A bucket is *hot* if its row
    count exceeds both the per-task average and ``spark.tidemark.groupRows``. Joins and running
    aggregates use one task per ``spark.tidemark.taskRows`` rows, so task memory does not grow with
    the table. The counts affect only partitioning, never results, so a raw table that is cheap to
    scan can serve as a proxy for tables derived from it.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str]):
        self.by = list(by)
        self._partitions = shuffle_partitions(rows.sparkSession)
        self._task_rows = task_rows(rows.sparkSession)
        typed_keys = [
            F.col(name).try_cast(rows.schema[name].dataType) for name in self.by
        ]
        num_buckets = max(_BUCKETS_PER_PARTITION * self._partitions, _MIN_BUCKETS)
        self._bucket = F.pmod(F.xxhash64(*typed_keys), num_buckets)
        bucket_sizes = dict(rows.groupBy(self._bucket).count().collect())
        self._total = sum(bucket_sizes.values())
        max_group_rows = group_row_limit(rows.sparkSession)
        avg_task_rows = self._total / min(
            self._tasks(self._total), num_buckets / _BUCKETS_PER_PARTITION
        )
        self._hot = [
            bucket
            for bucket, size in bucket_sizes.items()
            if size > max(avg_task_rows, max_group_rows)
        ]
        self._salts = {
            bucket: math.ceil(
                _SALTS_PER_PARTITION * bucket_sizes[bucket] / avg_task_rows
            )
            for bucket in self._hot
        }
        self._blocks = self._tasks(sum(bucket_sizes[bucket] for bucket in self._hot))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of regular groups and the rows of hot groups (``None`` if none are hot).

        Regular rows are partitioned by group, so per-group operations need no further shuffle.
        """
        # Without an explicit partition count, AQE coalesces partitions by their compressed size.
        partition_args = (
            [self._tasks(self._total)] if self._total > self._task_rows else []
        )
        if not self._hot:
            return rows.repartition(*partition_args, *self.by), None
        is_hot = self._bucket.isin(*self._hot)
        return rows.filter(~is_hot).repartition(*partition_args, *self.by), rows.filter(
            is_hot
        )

    def cut(self, hot_rows: DataFrame, order: Order) -> DataFrame:
        """Range-partition hot groups by ``order`` into contiguous blocks numbered in ``BLOCK_COL``.

        A group gets at most one block per task. Spark samples the range boundaries, so the result
        is materialized to ensure that every reader and every retry sees the same blocks.
        """
        partitioned = hot_rows.repartitionByRange(self._blocks, *self.by, *order)
        return materialize(partitioned.withColumn(BLOCK_COL, F.spark_partition_id()))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the group columns, salting hot groups to distribute them across tasks.

        Only the lookup rows of hot buckets are replicated. A row's salt is derived from its input
        partition id, which also distributes identical rows and is stable across task retries.
        """
        # Repartition the lookup and let Spark shuffle ``rows`` to match. A semi or anti join would
        # be pushed below a repartition of ``rows``.
        num_tasks = self._tasks(self._total)
        if not self._salts:
            return rows.join(self._spread(lookup, num_tasks), self.by, how)
        map_entries = ", ".join(
            f"{bucket}L, {num_salts}" for bucket, num_salts in self._salts.items()
        )
        num_salts = F.coalesce(F.expr(f"map({map_entries})")[self._bucket], F.lit(1))
        salted_rows = rows.withColumn(_SALT_COL, F.spark_partition_id() % num_salts)
        salted_lookup = lookup.withColumn(
            _SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_rows.join(
            self._spread(salted_lookup, num_tasks, _SALT_COL),
            [*self.by, _SALT_COL],
            how,
        ).drop(_SALT_COL)

    def process(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, PrecedingAggregator], DataFrame],
        distinct_by: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``transform(rows, preceding)``, which must process each group independently.

        ``preceding(rows, order, name=(F.sum, column), ...)`` adds the sum, maximum or minimum over
        each row's preceding rows in its group (null for the first row). The transform is planned
        once for the regular groups, where it needs a single shuffle, and once for the hot groups.

        A transform that starts by deduplicating holds nearly all of its rows in memory. Set
        ``distinct_by`` to columns that are equal across duplicates, so that hot groups are
        repartitioned by them into small tasks.
        """
        regular_rows, hot_rows = self.split(rows)
        if hot_rows is not None and distinct_by:
            hot_rows = self._spread(hot_rows, self._blocks, *distinct_by)
        result = transform(regular_rows, self._preceding_in_groups)
        return (
            result
            if hot_rows is None
            else result.unionByName(transform(hot_rows, self._preceding_in_blocks))
        )

    def preceding(
        self, rows: DataFrame, order: Order, **measures: Measure
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each group, using ``process``."""
        return self.process(
            rows, lambda df, preceding: preceding(df, order, **measures)
        )

    def _tasks(self, rows: int) -> int:
        return max(self._partitions, math.ceil(rows / self._task_rows))

    def _spread(self, rows: DataFrame, num_tasks: int, *extra_keys: str) -> DataFrame:
        """Repartition by the group columns and ``extra_keys``, unless Spark's shuffle suffices."""
        return (
            rows.repartition(num_tasks, *self.by, *extra_keys)
            if num_tasks > self._partitions
            else rows
        )

    def _preceding_in_groups(
        self, rows: DataFrame, order: Order, **measures: Measure
    ) -> DataFrame:
        return rows.withColumns(_aggregate_preceding(measures, self.by, order))

    def _preceding_in_blocks(
        self, rows: DataFrame, order: Order, **measures: Measure
    ) -> DataFrame:
        """Compute running aggregates per block and combine them with the totals of prior blocks."""
        block_key = ["_group", BLOCK_COL]
        blocks = self.cut(rows, order).withColumn("_group", F.struct(*self.by))
        block_measures = {
            f"_{name}": (agg_fn, f"_{name}") for name, (agg_fn, _) in measures.items()
        }
        prior_totals = (
            blocks.groupBy(*block_key)
            .agg(
                *(
                    agg_fn(value).alias(f"_{name}")
                    for name, (agg_fn, value) in measures.items()
                )
            )
            .withColumns(_aggregate_preceding(block_measures, ["_group"], [BLOCK_COL]))
        )
        combined = {
            name: _COMBINERS[agg_fn](F.col(f"_{name}"), F.col(name))
            for name, (agg_fn, _) in measures.items()
        }
        # Rows of one key compress so well that AQE would otherwise coalesce the blocks again.
        return (
            blocks.repartition(self._blocks, *block_key)
            .withColumns(_aggregate_preceding(measures, block_key, order))
            .join(prior_totals, block_key)
            .withColumns(combined)
            .select(*rows.columns, *measures)
        )


def _aggregate_preceding(
    measures: dict[str, Measure], by: Sequence[str], order: Order
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: agg_fn(value).over(window) for name, (agg_fn, value) in measures.items()
    }


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _in_memory_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size as 8 bytes per row and per field, plus variable-width values."""
    lengths = (
        F.coalesce(
            F.octet_length(F.col(identifier(field.name)).cast("string")), F.lit(0)
        )
        for field in rows.schema
        if field.dataType.typeName() in _VARIABLE_WIDTH_TYPES
    )
    fixed_bytes = F.lit(8 * (1 + len(rows.columns))).cast("bigint")
    return rows.agg(F.sum(sum(lengths, fixed_bytes))).first()[0] or 0
