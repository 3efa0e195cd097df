"""Validate and deduplicate change journal rows, and aggregate them to one net change per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tidemark.functions.names import fold
from tidemark.functions.row_keys import encode_key, parse_key_to_map
from tidemark.functions.times import timestamp_literal
from tidemark.operators.skew import SkewAwareGroups, PrecedingAggregator

OPERATIONS = ("I", "U", "D")
KEY_COLUMNS = ["entity_id", "row_key"]
CHANGE_KEY_COLUMNS = [*KEY_COLUMNS, "version"]

_IS_CHANGE_COL = "_is_change"
_KNOWN_COL = "_known"


def is_valid_change() -> Column:
    """Check that a journal row has a non-null key, a positive version and a known operation."""
    return F.expr(f"row_key IS NOT NULL AND version > 0 AND operation IN {OPERATIONS}")


def filter_valid_changes(journal: DataFrame) -> DataFrame:
    """Return valid journal rows. Duplicates are kept, as they don't affect net changes or maxima."""
    return journal.filter(is_valid_change())


def deduplicate_changes(journal: DataFrame, *columns: str) -> DataFrame:
    """Return distinct valid changes (entity, key, version and ``columns``). Use before counting."""
    return (
        filter_valid_changes(journal).select(*CHANGE_KEY_COLUMNS, *columns).distinct()
    )


def commit_time_bounds(changes: DataFrame) -> tuple[Column, Column]:
    """Return the min and max commit timestamps as literals, to enable data skipping in scans."""
    bounds = changes.agg(F.min("commit_ts"), F.max("commit_ts")).first()
    return timestamp_literal(bounds[0]), timestamp_literal(bounds[1])


def keep_first_arrivals(changes: DataFrame, *aggs: Column) -> DataFrame:
    """Deduplicate redelivered changes, keeping the earliest ``landed_ts`` of each."""
    dedup_columns = [
        name for name in changes.columns if name not in ("landed_ts", _KNOWN_COL)
    ]
    return changes.groupBy(*dedup_columns).agg(
        F.min("landed_ts").alias("landed_ts"), *aggs
    )


def filter_new_changes(
    changes: DataFrame,
    existing: DataFrame,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``changes`` not in ``existing``, deduplicated with ``keep_first_arrivals``.

    Duplicates share a commit timestamp, so only the overlapping time range of ``existing`` is read.
    The cost therefore scales with the time range of the incoming batch, not with the full history.
    ``partitioner`` may repartition the rows for downstream use, but must keep duplicates in the
    same partition.
    """
    bounds = commit_time_bounds(changes)
    overlap = existing.filter(F.col("commit_ts").between(*bounds))
    if "commit_date" in existing.columns:
        overlap = overlap.filter(F.col("commit_date").between(*map(F.to_date, bounds)))
    # Aggregating the union removes both duplicates and existing changes in a single shuffle.
    combined = changes.withColumn(_KNOWN_COL, F.lit(False)).union(
        overlap.select(*changes.columns, F.lit(True))
    )
    combined = partitioner(combined) if partitioner else combined
    return (
        keep_first_arrivals(combined, F.bool_or(_KNOWN_COL).alias(_KNOWN_COL))
        .filter(~F.col(_KNOWN_COL))
        .drop(_KNOWN_COL)
    )


def net_operation(order: Column | str = "version") -> Column:
    """Aggregate a key's operations to D if the last is D, else I if the first is I, else U.

    Operations are compared as character codes because a fixed-width aggregation buffer lets Spark
    use hash aggregation. Strings would force a sort on both sides of the shuffle.
    """
    code = F.ascii("operation")
    return (
        F.when(F.max_by(code, order) == ord("D"), "D")
        .when(F.min_by(code, order) == ord("I"), "I")
        .otherwise("U")
    )


def net_changes(
    changes: DataFrame,
    keys: Sequence[Column | str],
    *aggs: Column,
    order: Column | str = "version",
) -> DataFrame:
    """Return one row per key with its net operation and its latest change's version and context.

    ``aggs`` are additional aggregates to compute in the same pass.
    """
    latest_columns = [
        name for name in ("version", "context") if name in changes.columns
    ]
    return changes.groupBy(*keys).agg(
        *(F.max_by(name, order).alias(name) for name in latest_columns),
        net_operation(order).alias("operation"),
        *aggs,
    )


def net_changes_since(
    changes: DataFrame, keys: Sequence[str], since: int = 0, until: int | None = None
) -> DataFrame:
    """Return net changes for ``since < version <= until``, pushing the bounds down to the scan."""
    in_range = changes.filter(F.col("version") > since)
    if until is not None:
        in_range = in_range.filter(F.col("version") <= until)
    return net_changes(in_range, keys)


def net_ignoring_case(changes: DataFrame, key_schema: StructType) -> DataFrame:
    """Compute one table's net changes by typed key, normalizing string keys with ``fold``.

    Each key keeps the spelling from its latest change. The ``changes`` column counts its changes.
    """
    string_keys = [
        field.name for field in key_schema if field.dataType.typeName() == "string"
    ]
    keys = [
        fold(name).alias(f"_{name}") if name in string_keys else name
        for name in key_schema.names
    ]
    order = F.struct("version", "row_key")
    latest_keys = (F.max_by(name, order).alias(name) for name in string_keys)
    typed = with_key_columns(changes, key_schema)
    netted = net_changes(
        typed, keys, *latest_keys, F.count("*").alias("changes"), order=order
    )
    return netted.select(*key_schema.names, "version", "operation", "changes")


def net_changes_from_other_writers(changes: DataFrame, own_context: bytes) -> DataFrame:
    """Compute net changes, excluding keys modified only by the writer with ``own_context``.

    ``changes`` must already be deduplicated.
    """
    is_own = F.col("context").eqNullSafe(F.lit(own_context))
    counts = F.count_if(is_own).alias("own_changes"), F.count_if(~is_own).alias(
        "foreign_changes"
    )
    return net_changes(changes, KEY_COLUMNS, *counts).filter("foreign_changes > 0")


def operation_counts() -> list[Column]:
    """Return aggregate expressions that count ``inserts``, ``updates`` and ``deletes``."""
    aliases = zip(OPERATIONS, ("inserts", "updates", "deletes"))
    return [
        F.expr(f"count_if(operation = '{code}') AS {name}") for code, name in aliases
    ]


def summarize_changes(
    changes: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute the max ``version``, ``change_count`` and counts by operation, overall or per group.

    If ``groups`` is given, only its groups are summarized, and those without changes get a null
    version and zero counts. Its other columns are passed through, taking the maximum when a group
    has multiple rows.
    """
    aggs = F.max("version").alias("version"), F.count(_IS_CHANGE_COL).alias(
        "change_count"
    )
    change_rows = changes.select(
        *by, "version", "operation", F.lit(True).alias(_IS_CHANGE_COL)
    )
    if groups is None:
        return change_rows.groupBy(*by).agg(*aggs, *operation_counts())
    # Aggregating the union takes a single shuffle; a join would add another.
    passthrough_aggs = (
        F.max(name).alias(name) for name in groups.columns if name not in by
    )
    return (
        change_rows.unionByName(
            groups.withColumn(_KNOWN_COL, F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*by)
        .agg(
            *passthrough_aggs,
            *aggs,
            *operation_counts(),
            F.bool_or(_KNOWN_COL).alias(_KNOWN_COL),
        )
        .filter(_KNOWN_COL)
        .drop(_KNOWN_COL)
    )


def project_change_keys(
    changes: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Encode the typed key as ``row_key`` and select it with version, operation and ``columns``."""
    row_key = encode_key(changes.schema, keys).alias("row_key")
    return changes.select(row_key, "version", "operation", *columns)


def with_key_columns(changes: DataFrame, key_schema: StructType) -> DataFrame:
    """Add typed key columns parsed from ``row_key``, dropping rows where any fails to parse."""
    key_map = F.col("_members")
    typed_key = F.struct(
        *(
            _cast_key_value(key_map[f.name], f.dataType).alias(f.name)
            for f in key_schema
        )
    )
    # Filters aren't pushed below a generator, so the JSON is parsed once rather than once per use.
    return (
        changes.withColumn("_members", parse_key_to_map("row_key"))
        .select(*changes.columns, F.inline(F.array(typed_key)))
        .dropna(subset=key_schema.names)
    )


def explode_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``row_key`` to one row per key column: ``ordinal``, ``column_name``, ``key_value``."""
    key_entries = F.posexplode(parse_key_to_map("row_key")).alias(
        "ordinal", "column_name", "key_value"
    )
    return df.select(*columns, key_entries).withColumn("ordinal", F.col("ordinal") + 1)


def key_lifetimes(journal: DataFrame) -> DataFrame:
    """Split each key's history after every delete and return one summary row per lifetime."""
    return SkewAwareGroups(journal, KEY_COLUMNS).process(journal, _aggregate_lifetimes)


def _aggregate_lifetimes(
    journal: DataFrame, preceding: PrecedingAggregator
) -> DataFrame:
    delete_count = F.sum, F.expr("CAST(operation = 'D' AS INT)")
    history = preceding(
        deduplicate_changes(journal, "operation"), ["version"], deaths=delete_count
    )
    lifetime_no = F.expr("CAST(coalesce(deaths, 0) + 1 AS INT) AS life_no")
    starts_with_insert = F.min_by(F.col("operation") == "I", "version")
    return history.groupBy(*KEY_COLUMNS, lifetime_no).agg(
        F.when(starts_with_insert, F.min("version")).alias("inserted_version"),
        F.expr("max(IF(operation = 'D', version, NULL)) AS deleted_version"),
        F.max("version").alias("last_version"),
        F.expr("count_if(operation = 'U') AS updates"),
    )


def _cast_key_value(raw_value: Column, data_type: DataType) -> Column:
    if data_type.typeName() == "binary":
        return F.try_to_binary(raw_value, F.lit("base64"))
    if data_type.typeName() == "timestamp":
        return F.concat(raw_value, F.lit("Z")).try_cast(data_type)
    return raw_value.try_cast(data_type)
