"""Consistency checks across the journal, logs, registry and exports."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.names import (
    LOCATION_JOIN_KEYS,
    TABLE_NAME_JOIN_KEYS,
    fold,
    with_location_keys,
)
from tidemark.functions.row_keys import is_json_object
from tidemark.operators.changes import (
    CHANGE_KEY_COLUMNS,
    KEY_COLUMNS,
    deduplicate_changes,
    filter_valid_changes,
    with_key_columns,
)
from tidemark.operators.integrity import count_child_rows
from tidemark.operators.skew import SkewAwareGroups, PrecedingAggregator, join_lookup
from tidemark.operators.snapshots import diff_snapshots
from tidemark.operators.tracking import (
    with_catalog_join_keys,
    with_source_location,
    logged_items,
    with_watermarks,
)
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import ForeignKey, Table

_COMMIT_KEY = ["entity_id", "version"]


def find_missing_parents(
    read_table: Callable[[Table], DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return foreign key values missing from the parent table, with their ``child_rows`` count."""

    def find_orphans(foreign_key: ForeignKey) -> DataFrame:
        column = foreign_key.column
        return (
            count_child_rows(read_table(foreign_key.child), column)
            .join(read_table(foreign_key.parent), column, "left_anti")
            .select(
                F.lit(foreign_key.child.name).alias("child_table"),
                F.col(column).alias("missing_id"),
                "child_rows",
            )
        )

    return reduce(DataFrame.unionByName, map(find_orphans, foreign_keys))


def find_run_item_mismatches(version_log: DataFrame, item_log: DataFrame) -> DataFrame:
    """Return runs whose change count or version does not match their logged items."""
    item_stats = item_log.groupBy("run_id").agg(
        F.count("*").alias("items"), F.max("version").alias("item_version")
    )
    return (
        version_log.join(item_stats, "run_id", "left")
        .fillna(0, "items")
        .selectExpr(
            "run_id",
            "entity_id",
            "change_count",
            "items",
            "version",
            "item_version",
            "change_count != items AS count_differs",
            "NOT version <=> item_version AS version_differs",
        )
        .filter("count_differs OR version_differs")
    )


def find_missed_changes(
    journal: DataFrame, version_log: DataFrame, item_log: DataFrame
) -> DataFrame:
    """Return keys whose latest change at or below the watermark was never logged.

    Late-arriving data is one cause. ``will_heal`` is true if the key also has a newer change, so
    the next extraction will report it anyway.
    """
    version_up_to_watermark = F.expr("IF(version <= mark, version, NULL)")
    latest_changes = (
        with_watermarks(filter_valid_changes(journal), version_log)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max(version_up_to_watermark).alias("version"),
            F.char(F.max_by(F.ascii("operation"), version_up_to_watermark)).alias(
                "operation"
            ),
            F.max_by("landed_ts", version_up_to_watermark).alias("landed_ts"),
            F.expr("bool_or(version > mark) AS will_heal"),
        )
    )
    items = logged_items(item_log, version_log)
    logged_versions = items.groupBy(*KEY_COLUMNS).agg(
        F.max("version").alias("logged_version")
    )
    return latest_changes.join(logged_versions, KEY_COLUMNS, "left").filter(
        "version > coalesce(logged_version, 0)"
    )


def find_duplicate_items(item_log: DataFrame, version_log: DataFrame) -> DataFrame:
    """Return duplicate log items, each paired with the item to keep (from the earliest run)."""
    items = logged_items(item_log, version_log, "started")
    earliest_item = F.min(F.struct("started", "run_id", "item_id")).alias("kept")
    duplicate_groups = (
        items.groupBy(*CHANGE_KEY_COLUMNS)
        .agg(earliest_item, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        join_lookup(items, duplicate_groups, CHANGE_KEY_COLUMNS)
        .filter("item_id != kept.item_id")
        .selectExpr(
            "item_id",
            "run_id",
            *CHANGE_KEY_COLUMNS,
            "kept.item_id AS kept_item_id",
            "kept.run_id AS kept_run_id",
        )
    )


def find_order_violations(journal: DataFrame) -> DataFrame:
    """Return changes that violate their key's operation order or their entity's timestamp order."""
    out_of_order_commits = SkewAwareGroups(journal, ["entity_id"]).process(
        journal, _out_of_order_commits
    )
    changes_with_previous = SkewAwareGroups(journal, KEY_COLUMNS).process(
        journal, _with_previous_change
    )
    return (
        join_lookup(
            changes_with_previous,
            out_of_order_commits,
            _COMMIT_KEY,
            "left",
            skewed_like=journal,
        )
        .selectExpr(
            *KEY_COLUMNS,
            "version",
            "operation",
            "previous.operation AS previous_operation",
            "coalesce((operation = 'I') != (previous.operation = 'D'), false) AS bad_sequence",
            "coalesce(commit_ts < clock, false) AS clock_back",
        )
        .filter("bad_sequence OR clock_back")
    )


def find_snapshot_journal_gaps(
    snapshots: DataFrame, journal: DataFrame, key_schema: StructType
) -> DataFrame:
    """Return differences between a table's snapshots that have no matching journal change.

    Differences and changes are unioned into one history per key, so each difference can look up
    the latest preceding change without a join against all of the key's changes.
    """
    keys = key_schema.names
    changes = with_key_columns(filter_valid_changes(journal), key_schema).select(
        *keys, "version"
    )
    changes = changes.distinct().withColumn("changed_at", F.col("version"))
    differences = diff_snapshots(snapshots, keys).drop("commit_ts")
    history = materialize(differences.unionByName(changes, allowMissingColumns=True))
    return (
        SkewAwareGroups(history, keys)
        .preceding(
            history, ["version", "snapshot_no"], last_change=(F.max, "changed_at")
        )
        .filter("snapshot_no IS NOT NULL")
        .filter("last_change IS NULL OR last_change <= previous_version")
        .select("snapshot_no", *keys, "operation")
    )


def find_registry_drift(
    authorities: DataFrame, entities: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each authority's tables that differ between registry and catalog, with a ``finding``."""
    grouped_catalog = with_catalog_join_keys(catalog).groupBy(
        *LOCATION_JOIN_KEYS, *TABLE_NAME_JOIN_KEYS
    )
    locations = with_location_keys(authorities).select(
        "authority_id", *LOCATION_JOIN_KEYS
    )
    catalog_tables = join_lookup(
        grouped_catalog.agg(F.bool_or("tracked").alias("tracked")),
        locations,
        LOCATION_JOIN_KEYS,
    )
    registered_tables = (
        with_source_location(entities, authorities)
        .groupBy("authority_id", *TABLE_NAME_JOIN_KEYS)
        .agg(
            F.count("*").alias("entities"), F.expr("bool_or(active <=> true) AS active")
        )
    )
    finding_expr = """CASE
        WHEN tracked IS NULL THEN 'missing'
        WHEN tracked AND entities IS NULL THEN 'unregistered'
        WHEN entities > 1 THEN 'registered_twice'
        WHEN active AND NOT tracked THEN 'untracked'
        WHEN tracked AND NOT active THEN 'inactive' END AS finding"""
    return (
        registered_tables.join(
            catalog_tables, ["authority_id", *TABLE_NAME_JOIN_KEYS], "full_outer"
        )
        .selectExpr(
            "authority_id",
            "schema_key AS schema_name",
            "table_key AS name",
            finding_expr,
        )
        .filter("finding IS NOT NULL")
    )


def find_key_schema_drift(journal: DataFrame, entity_keys: DataFrame) -> DataFrame:
    """Return sets of key columns in the journal that differ from the registered key columns.

    A key that is not a JSON object is reported with the shape ``?``.
    """
    key_names = F.when(is_json_object("row_key"), F.json_object_keys("row_key"))
    # Pre-aggregate so names are normalized and sorted once per distinct list, not once per change.
    by_key_names = deduplicate_changes(journal).groupBy(
        "entity_id", key_names.alias("names")
    )
    key_name_stats = by_key_names.agg(
        F.count("*").alias("changes"),
        F.min("version").alias("low"),
        F.max("version").alias("high"),
    )
    seen_shape = F.coalesce(_key_signature("names"), F.lit("?")).alias("seen_shape")
    observed_schemas = key_name_stats.groupBy("entity_id", seen_shape).agg(
        F.sum("changes").alias("changes"),
        F.min("low").alias("first_version"),
        F.max("high").alias("last_version"),
    )
    registered_schemas = entity_keys.groupBy("entity_id").agg(
        _key_signature(F.collect_set("column_name")).alias("registered_shape")
    )
    return (
        join_lookup(observed_schemas, registered_schemas, "entity_id", "left")
        .filter("NOT seen_shape <=> registered_shape")
        .select(
            "entity_id",
            "seen_shape",
            "registered_shape",
            "changes",
            "first_version",
            "last_version",
        )
    )


def _out_of_order_commits(
    journal: DataFrame, preceding: PrecedingAggregator
) -> DataFrame:
    """Return commits with a change older than ``clock``, the latest timestamp of lower versions."""
    timestamp_bounds = F.min("commit_ts").alias("earliest"), F.max("commit_ts").alias(
        "latest"
    )
    commits = filter_valid_changes(journal).groupBy(*_COMMIT_KEY).agg(*timestamp_bounds)
    with_running_max = preceding(commits, ["version"], clock=(F.max, "latest"))
    return with_running_max.filter("earliest < clock").select(*_COMMIT_KEY, "clock")


def _with_previous_change(
    journal: DataFrame, preceding: PrecedingAggregator
) -> DataFrame:
    changes = deduplicate_changes(journal, "operation", "commit_ts")
    return preceding(
        changes, ["version"], previous=(F.max, F.struct("version", "operation"))
    )


def _key_signature(key_names: Column | str) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(F.transform(key_names, fold))), ","
    )
