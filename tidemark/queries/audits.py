"""Audit queries that find inconsistencies between the journal, logs, registry and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.queries.common import (
    BIN_CHANGES_CTE,
    BIN_KEY_SCHEMA,
    CHANGES_CTE,
    DIFFERENCES_CTE,
    LOGGED_CTE,
    PENDING_CTE,
    read_bin_journal,
    read,
    names_match_sql,
)
from tidemark.reports import audits
from tidemark.sources.tables import (
    AUTHORITIES,
    CATALOG,
    CHANGE_ENTITY_FK,
    CONTROL_FOREIGN_KEYS,
    ENTITIES,
    ENTITY_KEYS,
    ITEM_LOG,
    JOURNAL,
    SNAPSHOTS,
    VERSION_LOG,
)

CHECKED_REFERENCES = (*CONTROL_FOREIGN_KEYS, CHANGE_ENTITY_FK)


def control_table_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values in the registry, journal and logs that have no parent row."""
    return audits.find_missing_parents(
        lambda table: table.read(spark, folder), CHECKED_REFERENCES
    )


CONTROL_TABLE_ORPHANS_SQL = """
SELECT child_table, missing_id, count(*) AS child_rows FROM (
    SELECT 'entities', authority_id FROM entities ANTI JOIN authorities USING (authority_id)
    UNION ALL SELECT 'entity_keys', entity_id FROM entity_keys ANTI JOIN entities USING (entity_id)
    UNION ALL SELECT 'version_log', entity_id FROM version_log ANTI JOIN entities USING (entity_id)
    UNION ALL SELECT 'item_log', run_id FROM item_log ANTI JOIN version_log USING (run_id)
    UNION ALL
    SELECT 'change_journal', entity_id FROM change_journal ANTI JOIN entities USING (entity_id)
) orphans(child_table, missing_id) GROUP BY ALL"""


def run_item_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs whose change count or version does not match their logged items."""
    return audits.find_run_item_mismatches(*read(spark, folder, VERSION_LOG, ITEM_LOG))


RUN_ITEM_MISMATCHES_SQL = """
SELECT run_id, entity_id, change_count, count(item_id) AS items, v.version,
    max(i.version) AS item_version, change_count != items AS count_differs,
    v.version IS DISTINCT FROM item_version AS version_differs
FROM version_log v LEFT JOIN item_log i USING (run_id)
GROUP BY run_id, entity_id, change_count, v.version HAVING count_differs OR version_differs"""


def missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys whose latest change at or below the watermark was never logged."""
    return audits.find_missed_changes(
        *read(spark, folder, JOURNAL, VERSION_LOG, ITEM_LOG)
    ).select(
        "entity_id",
        "row_key",
        "version",
        "operation",
        "landed_ts",
        "logged_version",
        "will_heal",
    )


MISSED_CHANGES_SQL = f"""
WITH {PENDING_CTE}, {LOGGED_CTE},
behind AS (
    FROM changes ANTI JOIN pending USING (entity_id, row_key, version)
    QUALIFY version = max(version) OVER (PARTITION BY entity_id, row_key)),
reported AS (SELECT entity_id, row_key, max(version) AS logged_version FROM logged GROUP BY ALL)
SELECT entity_id, row_key, version, operation, landed_ts, logged_version,
    EXISTS (FROM pending p WHERE p.entity_id = b.entity_id AND p.row_key = b.row_key) AS will_heal
FROM behind b LEFT JOIN reported USING (entity_id, row_key)
WHERE logged_version IS NULL OR logged_version < version"""


def doubly_logged_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate items logged by overlapping runs, along with the item to keep for each."""
    return audits.find_duplicate_items(*read(spark, folder, ITEM_LOG, VERSION_LOG))


DOUBLY_LOGGED_ITEMS_SQL = f"""
WITH {LOGGED_CTE}
SELECT item_id, run_id, entity_id, row_key, version,
    first(item_id) OVER copies AS kept_item_id, first(run_id) OVER copies AS kept_run_id
FROM logged
WINDOW copies AS (PARTITION BY entity_id, row_key, version ORDER BY started, run_id, item_id)
QUALIFY item_id != kept_item_id"""


def journal_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes with an invalid operation sequence or an out-of-order commit timestamp."""
    return audits.find_order_violations(JOURNAL.read(spark, folder))


JOURNAL_ORDER_VIOLATIONS_SQL = f"""
WITH {CHANGES_CTE},
placed AS (
    SELECT *,
        lag(operation) OVER (PARTITION BY entity_id, row_key ORDER BY version)
            AS previous_operation,
        max(commit_ts) OVER (PARTITION BY entity_id ORDER BY version
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM changes)
SELECT entity_id, row_key, version, operation, previous_operation,
    (previous_operation || operation IN ('II', 'UI', 'DU', 'DD')) IS TRUE AS bad_sequence,
    (clock > commit_ts) IS TRUE AS clock_back
FROM placed WHERE bad_sequence OR clock_back"""


def snapshot_journal_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find warehouse bins that changed between two snapshots with no matching journal entry."""
    snapshots = SNAPSHOTS.read(spark, folder)
    return audits.find_snapshot_journal_gaps(
        snapshots, read_bin_journal(spark, folder), BIN_KEY_SCHEMA
    )


SNAPSHOT_JOURNAL_GAPS_SQL = f"""
WITH {CHANGES_CTE}, {BIN_CHANGES_CTE}, {DIFFERENCES_CTE}
SELECT snapshot_no, site_no, sku, operation FROM differences d WHERE NOT EXISTS (
    FROM bin_changes c WHERE c.site_no = d.site_no AND c.sku = d.sku
        AND c.version > d.previous_version AND c.version <= d.version)"""


def registry_catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find source tables that are missing, unregistered, registered twice, untracked or inactive."""
    return audits.find_registry_drift(
        *read(spark, folder, AUTHORITIES, ENTITIES, CATALOG)
    )


REGISTRY_CATALOG_DRIFT_SQL = f"""
WITH sides AS (
    SELECT authority_id, schema_name, e.name, e.active IS TRUE AS active, NULL AS tracked
    FROM entities e JOIN authorities USING (authority_id)
    UNION ALL
    SELECT authority_id, schema_name, s.name, NULL, tracked
    FROM authorities a JOIN source_tables s ON {names_match_sql("a", "s", "server_name", "database_name")})
SELECT authority_id, upper(rtrim(schema_name, ' ')) AS schema_name, upper(rtrim(name, ' ')) AS name,
    CASE WHEN count(tracked) = 0 THEN 'missing'
        WHEN bool_or(tracked) AND count(active) = 0 THEN 'unregistered'
        WHEN count(active) > 1 THEN 'registered_twice'
        WHEN bool_or(active) AND NOT bool_or(tracked) THEN 'untracked'
        WHEN bool_or(tracked) AND NOT bool_or(active) THEN 'inactive' END AS finding
FROM sides GROUP BY 1, 2, 3 HAVING finding IS NOT NULL"""


def key_shape_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose journal key columns differ from their registered key columns."""
    return audits.find_key_schema_drift(*read(spark, folder, JOURNAL, ENTITY_KEYS))


_SHAPE = """coalesce(array_to_string(
    list_sort(list_distinct([upper(rtrim(name, ' ')) FOR name IN names])), ','), '')"""
KEY_SHAPE_DRIFT_SQL = f"""
WITH {CHANGES_CTE},
seen AS (
    SELECT entity_id, version, try_cast(row_key AS JSON) AS key, json_keys(key) AS names,
        if(json_type(key) = 'OBJECT', {_SHAPE}, '?') AS seen_shape
    FROM changes),
registered AS (
    SELECT entity_id, {_SHAPE} AS registered_shape
    FROM (SELECT entity_id, list(column_name) AS names FROM entity_keys GROUP BY entity_id))
SELECT entity_id, seen_shape, registered_shape, count(*) AS changes,
    min(version) AS first_version, max(version) AS last_version
FROM seen LEFT JOIN registered USING (entity_id)
WHERE seen_shape IS DISTINCT FROM registered_shape GROUP BY ALL"""
