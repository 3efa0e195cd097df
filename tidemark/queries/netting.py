"""Net change and key history queries for downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import changes
from tidemark.operators.backlog import plan_runs
from tidemark.operators.changes import (
    KEY_COLUMNS,
    deduplicate_changes,
    filter_valid_changes,
)
from tidemark.operators.consumers import join_current_rows
from tidemark.operators.snapshots import select_snapshot
from tidemark.operators.tracking import logged_items, filter_by_ids, filter_pending
from tidemark.plans import publishing
from tidemark.queries.common import (
    BIN_CHANGES_CTE,
    BIN_ENTITY_ID,
    BIN_KEY,
    BIN_KEY_SCHEMA,
    BINS_CTE,
    CHANGES_CTE,
    LINE_BYTES,
    LOGGED_CTE,
    NET_COLUMNS_SQL,
    NET_OPERATION_SQL,
    PENDING_CTE,
    read_bin_journal,
    context_hex,
    create_store,
    read,
)
from tidemark.reports import activity
from tidemark.reports.trails import audit_trails
from tidemark.sources.scratch import new_scratch_path
from tidemark.sources.tables import ITEM_LOG, JOURNAL, SNAPSHOTS, VERSION_LOG

SINCE_VERSION = 30_000_000
UNTIL_VERSION = 50_000_000
REPLICA_CONTEXT = "sync:replica"
CONSUMER_AWAY_SINCE = datetime(2024, 5, 2)
CURRENT_SNAPSHOT = 4
CHANGES_PER_RUN = 200


def net_changes_between(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net insert, update or delete for each key changed between two versions."""
    journal = filter_valid_changes(JOURNAL.read(spark, folder))
    net_changes = changes.net_changes_since(
        journal, KEY_COLUMNS, SINCE_VERSION, UNTIL_VERSION
    )
    return net_changes.select(*KEY_COLUMNS, "version", "operation", context_hex())


NET_CHANGES_BETWEEN_SQL = f"""
WITH {CHANGES_CTE}
SELECT entity_id, row_key, {NET_COLUMNS_SQL} FROM changes
WHERE version > {SINCE_VERSION} AND version <= {UNTIL_VERSION} GROUP BY ALL"""


def net_changes_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    """Return net warehouse bin changes, comparing SKUs case-insensitively as the source does."""
    bin_changes = deduplicate_changes(read_bin_journal(spark, folder), "operation")
    return changes.net_ignoring_case(bin_changes, BIN_KEY_SCHEMA)


NET_CHANGES_IGNORE_CASE_SQL = f"""
WITH {CHANGES_CTE}, {BIN_CHANGES_CTE}
SELECT site_no, last(sku ORDER BY version, row_key) AS sku, max(version) AS version,
    CASE WHEN last(operation ORDER BY version, row_key) = 'D' THEN 'D'
        WHEN first(operation ORDER BY version, row_key) = 'I' THEN 'I' ELSE 'U' END AS operation,
    count(*) AS changes
FROM bin_changes GROUP BY site_no, upper(rtrim(sku, ' '))"""


def changes_from_other_writers(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending net changes, excluding keys only the replica wrote to prevent loopback."""
    pending = filter_pending(*read(spark, folder, JOURNAL, VERSION_LOG))
    deduplicated = deduplicate_changes(pending, "operation", "context")
    return changes.net_changes_from_other_writers(
        deduplicated, REPLICA_CONTEXT.encode()
    ).drop("context")


CHANGES_FROM_OTHER_WRITERS_SQL = f"""
WITH {PENDING_CTE}
SELECT entity_id, row_key, max(version) AS version, {NET_OPERATION_SQL} AS operation,
    count(*) FILTER (context = '{REPLICA_CONTEXT}'::BLOB) AS own_changes,
    count(*) - own_changes AS foreign_changes
FROM pending GROUP BY entity_id, row_key HAVING foreign_changes > 0"""


def pending_changes_with_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich pending warehouse bin changes with current row values, which the journal lacks."""
    runs = filter_by_ids(VERSION_LOG.read(spark, folder), "entity_id", [BIN_ENTITY_ID])
    net_changes = changes.net_changes(
        filter_pending(read_bin_journal(spark, folder), runs), ["row_key"]
    )
    payload_cols = ["quantity", "unit_cost", "status"]
    current_rows = select_snapshot(
        SNAPSHOTS.read(spark, folder), CURRENT_SNAPSHOT
    ).select(*BIN_KEY, *payload_cols)
    return join_current_rows(net_changes, current_rows, BIN_KEY).select(
        "row_key", *BIN_KEY, "version", "operation", "row_found", *payload_cols
    )


PENDING_CHANGES_WITH_ROWS_SQL = f"""
WITH {PENDING_CTE}, {BIN_CHANGES_CTE}, {BINS_CTE},
netted AS (
    SELECT row_key, site_no, sku, max(version) AS version, {NET_OPERATION_SQL} AS operation
    FROM bin_changes SEMI JOIN pending USING (entity_id, row_key, version) GROUP BY ALL)
SELECT netted.*, snapshot_no IS NOT NULL AS row_found,
    if(operation = 'D', NULL, quantity) AS quantity,
    if(operation = 'D', NULL, unit_cost) AS unit_cost,
    if(operation = 'D', NULL, status) AS status
FROM netted LEFT JOIN (FROM bins WHERE snapshot_no = {CURRENT_SNAPSHOT}) USING (site_no, sku)"""


def consumer_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return one net change per key across all logged runs that a consumer missed."""
    net_changes = activity.net_items_since(
        *read(spark, folder, ITEM_LOG, VERSION_LOG), CONSUMER_AWAY_SINCE
    )
    return net_changes.select(
        *KEY_COLUMNS, "version", context_hex(), "operation", "runs"
    )


CONSUMER_CATCH_UP_SQL = f"""
WITH {LOGGED_CTE}
SELECT entity_id, row_key, max(version) AS version,
    hex(last(context ORDER BY version, item_id)) AS context_hex,
    CASE WHEN last(operation ORDER BY version, item_id) = 'D' THEN 'D'
        WHEN first(operation ORDER BY version, item_id) = 'I' THEN 'I' ELSE 'U' END AS operation,
    count(DISTINCT run_id) AS runs
FROM logged WHERE started >= '{CONSUMER_AWAY_SINCE}' AND operation IN ('I', 'U', 'D')
GROUP BY ALL"""


def key_audit_trails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered history of reported changes for each key."""
    return audit_trails(
        logged_items(*read(spark, folder, ITEM_LOG, VERSION_LOG), "started")
    )


KEY_AUDIT_TRAILS_SQL = f"""
WITH {LOGGED_CTE}
SELECT entity_id, row_key, count(*) AS entries, min(started) AS first_reported,
    string_agg(operation || '@' || version, ', ' ORDER BY version, operation) AS trail
FROM (SELECT entity_id, row_key, version, operation, min(started) AS started
      FROM logged GROUP BY ALL)
GROUP BY ALL"""


def export_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export all audit trails as one sorted, line-wrapped text report and read the lines back."""
    store = create_store(spark, folder, ITEM_LOG, VERSION_LOG)
    return publishing.export_audit_report(
        store, new_scratch_path(spark, "audit-report"), LINE_BYTES
    )


EXPORT_AUDIT_REPORT_SQL = f"""
WITH {LOGGED_CTE},
entries AS (
    SELECT entity_id, row_key, version, operation, operation || '@' || version AS entry,
        min(started) AS started
    FROM logged GROUP BY ALL),
placed AS (
    SELECT *, (sum(strlen(entry) + 2) OVER (
        PARTITION BY entity_id, row_key ORDER BY version, operation
    ) - strlen(entry) - 2)::BIGINT AS place
    FROM entries)
SELECT entity_id, row_key, place // {LINE_BYTES} + 1 AS part_no, min(place) AS start,
    count(*) AS entries, min(started) AS first_reported,
    string_agg(entry, ', ' ORDER BY place) AS text
FROM placed GROUP BY ALL"""


def key_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version intervals in which each key existed."""
    return changes.key_lifetimes(JOURNAL.read(spark, folder))


KEY_LIFETIMES_SQL = f"""
WITH {CHANGES_CTE},
deaths AS (
    SELECT entity_id, row_key, version,
        row_number() OVER (PARTITION BY entity_id, row_key ORDER BY version) AS death_no
    FROM changes WHERE operation = 'D'),
lives AS (
    SELECT c.*, 1 + coalesce(death_no, 0)::INT AS life_no FROM changes c ASOF LEFT JOIN deaths d
        ON c.entity_id = d.entity_id AND c.row_key = d.row_key AND c.version > d.version)
SELECT entity_id, row_key, life_no,
    if(first(operation ORDER BY version) = 'I', min(version), NULL) AS inserted_version,
    max(version) FILTER (operation = 'D') AS deleted_version, max(version) AS last_version,
    count(*) FILTER (operation = 'U') AS updates
FROM lives GROUP BY ALL"""


def plan_backlog_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Divide each table's backlog into consecutive, size-limited runs without splitting a commit."""
    return plan_runs(*read(spark, folder, JOURNAL, VERSION_LOG), CHANGES_PER_RUN)


PLAN_BACKLOG_RUNS_SQL = f"""
WITH RECURSIVE {PENDING_CTE},
commits AS MATERIALIZED (
    SELECT entity_id, version, count(*) AS size,
        sum(count(*)) OVER (PARTITION BY entity_id ORDER BY version)::BIGINT AS so_far
    FROM pending GROUP BY entity_id, version),
runs(entity_id, run_no, since_version, until_version, taken) AS (
    SELECT DISTINCT entity_id, 0, mark, mark, 0::BIGINT FROM pending
    UNION ALL
    SELECT entity_id, run_no + 1, until_version, max(version), max(so_far)
    FROM runs JOIN commits USING (entity_id)
    WHERE so_far > taken AND (so_far <= taken + {CHANGES_PER_RUN} OR so_far - size = taken)
    GROUP BY entity_id, run_no, until_version)
SELECT entity_id, run_no, since_version, until_version, count(*) AS raw_changes,
    count(DISTINCT row_key) AS change_count
FROM runs JOIN pending USING (entity_id)
WHERE version > since_version AND version <= until_version GROUP BY ALL"""
