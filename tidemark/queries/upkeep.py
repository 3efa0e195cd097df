"""Store maintenance queries for quarantine, retention, pruning and guarded truncation."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import Problem, RefusedError
from tidemark.operators.quarantine import parse_rejected_rows
from tidemark.plans import cleanup, extraction, loading
from tidemark.queries.common import create_store
from tidemark.reports.inventory import log_inventory
from tidemark.sources.store import CallerContext, Store
from tidemark.sources.tables import (
    AUTHORITIES,
    ENTITIES,
    ENTITY_KEYS,
    ERROR_LOG,
    ERRORS,
    ITEM_LOG,
    JOURNAL,
    VERSION_LOG,
)

CLEANUP_TIME = datetime(2024, 5, 7)
POLLER = CallerContext("svc_poll", "collector-new", at=datetime(2024, 5, 7))
PRUNE_BEFORE = datetime(2024, 5, 4)
TRUNCATION_ATTEMPTS = (
    ENTITIES,
    VERSION_LOG,
    ITEM_LOG,
    VERSION_LOG,
    ENTITIES,
    ENTITY_KEYS,
    ENTITIES,
)


def quarantine_journal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid journal rows and return each with the first validation rule it failed."""
    errors = loading.quarantine_journal(
        create_store(spark, folder, ENTITIES), JOURNAL.read(spark, folder)
    )
    rejected_rows = parse_rejected_rows(
        errors, "entity_id bigint, row_key string, version bigint, operation string"
    )
    rule_no = F.col("error_number") - Problem.MISSING_KEY.number + 1
    return rejected_rows.withColumn("rule_no", rule_no).drop("error_number")


QUARANTINE_JOURNAL_ROWS_SQL = """
SELECT * FROM (
    SELECT entity_id, row_key, version, operation, CASE
        WHEN row_key IS NULL THEN 1
        WHEN (version > 0) IS NOT TRUE THEN 2
        WHEN (operation IN ('I', 'U', 'D')) IS NOT TRUE THEN 3
        WHEN entity_id NOT IN (SELECT entity_id FROM entities) THEN 4
        WHEN json_type(try_cast(row_key AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 5 END AS rule_no
    FROM change_journal)
WHERE rule_no IS NOT NULL"""


def expire_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Delete journal rows past retention and return retained and expired counts per table."""
    store = create_store(spark, folder, AUTHORITIES, ENTITIES, JOURNAL)
    entities = cleanup.expire_journal(store, CLEANUP_TIME)
    retained_counts = store.read(JOURNAL).groupBy("entity_id").count()
    return entities.join(retained_counts, "entity_id", "left").selectExpr(
        "entity_id",
        "coalesce(count, 0) AS kept_rows",
        "removed_rows AS expired_rows",
        "min_valid_version",
    )


EXPIRE_JOURNAL_SQL = f"""
WITH dated AS (
    SELECT entity_id, min_valid_version, version, commit_ts,
        commit_ts < TIMESTAMP '{CLEANUP_TIME}' - to_hours(retention_hours) AS expired
    FROM entities LEFT JOIN authorities USING (authority_id)
    LEFT JOIN change_journal USING (entity_id))
SELECT entity_id, count(commit_ts) FILTER (expired IS NOT TRUE) AS kept_rows,
    count(*) FILTER (expired) AS expired_rows,
    greatest(max(min_valid_version), max(version) FILTER (expired)) AS min_valid_version
FROM dated GROUP BY entity_id"""


def prune_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Delete old runs and their items, preserving watermarks, and return a summary per table."""
    store = create_store(spark, folder, VERSION_LOG, ITEM_LOG)
    removed_counts = cleanup.prune_logs(store, PRUNE_BEFORE)
    inventory = log_inventory(
        removed_counts, store.read(VERSION_LOG), store.read(ITEM_LOG)
    )
    return inventory.withColumnsRenamed({"runs": "runs_kept", "items": "items_kept"})


PRUNE_LOGS_SQL = f"""
WITH runs AS (
    SELECT *, (SELECT count(*) FROM item_log i WHERE i.run_id = v.run_id) AS items,
        started >= '{PRUNE_BEFORE}' OR (version IS NOT NULL AND 1 = row_number() OVER (
            PARTITION BY entity_id ORDER BY version DESC NULLS LAST, run_id DESC)) AS kept
    FROM version_log v)
SELECT entity_id, count(*) FILTER (NOT kept) AS runs_removed,
    sum(if(kept, 0, items))::BIGINT AS items_removed, count(*) FILTER (kept) AS runs_kept,
    sum(if(kept, items, 0))::BIGINT AS items_kept, coalesce(max(version), 0) AS mark
FROM runs GROUP BY entity_id"""


def truncate_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Try to truncate copies of the control tables in order and return each attempt's outcome."""
    store = create_store(spark, folder)
    for table in (ENTITIES, ENTITY_KEYS, VERSION_LOG, ITEM_LOG):
        store.replace(table, table.read(spark, folder))

    outcomes = []
    for attempt_no, table in enumerate(TRUNCATION_ATTEMPTS, 1):
        result = cleanup.truncate_guarded(store, table.name)
        outcomes.append(
            {
                "attempt": attempt_no,
                "table_name": table.name,
                "rows_before": result.rows_before,
                "blocking_rows": sum(result.blockers.values()),
                "truncated": result.truncated,
                "rows_after": store.read(table).count(),
            }
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(outcomes),
        "attempt int, table_name string, rows_before bigint, blocking_rows bigint, "
        "truncated boolean, rows_after bigint",
    )


# A parent table with no referencing rows is truncated early, so it is empty in later attempts.
TRUNCATE_GUARDED_SQL = """
WITH facts AS (SELECT
    (SELECT count(*) FROM entities) AS tables, (SELECT count(*) FROM entity_keys) AS keys,
    (SELECT count(*) FROM version_log) AS runs, (SELECT count(*) FROM item_log) AS items,
    (SELECT count(*) FROM entity_keys SEMI JOIN entities USING (entity_id)) AS tied_keys,
    (SELECT count(*) FROM version_log SEMI JOIN entities USING (entity_id)) AS tied_runs,
    (SELECT count(*) FROM item_log SEMI JOIN version_log USING (run_id)) AS tied_items)
SELECT attempts.*, blocking_rows = 0 AS truncated, if(truncated, 0, rows_before) AS rows_after
FROM facts, LATERAL (VALUES
    (1, 'entities', tables, tied_keys + tied_runs),
    (2, 'version_log', runs, tied_items),
    (3, 'item_log', items, 0),
    (4, 'version_log', if(tied_items = 0, 0, runs), 0),
    (5, 'entities', if(tied_keys + tied_runs = 0, 0, tables), tied_keys),
    (6, 'entity_keys', keys, 0),
    (7, 'entities', if(tied_keys = 0, 0, tables), 0)
) attempts(attempt, table_name, rows_before, blocking_rows)"""


def record_job_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Append rejected rows and a failed call to the collector error log and return the full log."""
    root = create_store(spark, folder, ENTITIES).root
    store = Store(spark, root, POLLER)
    store.adopt_files(ERROR_LOG.path_in(folder), ERRORS)
    max_existing_id = store.highest_id(ERRORS, "error_id")
    loading.quarantine_journal(store, JOURNAL.read(spark, folder))

    later_store = Store(
        spark, root, replace(POLLER, at=POLLER.at + timedelta(minutes=10))
    )
    with suppress(RefusedError):
        unregistered_id = later_store.highest_id(ENTITIES, "entity_id") + 1
        extraction.extract_entity(later_store, unregistered_id, must_run=True)
    return (
        later_store.read(ERRORS)
        .drop("payload")
        .withColumn("added", F.col("error_id") > max_existing_id)
    )
