"""Monitoring queries for change volume, backlog, lag, polling and incidents."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.queries.common import (
    CHANGES_CTE,
    WATERMARKS_CTE,
    OPERATION_COUNTS_SQL,
    PENDING_CTE,
    read,
)
from tidemark.queries.upkeep import CLEANUP_TIME
from tidemark.reports import activity, health
from tidemark.sources.tables import (
    AUTHORITIES,
    ENTITIES,
    ERROR_LOG,
    JOURNAL,
    VERSION_LOG,
)


def commit_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each source transaction across the tables it changed."""
    return activity.commit_summaries(*read(spark, folder, JOURNAL, ENTITIES))


COMMIT_SUMMARIES_SQL = f"""
WITH {CHANGES_CTE}
SELECT authority_id, version,
    lag(version) OVER (PARTITION BY authority_id ORDER BY version) AS previous_version,
    count(DISTINCT entity_id) AS entity_count, {OPERATION_COUNTS_SQL},
    min(commit_ts) AS commit_ts, max(landed_ts) AS complete_at
FROM changes JOIN entities USING (entity_id) GROUP BY authority_id, version"""


def hottest_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequently changed keys for each source."""
    return activity.hottest_keys(*read(spark, folder, JOURNAL, ENTITIES))


HOTTEST_KEYS_SQL = f"""
WITH {CHANGES_CTE}
SELECT authority_id,
    row_number() OVER (PARTITION BY authority_id ORDER BY count(*) DESC, entity_id, row_key)::INT
        AS place,
    entity_id, row_key, count(*) AS changes,
    count(*) / sum(count(*)) OVER (PARTITION BY authority_id) AS change_share
FROM changes JOIN entities USING (entity_id)
GROUP BY authority_id, entity_id, row_key QUALIFY place <= 10"""


def change_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily change volume and changes per key by table, by source and overall."""
    return activity.change_volume(*read(spark, folder, JOURNAL, ENTITIES))


CHANGE_VOLUME_ROLLUP_SQL = f"""
WITH {CHANGES_CTE}
SELECT commit_ts::DATE AS commit_date, authority_id, entity_id, {OPERATION_COUNTS_SQL},
    count(DISTINCT (entity_id, row_key)) AS changed_keys, count(*) / changed_keys AS changes_per_key
FROM changes JOIN entities USING (entity_id)
GROUP BY commit_date, ROLLUP (authority_id, entity_id)"""


def summarize_pending_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each source's backlog, including its net change count and oldest commit."""
    return health.backlog_by_authority(
        *read(spark, folder, JOURNAL, VERSION_LOG, ENTITIES, AUTHORITIES)
    )


SUMMARIZE_PENDING_CHANGES_SQL = f"""
WITH {PENDING_CTE}
SELECT authority_id, max(version) AS max_version,
    count(DISTINCT (entity_id, row_key)) FILTER (row_key IS NOT NULL) AS change_count,
    count(row_key) AS raw_changes, count(DISTINCT entity_id) AS pending_entities,
    min(commit_ts) AS oldest_commit
FROM authorities
LEFT JOIN (FROM pending JOIN entities USING (entity_id) WHERE active) USING (authority_id)
GROUP BY authority_id"""


def retention_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the unextracted changes a cleanup would delete and each table's next poll deadline."""
    tables = read(spark, folder, JOURNAL, VERSION_LOG, ENTITIES, AUTHORITIES)
    return health.retention_loss(*tables, CLEANUP_TIME)


RETENTION_LOSS_REPORT_SQL = f"""
WITH {PENDING_CTE},
dated AS (
    SELECT entity_id, mark, row_key, commit_ts + to_hours(retention_hours) AS deadline,
        deadline < TIMESTAMP '{CLEANUP_TIME}' AS lost
    FROM pending JOIN entities e USING (entity_id) JOIN authorities USING (authority_id)
    WHERE e.active AND retention_hours IS NOT NULL)
SELECT entity_id, mark, count(*) AS pending_changes, count(*) FILTER (lost) AS lost_changes,
    count(DISTINCT row_key) - count(DISTINCT row_key) FILTER (NOT lost) AS lost_keys,
    min(deadline) FILTER (NOT lost) AS next_deadline
FROM dated GROUP BY ALL"""


def needed_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each source's required retention in hours from its observed extraction lag."""
    tables = read(spark, folder, JOURNAL, VERSION_LOG, ENTITIES, AUTHORITIES)
    return health.needed_retention(*tables, CLEANUP_TIME)


NEEDED_RETENTION_SQL = f"""
WITH {CHANGES_CTE}, {WATERMARKS_CTE},
waits AS (
    SELECT c.entity_id,
        date_diff('second', commit_ts, coalesce(min(started), '{CLEANUP_TIME}')) AS wait_s
    FROM changes c LEFT JOIN version_log v ON v.entity_id = c.entity_id AND v.version >= c.version
    GROUP BY c.entity_id, c.version, commit_ts),
needs AS (
    SELECT entity_id, greatest(ceil(max(wait_s) / 3600), 0)::BIGINT AS needed
    FROM entities LEFT JOIN waits USING (entity_id)
    WHERE wait_s IS NOT NULL OR min_valid_version > 0 GROUP BY entity_id)
SELECT authority_id, retention_hours, max(needed) AS needed_hours,
    first(entity_id ORDER BY needed DESC, entity_id) AS slowest_entity_id,
    count(*) FILTER (needed > retention_hours OR coalesce(mark, 0) < min_valid_version)
        AS entities_at_risk,
    bool_or(min_valid_version > 0) AS is_lower_bound
FROM needs JOIN entities e USING (entity_id) JOIN authorities USING (authority_id)
LEFT JOIN marks USING (entity_id)
WHERE e.active GROUP BY ALL"""


def extraction_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report each table's lag between a change's commit and the first run that covers it."""
    return health.extraction_lag(*read(spark, folder, JOURNAL, VERSION_LOG))


EXTRACTION_LAG_SQL = f"""
WITH {CHANGES_CTE},
lags AS (
    SELECT c.entity_id, date_diff('second', commit_ts, min(started)) AS lag_s
    FROM changes c LEFT JOIN version_log v ON v.entity_id = c.entity_id AND v.version >= c.version
    GROUP BY c.entity_id, row_key, c.version, commit_ts),
ranked AS (
    SELECT *, count(lag_s) OVER (PARTITION BY entity_id ORDER BY lag_s) AS at_most,
        count(lag_s) OVER (PARTITION BY entity_id) AS total
    FROM lags)
SELECT entity_id, count(lag_s) AS covered, count(*) - count(lag_s) AS uncovered,
    min(lag_s) FILTER (100 * at_most >= 50 * total) AS p50_lag_s,
    min(lag_s) FILTER (100 * at_most >= 95 * total) AS p95_lag_s, max(lag_s) AS max_lag_s
FROM ranked GROUP BY entity_id"""


def polling_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report polling gaps, empty runs and throughput for each table."""
    return health.polling_health(*read(spark, folder, VERSION_LOG, ENTITIES))


POLLING_HEALTH_SQL = """
WITH placed AS (
    SELECT *, date_diff('second', lag(started) OVER polls, started) AS gap,
        row_number() OVER polls
            - row_number() OVER (PARTITION BY entity_id, change_count = 0 ORDER BY started, run_id)
            AS island
    FROM version_log WINDOW polls AS (PARTITION BY entity_id ORDER BY started, run_id)),
measured AS (
    SELECT *, count(*) FILTER (change_count = 0) OVER (PARTITION BY entity_id, island) AS streak
    FROM placed)
SELECT entity_id, count(run_id) AS runs, count(*) FILTER (change_count = 0) AS empty_runs,
    coalesce(max(streak), 0) AS longest_empty_streak,
    coalesce(sum(change_count), 0)::BIGINT AS total_changes, max(started) AS last_started,
    max(gap) AS longest_gap_s,
    sum(change_count) FILTER (duration_s > 0) / sum(duration_s) FILTER (duration_s > 0)
        AS changes_per_s
FROM entities LEFT JOIN measured USING (entity_id) GROUP BY entity_id"""


def error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the error log into bursts of the same error on the same machine."""
    return health.error_bursts(ERROR_LOG.read(spark, folder))


ERROR_BURSTS_SQL = """
WITH timed AS (
    SELECT *, upper(rtrim(machine_name, ' ')) AS machine
    FROM error_log WHERE logged_at IS NOT NULL),
flagged AS (
    SELECT *, logged_at > INTERVAL 300 SECONDS + lag(logged_at)
        OVER (PARTITION BY machine, error_number ORDER BY logged_at, error_id) AS opens
    FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY machine, error_number ORDER BY logged_at, error_id) AS burst
    FROM flagged)
SELECT first(error_id ORDER BY logged_at, error_id) AS first_error_id, machine, error_number,
    min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS error_count,
    count(DISTINCT procedure_name) AS procedure_count,
    first(description ORDER BY logged_at, error_id) AS description
FROM numbered GROUP BY machine, error_number, burst"""
