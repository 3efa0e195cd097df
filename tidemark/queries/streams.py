"""Replay the input tables through the streaming jobs, restarting between micro-batches."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import CHANGE_KEY_COLUMNS, KEY_COLUMNS
from tidemark.plans.bookkeeping import committed_items
from tidemark.plans.loading import ENVELOPE_LOG
from tidemark.queries.common import (
    BIN_KEY,
    BINS_CTE,
    CHANGES_CTE,
    NET_COLUMNS_SQL,
    OPERATION_COUNTS_SQL,
    TRACKED_CTE,
    context_hex,
    create_store,
)
from tidemark.queries.exports import MERGED_COLUMNS
from tidemark.reports.inventory import log_inventory
from tidemark.sources.tables import (
    AUTHORITIES,
    CATALOG,
    ENTITIES,
    ENVELOPES,
    ITEM_LOG,
    JOURNAL,
    SNAPSHOTS,
    VERSION_LOG,
    Table,
)
from tidemark.streaming import extraction, feeds, releases, snapshots
from tidemark.streaming.replay import Recording, batch_by_day, replay, batch_randomly

UNORDERED_BATCHES = 3

_DAILY_BATCHES = f"""{CHANGES_CTE},
dated AS (SELECT *, landed_ts::DATE AS batch_date FROM changes),
days AS (SELECT entity_id, batch_date, max(version) AS reached FROM dated GROUP BY ALL),
batched AS (
    FROM dated JOIN (
        SELECT entity_id, batch_date, (
            SELECT coalesce(max(reached), 0) FROM days earlier
            WHERE earlier.entity_id = days.entity_id AND earlier.batch_date < days.batch_date
        ) AS mark
        FROM days) USING (entity_id, batch_date))"""


def _record(
    spark: SparkSession, folder: str, table: Table, batch_no: Column | None = None
) -> Recording:
    batch_no = batch_randomly(UNORDERED_BATCHES) if batch_no is None else batch_no
    return Recording(table, table.read(spark, folder), batch_no)


def stream_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming extraction, logging one run per table and arrival date; return the item log."""
    store = create_store(spark, folder, ENTITIES)
    journal_source = _record(spark, folder, JOURNAL, batch_by_day("landed_ts"))
    replay(partial(extraction.stream_extract, store), journal_source)
    return committed_items(store, "landed_until").select(
        F.to_date("landed_until").alias("batch_date"),
        *CHANGE_KEY_COLUMNS,
        "operation",
        context_hex(),
    )


STREAM_EXTRACT_SQL = f"""
WITH {_DAILY_BATCHES}
SELECT batch_date, entity_id, row_key, {NET_COLUMNS_SQL}
FROM batched JOIN entities USING (entity_id) WHERE active AND version > mark GROUP BY ALL"""


def stream_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay daily batches and return late changes at or below their table's watermark."""
    store = create_store(spark, folder)
    journal_source = _record(spark, folder, JOURNAL, batch_by_day("landed_ts"))
    replay(partial(feeds.stream_late_changes, store), journal_source)
    return store.read(feeds.LATE_CHANGES).select(
        *CHANGE_KEY_COLUMNS,
        "operation",
        F.to_date("landed_ts").alias("batch_date"),
        "mark",
        "delay_s",
    )


STREAM_LATE_CHANGES_SQL = f"""
WITH {_DAILY_BATCHES}
SELECT entity_id, row_key, version, operation, batch_date, mark,
    date_diff('second', commit_ts, landed_ts) AS delay_s
FROM batched WHERE version <= mark"""


def stream_net_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one net change per key from a stream with out-of-order and duplicate records."""
    store = create_store(spark, folder)
    replay(partial(feeds.stream_net_state, store), _record(spark, folder, JOURNAL))
    state = feeds.NET_STATE.read(store)
    return state.select(
        *KEY_COLUMNS, "first_version", "version", "operation", context_hex()
    )


STREAM_NET_STATE_SQL = f"""
WITH {CHANGES_CTE}
SELECT entity_id, row_key, min(version) AS first_version, {NET_COLUMNS_SQL} FROM changes GROUP BY ALL"""


def stream_tracked_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Route a raw stream into a validated, deduplicated change feed per source."""
    store = create_store(spark, folder, AUTHORITIES, ENTITIES, CATALOG)
    replay(partial(feeds.stream_tracked_feed, store), _record(spark, folder, JOURNAL))
    return store.read(feeds.TRACKED_FEED).select(
        "authority_id", *CHANGE_KEY_COLUMNS, "operation", "commit_ts"
    )


STREAM_TRACKED_FEED_SQL = f"""
WITH {CHANGES_CTE}, {TRACKED_CTE}
SELECT authority_id, entity_id, row_key, version, operation, commit_ts
FROM changes JOIN tracked_entities USING (entity_id)"""


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count changes per table and commit hour, correcting the counts as late rows arrive."""
    store = create_store(spark, folder)
    replay(partial(feeds.stream_hourly_volume, store), _record(spark, folder, JOURNAL))
    return feeds.HOURLY_VOLUME.read(store)


STREAM_HOURLY_VOLUME_SQL = f"""
WITH {CHANGES_CTE}
SELECT entity_id, date_trunc('hour', commit_ts) AS hour_start, {OPERATION_COUNTS_SQL},
    max(version) AS max_version
FROM changes GROUP BY ALL"""


def stream_envelope_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest XML envelopes into the logs as they arrive and return a summary per table."""
    store = create_store(spark, folder)
    replay(
        partial(extraction.stream_envelopes, store), _record(spark, folder, ENVELOPES)
    )
    envelope_stats = (
        store.read(ENVELOPE_LOG)
        .groupBy("entity_id")
        .agg(
            F.expr("count_if(items_found = 0) AS empty_runs"),
            F.expr("count_if(NOT readable) AS rejected"),
            F.max("processed").alias("last_processed"),
        )
    )
    return log_inventory(
        envelope_stats, store.read(VERSION_LOG), store.read(ITEM_LOG)
    ).select(
        "entity_id", "runs", "empty_runs", "items", "rejected", "mark", "last_processed"
    )


def stream_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert warehouse bin snapshots, deactivating keys missing from the latest snapshot."""
    store = create_store(spark, folder)
    snapshot_source = _record(spark, folder, SNAPSHOTS, F.col("snapshot_no"))
    bins_table = snapshots.build_upsert_table("bins", snapshot_source.stream, BIN_KEY)
    start_query = partial(
        snapshots.stream_snapshot_upsert,
        store,
        bins_table,
        keys=BIN_KEY,
        update_cols=MERGED_COLUMNS,
    )
    replay(start_query, snapshot_source)
    return store.read(bins_table).select(
        *BIN_KEY,
        "unit_cost",
        "barcode",
        *MERGED_COLUMNS,
        "first_snapshot",
        "last_snapshot",
        "active",
    )


STREAM_SNAPSHOT_UPSERT_SQL = f"""
WITH {BINS_CTE}
SELECT site_no, sku,
    first(unit_cost ORDER BY snapshot_no) AS unit_cost,
    first(barcode ORDER BY snapshot_no) AS barcode,
    last(quantity ORDER BY snapshot_no) AS quantity, last(status ORDER BY snapshot_no) AS status,
    min(snapshot_no) AS first_snapshot, max(snapshot_no) AS last_snapshot,
    max(snapshot_no) = (SELECT max(snapshot_no) FROM bins) AS active
FROM bins GROUP BY site_no, sku"""


def stream_committed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the item and version logs, emitting each item once its run record has arrived."""
    store = create_store(spark, folder)
    log_sources = (_record(spark, folder, table) for table in (ITEM_LOG, VERSION_LOG))
    replay(partial(releases.stream_committed_items, store), *log_sources)
    return store.read(releases.RELEASED_ITEMS).select(
        "item_id", "run_id", "entity_id", "started", "row_key", "version", "operation"
    )


STREAM_COMMITTED_ITEMS_SQL = """
SELECT item_id, run_id, entity_id, started, row_key, item_log.version, operation
FROM item_log JOIN version_log USING (run_id)"""
