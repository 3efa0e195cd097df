"""Streaming jobs over the raw journal: a clean feed, net state, hourly counts and late arrivals.

None of them sets a watermark, because late changes must never be dropped. Deduplication uses
Spark's state store, so a micro-batch shuffles only its own rows, regardless of history size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import truncate_to_hour, seconds_between
from tidemark.operators.changes import (
    CHANGE_KEY_COLUMNS,
    KEY_COLUMNS,
    is_valid_change,
    net_changes,
    operation_counts,
    filter_valid_changes,
)
from tidemark.operators.quarantine import CHANGE_RULES, with_error_number
from tidemark.operators.skew import join_lookup
from tidemark.operators.tracking import filter_tracked
from tidemark.plans.bookkeeping import log_errors
from tidemark.session import run_in_parallel
from tidemark.sources.store import Store
from tidemark.sources.tables import (
    AUTHORITIES,
    CATALOG,
    ENTITIES,
    JOURNAL,
    PartitionColumn,
    Table,
)
from tidemark.streaming.live_tables import MergeOnReadTable
from tidemark.streaming.runner import read_once, start_stream

# Use a fixed bucket count, since a partition per authority would create ever more small files.
FEED_BUCKETS = 8
TRACKED_FEED = Table(
    "tracked_feed",
    f"authority_id bigint, {JOURNAL.ddl}",
    folders=(
        PartitionColumn(
            "authority_bucket", "int", f"pmod(authority_id, {FEED_BUCKETS})"
        ),
    ),
    sorted_by=("authority_id", "version"),
)

NET_STATE = MergeOnReadTable(
    "net_state",
    "entity_id bigint, row_key string, first_version bigint, version bigint, operation string, "
    "context binary",
    keys=("entity_id", "row_key"),
)

HOURLY_VOLUME = MergeOnReadTable(
    "hourly_volume",
    "entity_id bigint, hour_start timestamp_ntz, inserts bigint, updates bigint, deletes bigint, "
    "max_version bigint",
    keys=("entity_id", "hour_start"),
)

STREAM_MARKS = Table("stream_marks", "entity_id bigint, mark bigint")
LATE_CHANGES = Table("late_changes", f"{JOURNAL.ddl}, mark bigint, delay_s bigint")


def stream_tracked_feed(
    store: Store, journal: DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """Append deduplicated changes for active, tracked entities to ``TRACKED_FEED``."""
    invalid_df = journal.filter(~is_valid_change().eqNullSafe(True))
    changes_df = (
        filter_valid_changes(journal)
        .dropDuplicates(CHANGE_KEY_COLUMNS)
        .union(invalid_df)
    )
    return start_stream(store, "stream_tracked_feed", changes_df, _route_batch, trigger)


def read_feed(store: Store, authority_id: int) -> DataFrame:
    """Read one authority's feed, scanning only the partitions for its bucket."""
    df = store.read(TRACKED_FEED).filter(
        F.col("authority_bucket") == authority_id % FEED_BUCKETS
    )
    return df.filter(F.col("authority_id") == authority_id).drop("authority_bucket")


def stream_net_state(
    store: Store, journal: DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each key's net change into ``NET_STATE``, regardless of arrival order.

    Spark's state holds each key's first and last change, so duplicates have no effect.
    """
    net_df = net_changes(
        filter_valid_changes(journal),
        KEY_COLUMNS,
        F.min("version").alias("first_version"),
    )
    return start_stream(
        store, "stream_net_state", net_df, NET_STATE.update, trigger, "update"
    )


def stream_hourly_volume(
    store: Store, journal: DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain distinct change counts per entity and commit hour in ``HOURLY_VOLUME``."""
    counts_df = (
        filter_valid_changes(journal)
        .dropDuplicates(CHANGE_KEY_COLUMNS)
        .groupBy("entity_id", truncate_to_hour("commit_ts").alias("hour_start"))
        .agg(*operation_counts(), F.max("version").alias("max_version"))
    )
    return start_stream(
        store,
        "stream_hourly_volume",
        counts_df,
        HOURLY_VOLUME.update,
        trigger,
        "update",
    )


def stream_late_changes(
    store: Store, journal: DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """Append changes at or below the high-water mark of earlier batches to ``LATE_CHANGES``."""
    return start_stream(
        store,
        "stream_late_changes",
        filter_valid_changes(journal),
        _detect_late_changes,
        trigger,
    )


def _route_batch(store: Store, batch: DataFrame) -> None:
    registry_dfs = (store.read(table) for table in (ENTITIES, AUTHORITIES, CATALOG))
    with read_once(batch):
        log_errors(store, with_error_number(batch, CHANGE_RULES), "stream_tracked_feed")
        store.append(
            TRACKED_FEED, filter_tracked(filter_valid_changes(batch), *registry_dfs)
        )


def _detect_late_changes(store: Store, batch: DataFrame) -> None:
    marks_df = store.read(STREAM_MARKS)
    late_df = (
        join_lookup(batch, marks_df, "entity_id").filter("version <= mark").distinct()
    )
    late_df = late_df.withColumn("delay_s", seconds_between("commit_ts", "landed_ts"))
    versions_df = batch.selectExpr("entity_id", "version AS mark").unionByName(marks_df)
    updated_marks_df = versions_df.groupBy("entity_id").agg(F.max("mark").alias("mark"))
    run_in_parallel(
        store.spark,
        lambda: store.append(LATE_CHANGES, late_df),
        lambda: store.replace(STREAM_MARKS, updated_marks_df),
    )
