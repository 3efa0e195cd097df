"""Streaming jobs that write the extraction logs from the raw journal or from XML replies.

Neither rescans its logged history, so the cost per micro-batch is independent of log size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.errors import Problem
from tidemark.operators.changes import net_changes, filter_valid_changes
from tidemark.operators.quarantine import CHANGE_RULES, with_error_number
from tidemark.operators.skew import join_lookup
from tidemark.plans.bookkeeping import log_errors, log_runs, with_run_ids
from tidemark.plans.loading import ENVELOPE_LOG, log_envelopes, unseen_envelopes
from tidemark.session import run_in_parallel
from tidemark.sources.store import Store
from tidemark.sources.tables import ENTITIES, VERSION_LOG, Table
from tidemark.streaming.runner import read_once, start_stream

# Each entity's high-water mark at the start of the last micro-batch, and its reserved run ID.
BATCH_STARTS = Table(
    "batch_starts", "entity_id bigint, mark bigint, active boolean, run_id bigint"
)
# The last version log batch reflected in those high-water marks.
_MARKED_BATCH_KEY = "marked_batch"
# The first and last IDs of the consecutive batches this stream appended to the envelope log.
_STREAMED_BATCHES_KEY = "streamed_envelope_batches"


def stream_extract(
    store: Store, journal: DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """Log each micro-batch as one run per active entity that has changes in it.

    Invalid rows and late changes (at or below the entity's high-water mark) go to the error table.
    """
    return start_stream(store, "stream_extract", journal, _extract_batch, trigger)


def stream_envelopes(
    store: Store, replies: DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """Load XML replies into the logs as they arrive, deduplicating by envelope ID.

    Spark's state store tracks the IDs this stream has seen, regardless of arrival order. Only
    envelope log batches written by other jobs, such as a backfill, are checked for duplicates.
    """
    deduplicated_df = replies.dropDuplicates(["envelope_id"])
    return start_stream(
        store, "stream_envelopes", deduplicated_df, _ingest_batch, trigger
    )


def _ingest_batch(store: Store, batch: DataFrame) -> None:
    batch_ids, (first, last) = store.batches(ENVELOPE_LOG), store.position(
        _STREAMED_BATCHES_KEY, (0, -1)
    )
    external_batch_ids = {
        batch_id for batch_id in batch_ids if not first <= batch_id <= last
    }
    with read_once(batch):
        log_envelopes(store, unseen_envelopes(store, batch, external_batch_ids))
    new_id = store.batches(ENVELOPE_LOG)[-1]
    store.set_position(
        _STREAMED_BATCHES_KEY, [first if batch_ids[-1:] == [last] else new_id, new_id]
    )


def _extract_batch(store: Store, batch: DataFrame) -> None:
    starts_df = _refresh_batch_starts(store).filter("active").drop("active")
    rules = {**CHANGE_RULES, Problem.LATE_CHANGE: "mark IS NULL OR version > mark"}
    validated_df = with_error_number(
        join_lookup(batch, starts_df, "entity_id", "left"), rules
    )
    with read_once(validated_df) as df:
        changes_df = filter_valid_changes(df).filter("run_id IS NOT NULL")
        runs_df = changes_df.selectExpr(
            "run_id", "entity_id", "mark AS mark_before", "landed_ts AS landed_until"
        )
        items_df = net_changes(
            changes_df.filter("version > mark"), ["run_id", "row_key"]
        )
        run_in_parallel(
            store.spark,
            lambda: log_runs(store, runs_df, items_df),
            lambda: log_errors(store, df.drop("run_id"), "stream_extract"),
        )


def _refresh_batch_starts(store: Store) -> DataFrame:
    """Incrementally update ``BATCH_STARTS`` from the runs logged since it was last written.

    The version log is fully rescanned only if another job has replaced it in the meantime.
    """
    last_applied = store.position(_MARKED_BATCH_KEY, -1)
    batch_ids = store.batches(VERSION_LOG)
    latest = max(batch_ids, default=last_applied)
    versions_df = store.read_batches(VERSION_LOG, range(last_applied + 1, latest + 1))
    versions_df = versions_df.select("entity_id", "version")
    if last_applied in batch_ids:
        versions_df = versions_df.union(
            store.read(BATCH_STARTS).select("entity_id", "mark")
        )
    entities_df = store.read(ENTITIES).select("entity_id", "active")
    marks_df = (
        versions_df.unionByName(entities_df, allowMissingColumns=True)
        .groupBy("entity_id")
        .agg(
            F.expr("coalesce(max(version), 0) AS mark"),
            F.bool_or("active").alias("active"),
        )
    )
    # Run IDs must be dense, since every task writes one file per run ID range.
    starts_df = with_run_ids(store, marks_df)
    store.set_position(_MARKED_BATCH_KEY, latest)
    return store.replace(BATCH_STARTS, starts_df)
