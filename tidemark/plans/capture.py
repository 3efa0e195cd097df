"""Snapshot-based change data capture: store the diffs between snapshots, then extract them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import net_changes, project_change_keys
from tidemark.operators.snapshots import diff_snapshots
from tidemark.plans.bookkeeping import Extraction, job, log_single_run
from tidemark.sources.store import Store
from tidemark.sources.tables import Table

# Changes are ordered by snapshot_no, since the source version may not increase between snapshots.
CAPTURED_JOURNAL = Table(
    "captured_journal",
    "entity_id bigint, snapshot_no int, row_key string, version bigint, operation string, "
    "commit_ts timestamp_ntz",
)


@job
def capture_snapshots(
    store: Store, entity_id: int, exports: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the diffs of the snapshots not yet captured and return the new rows.

    ``exports`` must still contain the last captured snapshot as the baseline for the next diff.
    """
    last_captured = store.position(f"captured/{entity_id}")
    if last_captured is not None:
        exports = exports.filter(F.col("snapshot_no") >= last_captured)
    baseline, latest = exports.agg(F.min("snapshot_no"), F.max("snapshot_no")).first()
    if latest is not None:
        if last_captured not in (None, baseline):
            raise ValueError(
                f"Export {last_captured} is needed to capture export {baseline}."
            )
        store.set_position(f"captured/{entity_id}", latest)

    events = project_change_keys(
        diff_snapshots(exports, keys), keys, "snapshot_no", "commit_ts"
    )
    return store.append(
        CAPTURED_JOURNAL, events.withColumn("entity_id", F.lit(entity_id).cast("long"))
    )


@job
def extract_captured(store: Store, entity_id: int) -> Extraction:
    """Log one run with the net changes captured since the last extraction.

    Each returned item also has ``events``, the number of change events aggregated into it.
    """
    events = store.read(CAPTURED_JOURNAL).filter(F.col("entity_id") == entity_id)
    if (last_extracted := store.position(f"extracted/{entity_id}")) is not None:
        events = events.filter(F.col("snapshot_no") > last_extracted)
    store.set_position(
        f"extracted/{entity_id}", store.position(f"captured/{entity_id}")
    )
    items = net_changes(
        events, ["row_key"], F.count("*").alias("events"), order="snapshot_no"
    )
    return log_single_run(store, entity_id, items)
