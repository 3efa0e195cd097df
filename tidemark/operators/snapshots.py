"""Change data capture for tables that have no journal, only successive full snapshots.

A snapshot table holds ``snapshot_no``, ``taken_at`` and ``source_version``, the key columns and the
payload. Exact duplicate rows are deduplicated.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import JSON_TIMESTAMP_OPTIONS, timestamp_literal
from tidemark.operators.merge import assert_unique_key
from tidemark.operators.skew import join_lookup

EXPORT_COLUMNS = ["snapshot_no", "taken_at", "source_version"]


def select_snapshot(snapshots: DataFrame, snapshot_no: int) -> DataFrame:
    """Return the key and payload columns of one snapshot."""
    return snapshots.filter(F.col("snapshot_no") == snapshot_no).drop(*EXPORT_COLUMNS)


def get_snapshot_version(snapshots: DataFrame, snapshot_no: int) -> int:
    """Return the source version at which a snapshot was taken, or 0 if it has no rows."""
    snapshot = snapshots.filter(F.col("snapshot_no") == snapshot_no)
    return snapshot.agg(F.max("source_version")).first()[0] or 0


def diff_snapshots(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each snapshot with the previous one and emit I, U or D for each changed key.

    Besides ``snapshot_no``, the keys and the ``operation``, each row has the later snapshot's
    ``version`` and ``commit_ts`` and the earlier one's version as ``previous_version``. All
    snapshots are compared in one window pass per key, and only a SHA-256 digest of the payload is
    shuffled. The job fails if different rows in one snapshot share a key.
    """
    snapshot_metadata = snapshots.groupBy("snapshot_no").agg(
        F.max("source_version").alias("version"), F.max("taken_at").alias("commit_ts")
    )
    return _compute_diffs(
        snapshots.drop("taken_at", "source_version"), keys, snapshot_metadata
    )


def capture_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    version: int,
    commit_ts: datetime,
    context: bytes | None = None,
) -> DataFrame:
    """Return the changes between two states of a table as journal rows with typed keys."""
    snapshots = before_df.selectExpr("*", "1 AS snapshot_no").unionByName(
        after_df.selectExpr("*", "2 AS snapshot_no")
    )
    snapshot_metadata = before_df.sparkSession.range(1, 3, numPartitions=1).select(
        F.col("id").cast("int").alias("snapshot_no"),
        F.lit(version).cast("long").alias("version"),
        timestamp_literal(commit_ts).alias("commit_ts"),
    )
    context_col = F.lit(context).cast("binary").alias("context")
    diffs = _compute_diffs(snapshots, keys, snapshot_metadata)
    return diffs.select(*keys, "version", "operation", context_col, "commit_ts")


def _compute_diffs(
    snapshots: DataFrame, keys: Sequence[str], metadata: DataFrame
) -> DataFrame:
    payload_columns = [
        name for name in snapshots.columns if name not in ("snapshot_no", *keys)
    ]
    key_window = Window.partitionBy(*keys).orderBy("snapshot_no")
    row_hashes = (
        snapshots.select(
            "snapshot_no", *keys, _row_hash(payload_columns).alias("digest")
        )
        .distinct()
        .withColumns(
            {
                "seen_before": F.lag("snapshot_no").over(key_window),
                "digest_before": F.lag("digest").over(key_window),
                "seen_after": F.lead("snapshot_no").over(key_window),
            }
        )
        .filter(assert_unique_key(F.expr("seen_before <=> snapshot_no"), keys))
    )
    # Each row can emit an insert or update in its own snapshot and a delete in the next one.
    events_sql = """inline(array(
        named_struct('export', this, 'operation', CASE
            WHEN previous_no IS NULL THEN NULL
            WHEN NOT seen_before <=> previous_no THEN 'I'
            WHEN digest_before != digest THEN 'U' END),
        named_struct('export', next, 'operation', CASE
            WHEN NOT seen_after <=> next.snapshot_no THEN 'D' END)))"""
    return (
        join_lookup(
            row_hashes,
            _with_next_snapshot(metadata),
            "snapshot_no",
            skewed_like=snapshots,
        )
        .selectExpr(*keys, events_sql)
        .filter("operation IS NOT NULL")
        .select("export.*", *keys, "operation")
    )


def _with_next_snapshot(metadata: DataFrame) -> DataFrame:
    """Return one row per snapshot with its metadata (``this``) and its successor's (``next``)."""
    snapshot_window = Window.orderBy("snapshot_no")
    return (
        metadata.withColumn("previous_version", F.lag("version").over(snapshot_window))
        .withColumn(
            "this", F.struct("snapshot_no", "previous_version", "version", "commit_ts")
        )
        .select(
            "snapshot_no",
            "this",
            F.lag("snapshot_no").over(snapshot_window).alias("previous_no"),
            F.lead("this").over(snapshot_window).alias("next"),
        )
    )


def _row_hash(columns: Sequence[str]) -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), JSON_TIMESTAMP_OPTIONS), 256))
