"""Reconciliation of the keys reported to consumers against full snapshots.

Changes can be lost between a source and the logs. A snapshot shows which keys actually existed at
one version, so any mismatch with the state last reported to consumers needs a corrective insert or
delete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import (
    CHANGE_KEY_COLUMNS,
    KEY_COLUMNS,
    filter_valid_changes,
)
from tidemark.operators.skew import join_lookup
from tidemark.operators.tracking import with_watermarks
from tidemark.plans.bookkeeping import committed_items, job
from tidemark.sources.journal_scope import JournalScope
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Store
from tidemark.sources.tables import ENTITY_BUCKET, JOURNAL, VERSION_LOG, Table

KEY_CORRECTIONS = Table(
    "key_corrections",
    "entity_id bigint, row_key string, operation string, source_version bigint, "
    "told_version bigint, in_journal boolean",
    folders=(ENTITY_BUCKET,),
    sorted_by=("entity_id",),
)


@job
def reconcile_keys(store: Store, exports: DataFrame) -> DataFrame:
    """Recompute ``KEY_CORRECTIONS`` from each entity's latest snapshot and return the corrections.

    The consumer state of a key is its last logged item. If an entity has several snapshots, the
    earliest is treated as the initial load and defines the state of all keys without a later item.
    Keys with no known consumer state are skipped. So are keys with a change that is newer than the
    latest snapshot or still pending, since extraction will report it.

    ``told_version`` is the version of the item or snapshot that defines the consumer state.
    ``in_journal`` means that the journal has a later change, which was therefore lost in extraction
    rather than at the source. The logs and watermarks are not modified.
    """
    versions = exports.groupBy("entity_id").agg(
        F.max("source_version").alias("latest"),
        F.nullif(F.min("source_version"), F.max("source_version")).alias("earliest"),
    )
    versions = materialize(with_watermarks(versions, store.read(VERSION_LOG)))
    snapshot_keys = exports.dropna(subset="row_key").selectExpr(
        *KEY_COLUMNS, "source_version AS exported"
    )
    reported_items = filter_valid_changes(committed_items(store)).select(
        *KEY_COLUMNS, F.struct("version", "item_id", "operation").alias("item")
    )
    combined_df = snapshot_keys.unionByName(
        reported_items, allowMissingColumns=True
    ).unionByName(
        filter_valid_changes(store.read(JOURNAL)).select(*CHANGE_KEY_COLUMNS),
        allowMissingColumns=True,
    )
    # Aggregating the union takes one shuffle, and partial aggregation reduces hot keys map-side.
    key_states = (
        join_lookup(combined_df, versions, "entity_id")
        .groupBy(*KEY_COLUMNS, "latest", "earliest", "mark")
        .agg(
            F.min("exported").alias("first_export"),
            F.max("exported").alias("last_export"),
            F.max("item").alias("item"),
            F.max("version").alias("changed"),
        )
    )
    use_logged_item = F.expr(
        "item IS NOT NULL AND (earliest IS NULL OR item.version > earliest)"
    )
    exists_downstream = F.when(use_logged_item, F.col("item.operation") != "D").when(
        F.isnotnull("earliest"), F.expr("first_export <=> earliest")
    )
    exists_in_source = F.expr("last_export <=> latest")
    reported_version = F.when(use_logged_item, F.col("item.version")).otherwise(
        F.col("earliest")
    )
    corrections = (
        key_states.filter("changed IS NULL OR changed <= least(latest, mark)")
        .filter("item IS NULL OR item.version <= latest")
        .filter(exists_downstream != exists_in_source)
        .select(
            *KEY_COLUMNS,
            F.when(exists_in_source, "I").otherwise("D").alias("operation"),
            F.col("latest").alias("source_version"),
            reported_version.alias("told_version"),
            (F.col("changed") > reported_version).eqNullSafe(True).alias("in_journal"),
        )
    )
    stored_df = store.replace(KEY_CORRECTIONS, KEY_CORRECTIONS.by_folder(corrections))
    return stored_df.drop(ENTITY_BUCKET.name)


def read_corrections(store: Store, entity_id: int) -> DataFrame:
    """Read one entity's stored corrections, scanning only its partition."""
    corrections = JournalScope.of_entity(entity_id).narrow(store.read(KEY_CORRECTIONS))
    return corrections.drop(ENTITY_BUCKET.name)
