"""Jobs that create replicas of source tables and keep them in sync."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import OutdatedSnapshotError
from tidemark.operators.consumers import apply_changes
from tidemark.operators.integrity import find_cascading_orphans
from tidemark.operators.merge import upsert_rows
from tidemark.operators.skew import join_lookup
from tidemark.operators.tracking import filter_by_ids
from tidemark.plans.bookkeeping import job
from tidemark.plans.cleanup import entities_after_purges
from tidemark.sources.buckets import repartition_by_key
from tidemark.sources.journal_scope import JournalScope
from tidemark.sources.store import Store
from tidemark.sources.tables import JOURNAL, Table


@job
def create_replica(
    store: Store, name: str, rows: DataFrame, version: int = 0, keys: Sequence[str] = ()
) -> Table:
    """Write the deduplicated ``rows`` as a replica at ``version`` and return its table definition.

    If ``keys`` are given, the replica is bucketed by them so that merges and refreshes shuffle
    only the incoming rows.
    """
    replica = Table.like(name, rows, keys)
    deduplicated = rows.distinct()
    store.replace(
        replica, repartition_by_key(deduplicated, keys) if keys else deduplicated
    )
    store.set_position(f"replica/{name}", version)
    return replica


@job
def refresh_replica(
    store: Store,
    replica: Table,
    entity_id: int,
    source: DataFrame,
    keys: Sequence[str],
    version: int,
) -> DataFrame:
    """Incrementally refresh a replica to ``version``, updating only the changed keys.

    ``source`` must have been read at ``version``. Returns all rows of the replica, with
    ``refreshed`` set to true for those taken from the source.
    """
    replica_version = store.position(f"replica/{replica.name}", 0)
    if version <= replica_version:
        return store.read(replica).withColumn("refreshed", F.lit(False))
    entity = filter_by_ids(
        entities_after_purges(store), "entity_id", [entity_id]
    ).first()
    if entity and entity.min_valid_version > replica_version:
        raise OutdatedSnapshotError(f"Changes that {replica.name} lacks have expired.")
    changes = JournalScope.of_entity(entity_id).narrow(store.read(JOURNAL))
    changes = changes.filter(F.col("version").between(replica_version + 1, version))
    store.set_position(f"replica/{replica.name}", version)
    return store.replace(
        replica, apply_changes(store.read(replica), source, changes, keys)
    )


@job
def merge_rows(
    store: Store,
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Upsert rows into a stored table; return all its rows with the ``action`` taken on each."""
    return store.replace(
        table, upsert_rows(store.read(table), incoming, keys, update_cols)
    )


@job
def store_without_orphans(
    store: Store, table: Table, rows: DataFrame, reference: Mapping[str, str]
) -> DataFrame:
    """Deduplicate and write a self-referencing table, excluding direct and transitive orphans.

    Returns the excluded keys, as reported by ``find_cascading_orphans``.
    """
    orphans = find_cascading_orphans(rows, reference)
    keys = list(reference.values())
    store.replace(
        table, join_lookup(rows, orphans.select(*keys), keys, "left_anti").distinct()
    )
    return orphans
