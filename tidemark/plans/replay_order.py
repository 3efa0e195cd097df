"""Plan batches of pending changes that can be applied in order without violating foreign keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.errors import Problem
from tidemark.functions.names import LOCATION_JOIN_KEYS, TABLE_NAME_JOIN_KEYS
from tidemark.operators.changes import KEY_COLUMNS, net_changes
from tidemark.operators.dependencies import dependency_levels
from tidemark.operators.quarantine import flag_rows
from tidemark.operators.skew import join_lookup
from tidemark.operators.tracking import (
    with_catalog_join_keys,
    with_source_location,
    filter_pending,
)
from tidemark.plans.bookkeeping import job, log_new_errors
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Store
from tidemark.sources.tables import (
    AUTHORITIES,
    CATALOG,
    ENTITIES,
    JOURNAL,
    VERSION_LOG,
    PartitionColumn,
    Table,
)

_NUM_BUCKETS = 8
REPLAY_BATCHES = Table(
    "replay_batches",
    "authority_id bigint, entity_id bigint, row_key string, version bigint, operation string, "
    "level int, batch_no int",
    folders=(
        PartitionColumn(
            "authority_bucket", "int", f"pmod(authority_id, {_NUM_BUCKETS})"
        ),
    ),
    sorted_by=("authority_id", "batch_no"),
)


@job
def plan_replay(store: Store) -> DataFrame:
    """Write and return the pending net changes of active entities, each with its ``batch_no``.

    Within an authority, batches upsert parents before children, then delete children before parents.
    Tables whose foreign keys lead to a cycle get no batch and are logged as errors.
    Watermarks are not advanced.
    """
    pending = filter_pending(store.read(JOURNAL), store.read(VERSION_LOG))
    with_levels = join_lookup(pending, _entity_levels(store), "entity_id")
    net_df = materialize(
        net_changes(
            with_levels.drop("context"), [*KEY_COLUMNS, "authority_id", "level"]
        )
    )

    step = F.expr(
        "struct(operation = 'D' AS deletes, IF(operation = 'D', -level, level) AS turn)"
    )
    changes = net_df.withColumn("step", step)
    batches = (
        changes.filter("level IS NOT NULL")
        .select("authority_id", "step")
        .distinct()
        .withColumn(
            "batch_no",
            F.rank().over(Window.partitionBy("authority_id").orderBy("step")),
        )
    )
    blocked_entities = (
        net_df.filter("level IS NULL").select("authority_id", "entity_id").distinct()
    )
    log_new_errors(
        store, flag_rows(blocked_entities, Problem.CYCLIC_REFERENCES), "plan_replay"
    )
    batched_changes = join_lookup(
        changes, batches, ["authority_id", "step"], "left"
    ).drop("step")
    return store.replace(REPLAY_BATCHES, batched_changes).drop("authority_bucket")


def read_batch(store: Store, authority_id: int, batch_no: int) -> DataFrame:
    """Read one batch of the stored plan, scanning only the partition that holds its authority."""
    batch_filter = (F.col("authority_id") == authority_id) & (
        F.col("batch_no") == batch_no
    )
    bucket_df = store.read(REPLAY_BATCHES).filter(
        F.col("authority_bucket") == authority_id % _NUM_BUCKETS
    )
    return bucket_df.filter(batch_filter).drop("authority_bucket")


def _entity_levels(store: Store) -> DataFrame:
    """Return the dependency level of each active entity's table.

    If several catalog tables match by name, the one with the lowest ``table_no`` is used.
    """
    first_table = F.min(F.struct("table_no", "server_name", "database_name", "level"))
    tables = with_catalog_join_keys(dependency_levels(store.read(CATALOG)))
    levels = tables.groupBy(*LOCATION_JOIN_KEYS, *TABLE_NAME_JOIN_KEYS).agg(
        first_table.level.alias("level")
    )
    active_entities = with_source_location(
        store.read(ENTITIES).filter("active"), store.read(AUTHORITIES)
    )
    matched = join_lookup(
        active_entities, levels, LOCATION_JOIN_KEYS + TABLE_NAME_JOIN_KEYS
    )
    return materialize(matched.select("entity_id", "authority_id", "level"))
