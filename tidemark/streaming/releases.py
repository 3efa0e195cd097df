"""Stream the item and version logs, releasing each item to consumers once its run row arrives.

The delay between the two is unbounded, so a stream-stream join would have to retain every item
indefinitely, with all items of a run in one partition. Instead, Spark's state store holds one small
row per run ID and emits the runs referenced by each micro-batch. Only pending items are buffered,
and they are stored in files.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.skew import join_lookup
from tidemark.session import run_in_parallel
from tidemark.sources.lookups import read_candidate_rows
from tidemark.sources.store import Store, collect_partition_paths
from tidemark.sources.tables import ITEM_LOG, Table
from tidemark.streaming.runner import read_once, start_stream

RELEASED_ITEMS = Table(
    "released_items", f"{ITEM_LOG.ddl}, entity_id bigint, started timestamp_ntz"
)
WAITING_ITEMS = Table("waiting_items", f"{ITEM_LOG.ddl}, batches_waited int")
OVERDUE_ITEMS = Table(
    "overdue_items", ITEM_LOG.ddl, id_columns=("run_id",), looked_up_by="run_id"
)


def stream_committed_items(
    store: Store,
    items: DataFrame,
    runs: DataFrame,
    trigger: dict | None = None,
    patience: int = 30,
) -> StreamingQuery:
    """Append each item to ``RELEASED_ITEMS`` as soon as both it and its run row have arrived.

    An unmatched item is retried in each of the next ``patience`` micro-batches. After that its run
    has probably crashed, and it moves to ``OVERDUE_ITEMS``. Overdue items are read only when a
    potentially matching run arrives, so they don't slow down later batches and are still released
    without delay.
    """
    run_refs_df = runs.select(
        "run_id", F.struct("entity_id", "started").alias("run")
    ).unionByName(items.select("run_id"), allowMissingColumns=True)
    run_state_df = run_refs_df.groupBy("run_id").agg(
        *(F.max(f"run.{name}").alias(name) for name in ("entity_id", "started")),
        F.bool_or(F.isnotnull("run")).alias("arrived"),
    )
    events_df = items.select(
        F.struct(*ITEM_LOG.schema.names).alias("item")
    ).unionByName(run_state_df.filter("arrived"), allowMissingColumns=True)
    batch_fn = partial(_release_batch, patience=patience)
    return start_stream(
        store, "stream_committed_items", events_df, batch_fn, trigger, "update"
    )


def read_unreleased_items(store: Store) -> DataFrame:
    """Return the items whose run has not arrived, with an ``overdue`` flag."""
    waiting_df, overdue_df = (
        store.read(table).select(
            *ITEM_LOG.schema.names, F.lit(is_overdue).alias("overdue")
        )
        for table, is_overdue in ((WAITING_ITEMS, False), (OVERDUE_ITEMS, True))
    )
    return waiting_df.union(overdue_df)


def _release_batch(store: Store, batch: DataFrame, patience: int) -> None:
    with read_once(batch):
        # Force a full pass to update Spark's state and provide size statistics for the joins.
        batch.write.format("noop").mode("append").save()
        runs = batch.filter("arrived").select("run_id", "entity_id", "started")
        _release_overdue_items(store, runs)
        new_df = batch.filter("item IS NOT NULL").selectExpr(
            "item.*", "0 AS batches_waited"
        )
        waiting_df = store.read(WAITING_ITEMS).withColumn(
            "batches_waited", F.col("batches_waited") + 1
        )
        with read_once(
            join_lookup(new_df.union(waiting_df), runs, "run_id", "left")
        ) as joined_df:
            released_df = joined_df.filter("entity_id IS NOT NULL").drop(
                "batches_waited"
            )
            unmatched_df = joined_df.filter("entity_id IS NULL").select(
                *waiting_df.columns
            )
            can_retry = F.col("batches_waited") < patience
            run_in_parallel(
                store.spark,
                lambda: store.append(RELEASED_ITEMS, released_df),
                lambda: store.replace(WAITING_ITEMS, unmatched_df.filter(can_retry)),
                lambda: _append_overdue_items(
                    store, unmatched_df.filter(~can_retry).drop("batches_waited")
                ),
            )


def _append_overdue_items(store: Store, items: DataFrame) -> None:
    if not items.isEmpty():
        store.append(OVERDUE_ITEMS, items)


def _release_overdue_items(store: Store, runs: DataFrame) -> None:
    """Release the overdue items that match ``runs``, rewriting only the affected batches."""
    if (
        candidates_df := read_candidate_rows(store, OVERDUE_ITEMS, "run_id", runs)
    ) is None:
        return
    candidates_df = candidates_df.select(*ITEM_LOG.schema.names, OVERDUE_ITEMS.place())
    released_df = store.append(
        RELEASED_ITEMS, join_lookup(candidates_df, runs, "run_id")
    )
    drop_released = partial(
        join_lookup, lookup=runs.select("run_id"), on="run_id", how="left_anti"
    )
    store.rewrite(OVERDUE_ITEMS, collect_partition_paths(released_df), drop_released)
