"""Maintain a keyed table from a stream of full snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.merge import upsert_rows
from tidemark.operators.snapshots import EXPORT_COLUMNS
from tidemark.sources.store import Store
from tidemark.sources.tables import Table
from tidemark.streaming.runner import start_stream


def build_upsert_table(
    name: str, exports: DataFrame, keys: Sequence[str] = ()
) -> Table:
    """Build the target table definition for ``stream_snapshot_upsert``, bucketed by ``keys``."""
    return Table.like(name, _to_upsert_rows(exports), keys)


def stream_snapshot_upsert(
    store: Store,
    table: Table,
    exports: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert snapshots into ``table``. Each snapshot must arrive complete and in order.

    New keys are inserted with all columns; existing keys have ``update_cols`` updated. Rows are
    never deleted: ``active`` marks keys present in the latest snapshot, and ``first_snapshot`` and
    ``last_snapshot`` record when each key was first and last seen.
    """

    def merge_batch(store: Store, batch: DataFrame) -> None:
        snapshot_numbers = batch.select("snapshot_no").distinct()
        for snapshot_no in sorted(
            row.snapshot_no for row in snapshot_numbers.collect()
        ):
            source = _to_upsert_rows(batch.filter(F.col("snapshot_no") == snapshot_no))
            merged = upsert_rows(
                store.read(table), source, keys, [*update_cols, "last_snapshot"]
            )
            store.replace(
                table,
                merged.withColumn("active", F.col("action") != "kept").drop("action"),
            )

    return start_stream(
        store, f"stream_snapshot_upsert_{table.name}", exports, merge_batch, trigger
    )


def _to_upsert_rows(exports: DataFrame) -> DataFrame:
    snapshot_no = F.col("snapshot_no")
    metadata = {
        "first_snapshot": snapshot_no,
        "last_snapshot": snapshot_no,
        "active": F.lit(True),
    }
    return exports.withColumns(metadata).drop(*EXPORT_COLUMNS)
