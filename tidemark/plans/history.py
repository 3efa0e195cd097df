"""Slowly changing dimension (SCD Type 2) history built from a table's successive full snapshots."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import timestamp_literal
from tidemark.operators.merge import assert_unique_key
from tidemark.operators.snapshots import EXPORT_COLUMNS
from tidemark.plans.bookkeeping import job
from tidemark.sources.store import Store
from tidemark.sources.tables import Table

# A struct of all key columns, so that the join matches even when a key column is null.
_KEY_COL = "_key"
_PERIOD_END_DDL = "valid_to timestamp_ntz, ended_by string, changed_columns string"


@job
def apply_export(
    store: Store, export: DataFrame, keys: Sequence[str], name: str = "history"
) -> bool:
    """Merge one snapshot into the history table ``name``; return whether the snapshot was new.

    A validity period is closed with ``U`` when a payload column changes and with ``D`` when its key
    is deleted. Closed periods are append-only and never reread here: a snapshot is joined only with
    each key's latest period, and those are bucketed, so only the snapshot is shuffled. The job
    fails if different rows in the snapshot share a key.
    """
    snapshot_no, taken_at = export.agg(F.max("snapshot_no"), F.max("taken_at")).first()
    if snapshot_no is None or snapshot_no <= store.position(
        f"history/{name}", snapshot_no - 1
    ):
        return False
    payload_columns = [
        column for column in export.columns if column not in (*EXPORT_COLUMNS, *keys)
    ]
    join_key = F.struct(*keys).alias(_KEY_COL)
    latest_table, closed_table = _history_tables(export, name)
    key_ddl = Table.like(name, export.select(join_key)).ddl
    latest_table = replace(
        latest_table, ddl=f"{latest_table.ddl}, {key_ddl}", bucketed_by=(_KEY_COL,)
    )
    incoming_df = (
        export.groupBy(join_key)
        .agg(
            F.min(F.struct(*payload_columns)).alias("new"),
            F.max(F.struct(*payload_columns)).alias("other"),
        )
        .filter(assert_unique_key(F.expr("new != other"), [f"{_KEY_COL}.*"]))
        .select(_KEY_COL, "new")
    )
    existing_df = store.read(latest_table).select(
        _KEY_COL,
        F.struct(*payload_columns).alias("old"),
        "period_no",
        "valid_from",
        "is_open",
    )

    was_open = F.col("is_open").eqNullSafe(True)
    is_unchanged = was_open & F.col("old").eqNullSafe(F.col("new"))
    in_snapshot = F.isnotnull("new")
    opens_period = in_snapshot & ~is_unchanged
    changed_columns = (
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c) for c in payload_columns
    )
    closed_period = F.struct(
        *(f"{_KEY_COL}.*", "old.*", "period_no", "valid_from"),
        timestamp_literal(taken_at).alias("valid_to"),
        F.when(in_snapshot, "U").otherwise("D").alias("ended_by"),
        F.when(in_snapshot, F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
    merged_df = existing_df.join(incoming_df, _KEY_COL, "full_outer").select(
        *(_KEY_COL, f"{_KEY_COL}.*", "new.*"),
        (F.coalesce("period_no", F.lit(0)) + opens_period.cast("int")).alias(
            "period_no"
        ),
        F.when(opens_period, timestamp_literal(taken_at))
        .otherwise(F.col("valid_from"))
        .alias("valid_from"),
        in_snapshot.alias("is_open"),
        F.when(was_open & ~is_unchanged, closed_period).alias("ended"),
    )
    stored_df = store.replace(latest_table, merged_df)
    store.append(closed_table, stored_df.filter("ended IS NOT NULL").select("ended.*"))
    store.set_position(f"history/{name}", snapshot_no)
    return True


def read_history(store: Store, exports: DataFrame, name: str = "history") -> DataFrame:
    """Read all validity periods, with the columns of ``exports``. ``valid_to`` is null if open."""
    latest_table, closed_table = _history_tables(exports, name)
    open_periods = store.read(latest_table).filter("is_open").drop("is_open")
    return store.read(closed_table).unionByName(open_periods, allowMissingColumns=True)


def _history_tables(exports: DataFrame, name: str) -> tuple[Table, Table]:
    row_ddl = Table.like(name, exports.drop(*EXPORT_COLUMNS)).ddl
    period_ddl = f"{row_ddl}, period_no int, valid_from timestamp_ntz"
    return Table(f"{name}_last", f"{period_ddl}, is_open boolean"), Table(
        name, f"{period_ddl}, {_PERIOD_END_DDL}"
    )
