"""Combine a table's key-only change feed with its current rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import (
    net_changes,
    filter_valid_changes,
    with_key_columns,
)
from tidemark.operators.skew import join_lookup
from tidemark.sources.buckets import repartition_by_key
from tidemark.sources.scratch import materialize


def join_current_rows(
    netted: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Enrich net changes with their typed key, ``row_found`` and the current row's payload columns.

    Payload columns are null for deletes, even if the row exists.
    """
    payload_columns = [name for name in current.columns if name not in keys]
    current_rows = current.distinct().withColumn("row_found", F.lit(True))
    masked_payload = {
        name: F.when(F.col("operation") != "D", F.col(name)) for name in payload_columns
    }
    return (
        with_key_columns(netted, current.select(*keys).schema)
        .join(current_rows, list(keys), "left")
        .withColumns(masked_payload)
        .fillna(False, "row_found")
    )


def apply_changes(
    replica: DataFrame, source: DataFrame, journal: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert or delete replica rows for changed keys, flagging upserted rows as ``refreshed``.

    A key is removed if its latest change is a delete or it no longer exists in the source.
    """
    netted = net_changes(filter_valid_changes(journal), ["row_key"])
    # Different strings can parse to the same typed key, such as "7" and "07".
    typed = with_key_columns(netted, replica.select(*keys).schema)
    last_operation = F.max_by("operation", F.struct("version", "row_key"))
    changed_keys = materialize(
        typed.groupBy(*keys).agg((last_operation != "D").alias("alive"))
    )
    upserts = repartition_by_key(
        join_lookup(source, changed_keys.filter("alive"), keys, "left_semi").distinct(),
        keys,
    )
    unchanged_rows = replica.join(changed_keys, list(keys), "left_anti")
    return unchanged_rows.withColumn("refreshed", F.lit(False)).unionByName(
        upserts.withColumn("refreshed", F.lit(True))
    )
