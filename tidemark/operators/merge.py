"""Key-based merges of incoming rows into a target table. Each merge returns the updated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import fold, identifier
from tidemark.operators.skew import join_lookup

DUPLICATE_KEY_MESSAGE = "Different rows share the key"


def assert_unique_key(is_duplicate: Column, keys: Sequence[str]) -> Column:
    """Return a filter that keeps every row but fails the job if ``is_duplicate`` is true.

    Checking within the query plan avoids a separate pass over the table.
    """
    message = F.concat(F.lit(f"{DUPLICATE_KEY_MESSAGE} "), F.to_json(F.struct(*keys)))
    return F.assert_true(~is_duplicate, message).isNull()


def upsert_rows(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    ignore_case: bool = False,
) -> DataFrame:
    """Insert rows with new keys and overwrite ``update_cols`` for existing keys, even with nulls.

    Adds an ``action`` column: ``inserted``, ``updated`` or ``kept``. Identical incoming rows are
    deduplicated, and the job fails if different ones share a key. With ``ignore_case``, string keys
    are case-folded for comparison.
    """
    join_keys = _join_key_columns(target, keys, ignore_case)
    columns = target.columns
    row = F.struct(*map(identifier, columns))
    old = target.withColumns(join_keys).select(*join_keys, row.alias("old"))
    new = (
        incoming.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(F.min(row).alias("new"), F.max(row).alias("rival"))
        .filter(
            assert_unique_key(F.expr("new != rival"), [f"new.{name}" for name in keys])
        )
    )

    def merge_column(name: str) -> Column:
        use_new = F.expr("new IS NOT NULL" if name in update_cols else "old IS NULL")
        return (
            F.when(use_new, F.col("new")[name])
            .otherwise(F.col("old")[name])
            .alias(name)
        )

    action = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'updated' END"
    joined = old.join(new, list(join_keys), "full_outer")
    return joined.select(*map(merge_column, columns), F.expr(action).alias("action"))


def find_missing_keys(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    upper_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct incoming keys missing from the target, case-folding ``upper_cols``."""
    key_cols = [fold(name).alias(name) if name in upper_cols else name for name in keys]
    existing_keys = target.select(*key_cols).distinct()
    return (
        incoming.select(*key_cols)
        .distinct()
        .join(existing_keys, list(keys), "left_anti")
    )


def insert_missing(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    upper_cols: Sequence[str] = (),
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Insert a row for each key returned by ``find_missing_keys``.

    Other columns take their value from ``defaults`` or are null. ``added`` flags the new rows.
    """
    default_cols = {name: F.lit(value) for name, value in (defaults or {}).items()}
    return union_with_added_flag(
        target,
        find_missing_keys(target, incoming, keys, upper_cols).withColumns(default_cols),
    )


def union_with_added_flag(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union both tables, with ``added`` set to true for the new rows."""
    return target.withColumn("added", F.lit(False)).unionByName(
        new_rows.withColumn("added", F.lit(True)), allowMissingColumns=True
    )


def find_key_conflicts(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    alternate_keys: Sequence[str],
    ignore_case: bool = False,
) -> DataFrame:
    """Return the incoming keys that share an alternate key with other keys.

    ``stored_holders`` counts the conflicting keys in the target and ``batch_holders`` those in the
    incoming batch. Conflicts are counted per alternate key rather than joined pairwise, so a
    heavily duplicated value costs no more than any other. An alternate key containing a null never
    conflicts. With ``ignore_case``, strings are compared and returned case-folded.
    """
    key_names = [*keys, *alternate_keys]
    normalized_keys = [
        _normalize_key(target, name, ignore_case).alias(name) for name in key_names
    ]

    def tag_keys(df: DataFrame, in_target: int) -> DataFrame:
        origin_flags = F.lit(in_target).alias("_in_target"), F.lit(1 - in_target).alias(
            "_in_batch"
        )
        return df.dropna(subset=list(alternate_keys)).select(
            *normalized_keys, *origin_flags
        )

    tagged_keys = (
        tag_keys(target, in_target=1)
        .unionByName(tag_keys(incoming, in_target=0))
        .groupBy(*key_names)
        .agg(
            F.max("_in_target").alias("_in_target"),
            F.max("_in_batch").alias("_in_batch"),
        )
    )
    conflicts = (
        tagged_keys.groupBy(*alternate_keys)
        .agg(
            F.expr("sum(_in_target) AS _stored"),
            F.expr("sum(_in_batch) AS _batch"),
            F.count("*").alias("_keys"),
        )
        .filter("_keys > 1 AND _batch > 0")
    )
    return join_lookup(
        tagged_keys.filter("_in_batch = 1"), conflicts, alternate_keys
    ).select(
        *key_names,
        F.expr("_stored - _in_target AS stored_holders"),
        F.expr("_batch - 1 AS batch_holders"),
    )


def reconcile_active(
    target: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    flag_col: str = "active",
) -> DataFrame:
    """Set ``flag_col`` to whether the row's key is in ``snapshot``, and add ``changed``.

    A null flag is treated as false, so it stays null while the key is absent.
    """
    snapshot_keys = snapshot.groupBy(*keys).agg(F.lit(True).alias("_found"))
    is_present = F.col("_found").isNotNull()
    changed = is_present != F.coalesce(flag_col, F.lit(False))
    return (
        target.join(snapshot_keys, list(keys), "left")
        .withColumns(
            {
                flag_col: F.when(changed, is_present).otherwise(F.col(flag_col)),
                "changed": changed,
            }
        )
        .drop("_found")
    )


def replace_children(
    target: DataFrame,
    incoming: DataFrame,
    parents: DataFrame,
    parent_keys: Sequence[str],
) -> DataFrame:
    """Delete all child rows of ``parents`` and insert their incoming rows, if any."""
    distinct_parents = parents.select(*parent_keys).distinct()
    unchanged = join_lookup(target, distinct_parents, parent_keys, "left_anti")
    return unchanged.unionByName(
        join_lookup(incoming, distinct_parents, parent_keys, "left_semi")
    )


def _normalize_key(df: DataFrame, name: str, ignore_case: bool) -> Column:
    is_string = df.schema[name].dataType.typeName() == "string"
    return fold(name) if ignore_case and is_string else F.col(name)


def _join_key_columns(
    df: DataFrame, keys: Sequence[str], ignore_case: bool
) -> dict[str, Column]:
    return {f"_{name}": _normalize_key(df, name, ignore_case) for name in keys}
