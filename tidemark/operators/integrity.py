"""Referential integrity checks for orphans and their dependents, since files don't enforce it."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.operators.skew import join_lookup
from tidemark.sources.scratch import materialize


def find_orphans(
    child: DataFrame, parent: DataFrame, foreign_key: Mapping[str, str]
) -> DataFrame:
    """Return child rows with no matching parent, ignoring foreign keys that contain a null.

    ``foreign_key`` maps each child column to the parent column it references.
    """
    parent_keys = parent.select(
        *(F.col(key).alias(name) for name, key in foreign_key.items())
    )
    referencing_rows = child.dropna(subset=list(foreign_key))
    orphans = join_lookup(
        referencing_rows, parent_keys.distinct(), list(foreign_key), "left_anti"
    )
    return orphans.select(*child.columns)


def count_child_rows(child: DataFrame, foreign_key_col: str) -> DataFrame:
    """Count ``child_rows`` per referenced id, which is sufficient to check for missing parents."""
    return child.groupBy(foreign_key_col).agg(F.count("*").alias("child_rows"))


def find_cascading_orphans(df: DataFrame, foreign_key: Mapping[str, str]) -> DataFrame:
    """Return the keys of a self-referencing table whose reference chain ends at a missing key.

    ``foreign_key`` maps each referencing column to the key column it references. The result has the
    key columns, the ``depth`` (1 for a direct orphan) and the missing key as the struct ``missing``.

    Uses pointer jumping: each iteration advances every unresolved row to its target's target, so a
    chain of n rows takes about log2(n) iterations. Depths are contiguous, so once an iteration
    finds no new orphans, the remaining rows lead into cycles.
    """
    key = F.struct(*foreign_key.values())
    target = F.struct(
        *(F.col(name).alias(column) for name, column in foreign_key.items())
    )
    edges = (
        df.dropna(subset=list(foreign_key))
        .select(key.alias("key"), target.alias("target"))
        .distinct()
    )
    existing_keys = df.groupBy(key.alias("target")).agg(F.lit(True).alias("found"))
    paths = join_lookup(edges, existing_keys, "target", "left").selectExpr(
        "key", "target", "1L AS depth", "found IS NULL AS settled"
    )

    orphan_dfs = []
    while True:
        observation = Observation()
        paths = materialize(
            paths.observe(observation, F.expr("count_if(settled) AS settled"))
        )
        orphan_dfs.append(paths.filter("settled"))
        orphans = reduce(DataFrame.unionByName, orphan_dfs)
        if not observation.get["settled"]:
            return orphans.selectExpr(
                "key.*", "CAST(depth AS INT) AS depth", "target AS missing"
            )
        unresolved = paths.filter("NOT settled")
        next_hops = orphans.unionByName(unresolved).selectExpr(
            "key AS target", "struct(target, depth, settled) AS ahead"
        )
        # A row whose target is in neither set leads to a root row, so it is not an orphan.
        paths = join_lookup(unresolved, next_hops, "target").selectExpr(
            "key", "ahead.target", "depth + ahead.depth AS depth", "ahead.settled"
        )
