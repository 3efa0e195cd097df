"""Primary key discovery for tables that do not declare one.

Every function profiles each ``by`` group, such as each snapshot, independently.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidemark.sources.scratch import materialize

Candidates = Sequence[Sequence[str]]


def profile_keys(
    df: DataFrame, candidates: Candidates, by: Sequence[str] = ()
) -> DataFrame:
    """Profile candidate keys, numbered from 1, and flag the first valid one as ``chosen``."""
    profile = _value_counts(df, candidates, by).groupBy(*by, "candidate_no")
    profile = profile.agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(IF(has_null, copies, 0)) AS null_key_rows"),
        F.expr("count_if(NOT has_null) AS distinct_keys"),
        F.expr("count_if(NOT has_null AND copies > 1) AS duplicated_keys"),
    )
    first_key_no = F.min(F.expr("IF(is_key, candidate_no, NULL)")).over(
        Window.partitionBy(*by)
    )
    return profile.withColumn(
        "is_key", F.expr("null_key_rows = 0 AND duplicated_keys = 0")
    ).withColumn("chosen", first_key_no.eqNullSafe(F.col("candidate_no")))


def minimal_unique_keys(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Find every unique combination of ``columns`` that has no unique proper subset.

    Nulls compare equal. Combinations are tested in increasing size, one pass per size, and one that
    is unique in every group is not extended. The result has ``key_columns`` and ``has_nulls``.
    """
    df = materialize(df.select(*by, *columns))
    results = []
    non_unique_sets = {()}
    for size in range(1, len(columns) + 1):
        candidates = [
            candidate
            for candidate in combinations(columns, size)
            if non_unique_sets.issuperset(combinations(candidate, size - 1))
        ]
        if not candidates:
            break
        observation = Observation()
        failed_metric = F.expr(
            "collect_set(IF(is_unique, NULL, key_columns)) AS failed"
        )
        results.append(
            materialize(
                _check_uniqueness(df, candidates, by).observe(
                    observation, failed_metric
                )
            )
        )
        non_unique_sets = set(map(tuple, observation.get["failed"]))

    # Each window partition has at most one row per column set, regardless of table size.
    unique_sets = F.collect_list("key_columns").over(Window.partitionBy(*by))
    has_unique_subset = """exists(unique_sets, other ->
        size(other) < size(key_columns) AND size(array_except(other, key_columns)) = 0)"""
    return (
        reduce(DataFrame.unionByName, results)
        .filter("is_unique")
        .withColumn("unique_sets", unique_sets)
        .filter(f"NOT {has_unique_subset}")
        .select(*by, "key_columns", "has_nulls")
    )


def _check_uniqueness(
    df: DataFrame, candidates: Candidates, by: Sequence[str]
) -> DataFrame:
    key_columns = F.element_at(
        F.lit([list(candidate) for candidate in candidates]), F.col("candidate_no")
    )
    return (
        _value_counts(df, candidates, by)
        .groupBy(*by, "candidate_no")
        .agg(
            F.expr("max(copies) = 1 AS is_unique"),
            F.expr("bool_or(has_null) AS has_nulls"),
        )
        .withColumn("key_columns", key_columns)
    )


def _value_counts(
    df: DataFrame, candidates: Candidates, by: Sequence[str]
) -> DataFrame:
    """Count the rows (``copies``) per value of each candidate key, in one scan and one shuffle."""
    columns = list(
        dict.fromkeys(name for candidate in candidates for name in candidate)
    )
    # Spark's grouping_id has a bit set for each column that the grouping set excludes.
    candidate_no_by_id = {}
    for candidate_no, candidate in enumerate(candidates, 1):
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in candidate
        )
        if candidate_no_by_id.setdefault(grouping_id, candidate_no) != candidate_no:
            raise ValueError(f"The candidate {list(candidate)} is listed twice.")
    when_clauses = " ".join(
        f"WHEN {key} THEN {value}" for key, value in candidate_no_by_id.items()
    )
    null_count_sql = " + ".join(f"CAST(`{name}` IS NULL AS INT)" for name in columns)
    return (
        df.groupingSets([[*by, *candidate] for candidate in candidates], *by, *columns)
        .agg(F.grouping_id().alias("_set"), F.count("*").alias("_copies"))
        .select(
            *by,
            F.expr(f"CASE _set {when_clauses} END AS candidate_no"),
            F.expr(f"{null_count_sql} > bit_count(_set) AS has_null"),
            F.col("_copies").alias("copies"),
        )
    )
