"""Analyse the foreign key dependency graph of each source database.

All databases are processed together using iterative joins with path compression. DataFrames with
one row per catalog table use sort-merge joins: their repeated names compress into small files,
which Spark would otherwise broadcast even though they are large in memory.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.operators.catalog import CATALOG_KEY, DATABASE
from tidemark.operators.skew import join_lookup
from tidemark.sources.scratch import materialize

_SOURCE_KEY = [*DATABASE, "source"]

# Cap path lengths, which would keep doubling around a cycle. No acyclic path is this long.
_MAX_PATH_LENGTH = 2**40


def truncation_order(catalog: DataFrame) -> DataFrame:
    """Return each table's number of ``referrers`` and the ``wave`` in which it can be truncated.

    The wave is the length of the longest foreign key path ending at the table. It is null for
    tables in a cycle or reachable from one.
    """
    references = _reference_edges(catalog)
    referrer_counts = references.groupBy(*CATALOG_KEY).agg(
        F.count("*").alias("referrers")
    )
    longest_paths = _longest_paths(references)
    return (
        catalog.join(referrer_counts.hint("merge"), CATALOG_KEY, "left")
        .join(longest_paths.hint("merge"), CATALOG_KEY, "left")
        .selectExpr(
            *CATALOG_KEY,
            "coalesce(referrers, 0) AS referrers",
            "CAST(IF(referrers IS NULL, 0, steps) AS INT) AS wave",
        )
    )


def dependency_levels(catalog: DataFrame) -> DataFrame:
    """Add each table's ``level``: 0 if it references no other tables, else their max level plus 1.

    The level is null if the table's references lead to a cycle.
    """
    tables = catalog.select(*CATALOG_KEY)
    edges = join_lookup(_reference_edges(catalog), tables, CATALOG_KEY, "left_semi")
    reversed_edges = materialize(
        edges.selectExpr(*DATABASE, "table_no AS source", "source AS table_no")
    )
    parent_counts = reversed_edges.groupBy(*CATALOG_KEY).agg(
        F.count("*").alias("parents")
    )
    return (
        catalog.join(parent_counts.hint("merge"), CATALOG_KEY, "left")
        .join(_longest_paths(reversed_edges).hint("merge"), CATALOG_KEY, "left")
        .selectExpr(
            *catalog.columns, "CAST(IF(parents IS NULL, 0, steps) AS INT) AS level"
        )
    )


def tracking_closure(catalog: DataFrame) -> DataFrame:
    """Return untracked tables reachable from tracked ones, with the ``hops`` from the nearest."""
    shortest_paths = _shortest_paths_from_tracked(_reference_edges(catalog))
    return (
        catalog.filter("NOT tracked")
        .join(shortest_paths, CATALOG_KEY)
        .selectExpr(
            *CATALOG_KEY,
            "schema_name",
            "name",
            "CAST(steps AS INT) AS hops",
            "origin AS nearest_table_no",
        )
    )


def _reference_edges(catalog: DataFrame) -> DataFrame:
    """Return an edge from each table (``source``) to each other table it references (``table_no``).

    References to unknown tables are kept: those have no outgoing edges and are dropped by the
    final join.
    """
    targets = F.explode(F.array_distinct("foreign_keys.ref_table_no")).alias("table_no")
    edges = catalog.select(
        *DATABASE, F.col("table_no").alias("source"), "tracked", targets
    )
    return edges.filter("source != table_no")


def _longest_paths(references: DataFrame) -> DataFrame:
    """Find longest paths by iterating until no edge is pruned. Remaining edges stem from cycles."""
    paths, edges = _init_paths_and_edges(references, references)
    while True:
        paths, edges, metrics = _extend_paths(paths, edges, F.max)
        if not metrics["retired"]:
            blocked_tables = edges.select(*CATALOG_KEY).distinct().hint("merge")
            return paths.join(blocked_tables, CATALOG_KEY, "left_anti").select(
                *CATALOG_KEY, "path.*"
            )


def _shortest_paths_from_tracked(references: DataFrame) -> DataFrame:
    """Find shortest paths from tracked tables by iterating until no path improves."""
    paths, edges = _init_paths_and_edges(references.filter("tracked"), references)
    while True:
        paths, edges, metrics = _extend_paths(paths, edges, F.min)
        if not metrics["improved"]:
            return paths.select(*CATALOG_KEY, "path.*")


def _init_paths_and_edges(
    origins: DataFrame, references: DataFrame
) -> tuple[DataFrame, DataFrame]:
    empty_path = "named_struct('steps', 0L, 'origin', source) AS path"
    paths = origins.selectExpr(*DATABASE, "source AS table_no", empty_path).distinct()
    return paths, references.selectExpr(*_SOURCE_KEY, "table_no", "1L AS length")


def _extend_paths(
    paths: DataFrame, edges: DataFrame, agg_func: Callable[[str], Column]
) -> tuple[DataFrame, DataFrame, dict]:
    """Extend paths along all edges, pick each table's best with ``agg_func``, and compress edges.

    An edge whose source has in-degree 0 has propagated its final path and is pruned. An edge whose
    source has in-degree 1 is rewired to start at that source's predecessor (pointer jumping), which
    halves every chain per iteration without adding edges.
    """
    in_degrees = edges.groupBy(*CATALOG_KEY).agg(
        F.count("*").alias("degree"),
        F.min("source").alias("source_before"),
        F.min("length").alias("length_before"),
    )
    sources = paths.join(in_degrees, CATALOG_KEY, "full_outer").withColumnRenamed(
        "table_no", "source"
    )
    edge_stats = Observation()
    path_stats = Observation()
    joined = join_lookup(edges, materialize(sources), _SOURCE_KEY, "left")
    joined = materialize(
        joined.observe(edge_stats, F.expr("count_if(degree IS NULL) AS retired"))
    )

    extended_path = f"""named_struct(
        'steps', least(path.steps + length, {_MAX_PATH_LENGTH}), 'origin', path.origin) AS path"""
    candidates = joined.filter("path IS NOT NULL").selectExpr(
        *CATALOG_KEY, extended_path
    )
    next_paths = (
        candidates.unionByName(
            paths.withColumn("known", F.col("path")), allowMissingColumns=True
        )
        .groupBy(*CATALOG_KEY)
        .agg(agg_func("path").alias("path"), agg_func("known").alias("known"))
        .observe(path_stats, F.expr("count_if(NOT path <=> known) AS improved"))
        .drop("known")
    )
    next_edges = joined.filter("degree IS NOT NULL").selectExpr(
        *CATALOG_KEY,
        "IF(degree = 1, source_before, source) AS source",
        f"IF(degree = 1, least(length + length_before, {_MAX_PATH_LENGTH}), length) AS length",
    )
    return materialize(next_paths), next_edges, edge_stats.get | path_stats.get
