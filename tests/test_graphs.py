"""Tests for chains, cycles and fan-out in table-level and row-level reference graphs."""

import random
from functools import cache

from tests.support import create_df, explain_plan, rows
from tidemark.operators.dependencies import (
    dependency_levels,
    tracking_closure,
    truncation_order,
)
from tidemark.operators.integrity import find_cascading_orphans
from tidemark.sources.tables import CATALOG

CHAIN_LENGTH = 200


def _build_dependency_graph() -> dict[int, set[int]]:
    """Build a long chain leading into a random DAG, plus a separate component with a cycle."""
    sample = random.Random(3).sample
    graph = {n: {n + 1} for n in range(CHAIN_LENGTH)}
    graph |= {
        n: set(sample(range(n + 1, CHAIN_LENGTH + 16), 2))
        for n in range(CHAIN_LENGTH, CHAIN_LENGTH + 12)
    }
    return graph | {
        900: {901},
        901: {902},
        902: {903, 902},
        903: {901, 904},
        904: {905},
        905: set(),
    }


def _create_catalog_df(spark, graph, tracked=()):
    tables = [
        (
            ".",
            "db",
            n,
            "s",
            "t",
            n in tracked,
            None,
            [("fk", parent, 1, "a", "b") for parent in graph[n]],
        )
        for n in graph
    ]
    return create_df(spark, CATALOG, tables)


def test_truncation_wave_equals_longest_chain_of_referencing_tables(spark, either_size):
    graph = _build_dependency_graph()

    @cache
    def compute_wave(table):
        return max(
            (compute_wave(child) + 1 for child in graph if table in graph[child]),
            default=0,
        )

    expected = {table: compute_wave(table) if table <= 900 else None for table in graph}
    assert (
        dict(
            rows(truncation_order(_create_catalog_df(spark, graph)), "table_no", "wave")
        )
        == expected
    )


def test_dependency_levels_avoids_broadcast_join(spark):
    levels = dependency_levels(_create_catalog_df(spark, {1: {2}, 2: set()}))
    assert "Broadcast" not in explain_plan(levels)
    assert rows(levels, "table_no", "level") == [(1, 1), (2, 0)]


def test_truncation_order_avoids_broadcast_join(spark):
    waves = truncation_order(_create_catalog_df(spark, {1: {2}, 2: set()}))
    assert "Broadcast" not in explain_plan(waves)
    assert rows(waves, "table_no", "wave") == [(1, 0), (2, 1)]


def test_tracking_closure_finds_nearest_tracked_table(spark, either_size):
    graph = _build_dependency_graph()
    tracked = {0, 40, CHAIN_LENGTH + 1, CHAIN_LENGTH + 2, 900}
    nearest = {}
    for origin in tracked:
        frontier = {origin}
        for hops in range(len(graph)):
            for table in frontier:
                nearest[table] = min(nearest.get(table, (hops, origin)), (hops, origin))
            frontier = {
                parent
                for table in frontier
                for parent in graph[table]
                if parent in graph
            }

    actual = rows(
        tracking_closure(_create_catalog_df(spark, graph, tracked)),
        "table_no",
        "hops",
        "nearest_table_no",
    )
    assert actual == sorted(
        (table, *path) for table, path in nearest.items() if table not in tracked
    )


def test_cascading_orphans_are_found_at_any_depth_excluding_cycles(spark):
    orphan_rows = [(n, n - 1) for n in range(1, 300)] + [
        (n, 5) for n in range(1000, 1100)
    ]
    rooted_rows = [(2000, None)] + [(n, n - 1) for n in range(2001, 2700)]
    cyclic_rows = [(3000, 3001), (3001, 3002), (3002, 3000), (3003, 3000), (3004, 3004)]
    df = create_df(spark, "id int, parent int", orphan_rows + rooted_rows + cyclic_rows)
    assert rows(
        find_cascading_orphans(df, {"parent": "id"}), "id", "depth", "missing.id"
    ) == [(n, n if n < 1000 else 6, 0) for n, _ in orphan_rows]
