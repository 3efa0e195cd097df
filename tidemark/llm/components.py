"""Distributed connected components over a DataFrame of edges."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import coalesce_batches
from tidemark.operators.skew import join_lookup
from tidemark.sources.scratch import materialize

_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges as two bigint columns.

    That smallest node, the ``root``, has no row of its own. Each iteration contracts the edges of
    every partition into stars, repartitions by node and contracts again; pointer jumping then moves
    all edges one step closer to the root. Path lengths at least halve, and the edges of a
    high-degree node stay distributed. The partition count scales with each iteration's edge count,
    and no task holds much more than ``links_per_task`` edges at once.
    """
    links = links.toDF("node", "root")
    contract_edges = partial(_contract_edge_batches, limit=links_per_task)
    num_edges = links.count()
    while True:
        num_partitions = 1 + math.ceil(4 * num_edges / links_per_task)
        edges_by_node = links.mapInArrow(contract_edges, _EDGE_SCHEMA).repartition(
            num_partitions, "node"
        )
        star_edges = materialize(edges_by_node.mapInArrow(contract_edges, _EDGE_SCHEMA))
        if _find_unconverged_nodes(star_edges).isEmpty():
            return star_edges
        parents = star_edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        links = join_lookup(star_edges, parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        num_edges = star_edges.count()


def _find_unconverged_nodes(star_edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple roots or appear as both a child and a root."""
    occurrences = star_edges.select("node").union(star_edges.select("root").distinct())
    return occurrences.groupBy("node").count().filter("count > 1")


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    return map(_contract_to_stars, coalesce_batches(batches, limit))


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce a batch to one edge from each non-root node to the smallest node in its local component."""
    nodes, node_indices = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})
