"""Group similar pairs into connected components.

A group's pairs are never fully materialized or compared in a single task. Large buckets are split
into tiles, and each task emits only a spanning forest of the edges it finds, which preserves
connectivity with at most one edge per node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import Batches, map_batches
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import lookup
from wardlake.scratch import materialize, snapshot

# Number of edges a task buffers in memory at once.
EDGES_PER_FOREST = 1_000_000


def assign_tiles(df: DataFrame, node_col: str, num_parts: Column) -> DataFrame:
    """Hash-partition each bucket into `num_parts` and replicate each row to one `tile` per part.

    Rows from two different parts share exactly one tile. Each part also has its own diagonal tile,
    numbered `part * (num_parts + 1)`.
    """
    part, other_part = F.col("part"), F.col("tile")
    return (
        df.withColumn("part", F.pmod(F.xxhash64(node_col), num_parts))
        .withColumn("tile", F.explode_outer(F.sequence(F.lit(0), num_parts - 1)))
        .withColumn(
            "tile", F.least(part, other_part) * num_parts + F.greatest(part, other_part)
        )
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each index points directly to its tree's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def get_forest_edges(
    nodes: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root."""
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _build_star_edges(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    endpoints = np.stack(
        [column.to_numpy() for column in pa.concat_batches(batches).columns]
    )
    nodes, (left, right) = np.unique(endpoints, return_inverse=True)
    return get_forest_edges(nodes, union_edges(np.arange(len(nodes)), left, right))


def _contract_edges(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_FOREST:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to each `node`: the smallest `first_id` in its connected component.

    Each task first contracts its partition of the `source`/`target` edges into star graphs, so the
    distributed connected components step needs few iterations.
    """
    edge_snapshot = snapshot(edges.select("source", "target"))
    coalesced_edges = edge_snapshot.rows.coalesce(
        edge_snapshot.count // EDGES_PER_FOREST + 1
    )
    components = connected_components(
        map_batches(coalesced_edges, _contract_edges, "source long, target long")
    )
    edge_snapshot.discard()
    linked_nodes = materialize(
        components.join(nodes.select("node", "first_id"), "node")
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = lookup(linked_nodes, component_ids, ["component"]).select(
        "node", "component_id"
    )
    labelled_nodes = nodes.join(labels, "node", "left")
    return labelled_nodes.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
