"""Test graph operators against brute-force reference implementations."""

import random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from wardlake.operators.graph import (
    connected_components,
    find_roots,
    page_rank,
    subtree_totals,
)


def make_edge_case_parents():
    """Build a parent map with a long chain, a wide star, cycles of varying length with branches, and orphans."""
    rng = random.Random(1)
    chain = rng.sample(range(70), 70)
    parents = dict(zip(chain, [None, *chain], strict=False))
    parents |= dict.fromkeys(range(100, 160), chain[5])
    for start, length in ((200, 1), (210, 2), (220, 4), (230, 7)):
        parents |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        }
    for node in range(300, 360):
        parents[node] = rng.choice([None, 9999, node - 1, node - 1, 200, 211, 222, 233])
    return parents


def get_ancestors(node, parents):
    """Return the node followed by its ancestors, nearest first."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_component_id_is_minimum_node_id(spark):
    edges = [
        (node, parent)
        for node, parent in make_edge_case_parents().items()
        if parent is not None
    ]
    components = {}
    for source, target in edges:
        if source != target:
            merged = components.get(source, {source}) | components.get(target, {target})
            components |= dict.fromkeys(merged, merged)
    actual_df = connected_components(
        create_df(spark, "source long, target long", edges * 2)
    )
    assert_rows_equal(
        actual_df, [(node, min(component)) for node, component in components.items()]
    )


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(spark):
    parents, expected = make_edge_case_parents(), []
    for node in parents:
        path = get_ancestors(node, parents)
        reaches_cycle = parents[path[-1]] in parents
        expected.append(
            (node, None, None) if reaches_cycle else (node, path[-1], len(path) - 1)
        )
    assert_rows_equal(
        find_roots(create_df(spark, "node long, parent long", parents.items())),
        expected,
    )


@pytest.mark.parametrize(
    "parents",
    [make_edge_case_parents(), {node: node - 1 for node in range(9)}, {1: 2, 2: 1}],
    ids=["tangled", "no loop", "only a loop"],
)
def test_subtree_totals_count_each_node_once_per_ancestor(spark, parents):
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in get_ancestors(node, parents):
            totals[ancestor] += node * node
    rows = [(node, parent, node * node) for node, parent in parents.items()]
    nodes_df = create_df(spark, "node long, parent long, value long", rows)
    assert_rows_equal(subtree_totals(nodes_df, ["value"]), list(totals.items()))


@pytest.mark.parametrize("dead_ends", [0, 3])
def test_page_rank_matches_power_iteration(spark, dead_ends):
    num_nodes, iterations, damping = 12, 7, 0.85
    weights = np.random.default_rng(1).integers(0, 4, (num_nodes, num_nodes))
    weights[:dead_ends] = 0
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in weights
        ]
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = (1 - damping) / num_nodes + damping * scores @ transition_matrix

    edges = [(*pair, int(weight)) for pair, weight in np.ndenumerate(weights) if weight]
    edges_df = create_df(spark, "source long, target long, weight long", edges)
    ranked_df = page_rank(edges_df, iterations, damping)
    expected_columns = (
        np.arange(num_nodes),
        weights.sum(axis=0),
        weights.sum(axis=1),
        scores,
    )
    assert_rows_equal(
        ranked_df,
        list(zip(*[column.tolist() for column in expected_columns], strict=True)),
    )
