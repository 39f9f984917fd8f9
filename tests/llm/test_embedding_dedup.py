"""Tests for cluster-based embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.corpus import add_conflicting_columns
from wardlake.llm.embedding_dedup import ClusteringConfig, embedding_groups


def create_embeddings_df(spark, rows):
    return create_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_large_cluster_is_compared_in_blocks_and_counts_each_pair_once(spark):
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal(size=6) + 0.3 * rng.normal(size=(80, 6))
    vectors = np.concatenate(
        [dense_cluster, dense_cluster[:9], dense_cluster[:3], rng.normal(size=(90, 6))]
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    reachability = adjacency
    for _ in range(8):
        reachability = reachability @ reachability
    component_ids = reachability.argmax(1).tolist()
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]
    # With four probes out of seven clusters, any two vectors share a cluster, so no pair is missed.
    config = ClusteringConfig(probes=4, max_cells=7, block_rows=20, iterations=2)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    assert_rows_equal(embedding_groups(embeddings_df, cells=config), expected)


def test_high_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal_vectors = normalize_vectors(
        noise - (noise * base_vectors).sum(1, keepdims=True) * base_vectors
    )
    cosines = np.where(np.arange(3000) < 2000, 0.901, 0.899)[:, None]
    vectors = np.concatenate(
        [
            base_vectors,
            cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal_vectors,
        ]
    )
    groups_df = embedding_groups(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    detected_pairs = {
        (row.component_id, row.vec_id) for row in groups_df.filter("NOT kept").collect()
    }
    true_pairs = set(
        map(tuple, np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1)).tolist())
    )
    assert detected_pairs <= true_pairs and len(detected_pairs) >= 0.95 * len(
        true_pairs
    )


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, 0.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e299]),
    ]
    rows += [
        (None, [1e-300, 0.0]),
        (12, [1.0, 0.0, 0.0, 0.0]),
        (13, [9.0, 3.0, 3.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    expected += [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (None, 3, 10, False),
    ]
    expected += [(12, 1, 12, True), (13, 1, 12, False)]
    assert_rows_equal(
        embedding_groups(add_conflicting_columns(create_embeddings_df(spark, rows))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(create_embeddings_df(spark, [])).count() == 0
