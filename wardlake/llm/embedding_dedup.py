"""Near-duplicate detection for embeddings using spherical k-means and blockwise cosine similarity.

Based on Abbas et al., "SemDeDup" (2023). Here each vector is assigned to several of its nearest
cells (k-means clusters), so that pairs spanning a cell boundary are still compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    Batches,
    map_columns,
    flatten_lists,
    to_list_array,
    map_batches,
    map_groups,
    concat_ranges,
)
from wardlake.llm.linking import union_edges, assign_component_ids, assign_tiles
from wardlake.operators.joins import lookup
from wardlake.scratch import materialize, snapshot

MIN_COSINE = 0.9
# Caps the centroid matrix sent to every task at 64 MB.
MAX_CENTROID_VALUES = 1 << 24
VECTOR_BATCH_SIZE = 256
# Unit vectors are summed in fixed point so that centroids do not depend on row order.
FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for clustering vectors into cells.

    n distinct vectors are clustered into 2 * sqrt(n) cells, capped at `max_cells` and fitted on a
    sample of about `sample_per_cell` vectors per cell. Each vector is then assigned to its `probes`
    nearest cells. Comparisons within a cell are split into blocks of about `block_rows` by
    `block_rows`, which can run in separate tasks.
    """

    probes: int = 5
    max_cells: int = 16_384
    sample_per_cell: int = 64
    iterations: int = 4
    block_rows: int = 1024


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Truncate or pad vectors to `dim` and scale each by a power of two to avoid overflow."""
    values, bounds = flatten_lists(vectors)
    lengths = np.minimum(np.diff(bounds), dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[
        concat_ranges(bounds[:-1], lengths)
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    blocks = np.array_split(unit_vectors, len(unit_vectors) // VECTOR_BATCH_SIZE + 1)
    return np.concatenate(
        [np.argpartition(b @ centroids.T, -k)[:, -k:] for b in blocks]
    )


def _sum_vectors_by_cell(
    centroids: np.ndarray, batches: Batches
) -> Iterator[list[np.ndarray]]:
    sums = np.zeros(centroids.shape, np.int64)
    for batch in batches:
        unit_vectors = _normalize_rows(
            _to_scaled_matrix(batch["embedding"], centroids.shape[1])
        )
        cell_ids = _find_nearest_centroids(unit_vectors, centroids, 1)[:, 0]
        np.add.at(sums, cell_ids, (unit_vectors * FIXED_POINT_SCALE).astype(np.int64))
    slots = np.flatnonzero(sums)
    yield [slots, sums.flat[slots]]


def fit_centroids(vectors: DataFrame, cells: ClusteringConfig) -> np.ndarray:
    """Fit spherical k-means and return one unit-length centroid per cell.

    Only `embedding` values of the most common dimension are used.
    """
    dim_counts = vectors.groupBy(F.size("embedding").alias("width")).count()
    dim, count = dim_counts.orderBy(F.desc("count"), "width").first() or (1, 0)
    if not count:
        return np.ones((1, dim), np.float32)
    num_cells = max(
        1, min(2 * math.isqrt(count), cells.max_cells, MAX_CENTROID_VALUES // dim)
    )
    embedding_hash = F.xxhash64("embedding")
    in_sample = F.pmod(embedding_hash, F.lit(count)) < num_cells * cells.sample_per_cell
    sample = snapshot(
        vectors.filter(in_sample & (F.size("embedding") == dim)).select("embedding")
    )
    seeds = (
        sample.rows.orderBy(embedding_hash)
        .limit(num_cells)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centroids = _normalize_rows(_to_scaled_matrix(seeds, dim))
    for _ in range(cells.iterations):
        partial_sums = map_batches(
            sample.rows,
            partial(_sum_vectors_by_cell, centroids),
            "slot long, share long",
        )
        totals = (
            partial_sums.groupBy("slot").agg(F.sum("share").alias("total")).toArrow()
        )
        sums = np.zeros(centroids.shape)
        sums.flat[totals["slot"].to_numpy()] = totals["total"].to_numpy()
        centroids = np.where(
            sums.any(1, keepdims=True), _normalize_rows(sums), centroids
        )
    sample.discard()
    return centroids


def _assign_cells(
    centroids: np.ndarray, probes: int, vectors: pa.Array
) -> list[pa.Array]:
    k = min(probes, len(centroids))
    nearest = _find_nearest_centroids(
        _normalize_rows(_to_scaled_matrix(vectors, centroids.shape[1])), centroids, k
    )
    return [
        to_list_array(nearest.ravel().astype(np.int32), k * np.arange(len(vectors) + 1))
    ]


def _shares_earlier_cell(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that also share a cell with a lower id."""
    probed_cells = flatten_lists(tile["cells"])[0].reshape(len(tile), -1)
    left_cells = np.unique(probed_cells[np.bincount(left, minlength=len(tile)) > 0])
    membership = (
        probed_cells[:, :, None] == left_cells[left_cells < tile["cell"][0].as_py()]
    ).any(1)
    bitsets = np.packbits(membership, axis=1)
    return (bitsets[left] & bitsets[right]).any(1)


def _find_tile_edges(
    min_cosine: float, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similar row pairs in a tile. A pair is reported only in its first shared cell."""
    vectors = _to_scaled_matrix(tile["embedding"], tile["width"][0].as_py())
    norms = np.linalg.norm(vectors, axis=1)
    parts = tile["part"].to_numpy()
    left_part, right_part = divmod(tile["tile"][0].as_py(), tile["parts"][0].as_py())
    left_rows = np.flatnonzero(parts == left_part)
    right_rows = np.flatnonzero(parts == right_part)
    is_similar = (
        vectors[left_rows]
        @ vectors[right_rows].T
        / np.outer(norms[left_rows], norms[right_rows])
        >= min_cosine
    )
    left, right = np.nonzero(
        np.triu(is_similar, 1) if left_part == right_part else is_similar
    )
    left, right = left_rows[left], right_rows[right]
    is_new = ~_shares_earlier_cell(tile, left, right)
    return left[is_new], right[is_new]


def _link_similar_vectors(
    min_cosine: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> list[np.ndarray]:
    """Return the node, spanning forest root and link count of each linked row."""
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    roots = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    for start, end in pairwise(bounds):
        left, right = _find_tile_edges(min_cosine, rows.slice(start, end - start))
        roots[start:end] = start + union_edges(np.arange(end - start), left, right)
        np.add.at(link_counts, start + left, copies[start + right])
        np.add.at(link_counts, start + right, copies[start + left])
    return [column[link_counts > 0] for column in (nodes, nodes[roots], link_counts)]


def _find_edges_within_cells(
    nodes: DataFrame, min_cosine: float, cells: ClusteringConfig
) -> DataFrame:
    assign_cells = partial(_assign_cells, fit_centroids(nodes, cells), cells.probes)
    vectors = nodes.select(
        "node", "copies", "embedding", F.col("embedding").alias("vector")
    )
    row_bytes = 8 * F.size("vector")
    assigned = snapshot(
        map_columns(vectors, ["vector"], assign_cells, "cells array<int>", row_bytes)
    )
    members = assigned.rows.withColumns(
        {"width": F.size("embedding"), "cell": F.explode("cells")}
    )
    num_parts = F.ceil(F.count("*") / cells.block_rows).alias("parts")
    parts_per_cell = members.groupBy("cell").agg(num_parts)
    # Safe to broadcast: there are at most `max_cells` rows.
    tiled = assign_tiles(
        members.join(F.broadcast(parts_per_cell), "cell"), "node", F.col("parts")
    )
    schema = "source long, target long, links long"
    edges = map_groups(
        tiled,
        ["cell", "width", "tile"],
        partial(_link_similar_vectors, min_cosine),
        schema,
    )
    return assigned.advance(edges).rows


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    cells: ClusteringConfig | None = None,
) -> DataFrame:
    """Group near-duplicate (vec_id, embedding) rows and mark one per group as kept.

    Two rows are linked if they share a cell and their cosine similarity, computed in double
    precision, is at least `min_cosine`. Identical vectors are compared once, and their links are
    counted without enumerating the pairs. Vectors that are null, empty or zero, or contain a null
    or non-finite value, are never linked, nor are vectors of different dimensions. Every row counts
    as a vector, including duplicate rows. A row with a null id is kept only if all ids in its group
    are null. Other columns are ignored.

    Columns: vec_id, n_links, component_id (the smallest vec_id in the connected component), kept.
    """
    vector = F.col("embedding")
    flagged = embeddings.select(
        "vec_id", vector, _is_finite_nonzero(vector).alias("usable")
    )
    digest = F.array(*[F.xxhash64(F.lit(seed), "usable", vector) for seed in range(2)])
    hashed = flagged.withColumn("digest", digest)
    distinct_vectors = (
        hashed.filter("usable")
        .groupBy("digest")
        .agg(
            F.first(vector).alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    edges = _find_edges_within_cells(nodes, min_cosine, cells or ClusteringConfig())
    link_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    groups = assign_component_ids(nodes, edges).join(link_counts, "node", "left")
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    labels = groups.select("digest", n_links.alias("n_links"), "component_id")
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(hashed.select("vec_id", "digest"), labels, ["digest"]).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
