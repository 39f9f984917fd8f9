"""Detect near-duplicate documents using SimHash and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as a
wildcard, so similar fingerprints share at least one variant (Zhang et al., "HmSearch", 2013).
"""

from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardlake.llm.batches import to_byte_strings, map_columns, map_groups
from wardlake.llm.documents import (
    DOCUMENT_KEY,
    document_join_condition,
    select_keyed_texts,
    exclude_documents,
)
from wardlake.llm.linking import (
    get_forest_edges,
    union_edges,
    assign_component_ids,
    assign_tiles,
)
from wardlake.operators.joins import lookup
from wardlake.scratch import materialize, snapshot

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
PART_ROWS = 4096
SHINGLE_BATCH_SIZE = 65_535


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace `text` with its `fingerprint` as a signed 64-bit integer. Null text maps to zero."""

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = [
            compute_fingerprint(text, shingle_words) for text in to_byte_strings(texts)
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    return map_columns(docs, ["text"], compute_fingerprints, "fingerprint long")


def _bit_mask(bits: range) -> Column:
    unsigned = sum(1 << bit for bit in bits)
    return F.lit(int.from_bytes(unsigned.to_bytes(8), signed=True)).cast("long")


def _segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per `node` and segment, with its bit positions (`bits`) and masked `value`."""
    num_segments = max_distance // 2 + 1
    bounds = [BITS * index // num_segments for index in range(num_segments + 1)]
    segments = [
        F.struct(
            F.lit(list(range(low, high))).alias("bits"),
            F.col("node").bitwiseAND(_bit_mask(range(low, high))).alias("value"),
        )
        for low, high in pairwise(bounds)
    ]
    return fingerprints.select("node", F.inline(F.array(*segments)))


def _explode_wildcard_variants(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per bit, with that `wildcard` bit cleared in `variant`."""
    variant = F.expr("value & ~shiftleft(1L, wildcard)")
    return segments.withColumn("wildcard", F.explode_outer("bits")).withColumn(
        "variant", variant
    )


def _verify_candidates(
    max_distance: int, rows: pa.RecordBatch, bounds: np.ndarray
) -> tuple:
    """Check Hamming distances within each signature group. Each group's rows must be contiguous."""
    signed = rows["node"].to_numpy()
    unsigned = signed.view(np.uint64)
    nodes, node_idx = np.unique(signed, return_inverse=True)
    roots = np.arange(len(nodes))
    for offset in range(1, np.diff(bounds).max()):
        matches = np.flatnonzero(
            np.bitwise_count(unsigned[:-offset] ^ unsigned[offset:]) <= max_distance
        )
        roots = union_edges(roots, node_idx[matches], node_idx[matches + offset])
    return get_forest_edges(nodes, roots)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return edges that connect, directly or transitively, `node`s within `max_distance` bits.

    The self-join on signatures is implemented as a sort with a single shuffle. A signature covers
    two segment values, so its row count is derived from the much smaller segment table. Skewed
    signatures are compared in tiles of a few times `part_rows` rows.

    Columns: source, target.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    signature_cols = ["wildcard", "variant"]
    segments = _segments(fingerprints, max_distance)
    frequent_segments = (
        segments.groupBy("bits", "value").count().filter(F.col("count") > part_rows)
    )
    num_parts = F.ceil(F.sum("count") / part_rows).alias("parts")
    skewed_signatures = materialize(
        _explode_wildcard_variants(frequent_segments)
        .groupBy(*signature_cols)
        .agg(num_parts)
    )
    variants = _explode_wildcard_variants(segments).join(
        skewed_signatures, signature_cols, "left"
    )
    tiled = assign_tiles(variants, "node", F.coalesce("parts", F.lit(1)))
    group_keys = [*signature_cols, "tile"]
    verify = partial(_verify_candidates, max_distance)
    return map_groups(
        tiled.select(*group_keys, "node"),
        group_keys,
        verify,
        "source long, target long",
    )


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Label each row with the smallest doc_id in its connected component of similar fingerprints.

    Fingerprints are deduplicated before the search. Null texts and texts without words have
    fingerprint zero and are matched like any other. Each input row, including duplicates, is
    labelled based on its own text. A group whose ids are all null has a null component_id. Other
    columns are ignored.

    Columns: doc_id, text_hash, fingerprint, component_id.
    """
    fingerprinted_docs = materialize(
        with_fingerprints(select_keyed_texts(docs), shingle_words)
    )
    by_fingerprint = fingerprinted_docs.groupBy(F.col("fingerprint").alias("node"))
    nodes = materialize(by_fingerprint.agg(F.min("doc_id").alias("first_id")))
    components = assign_component_ids(
        nodes, find_near_duplicate_edges(nodes, max_distance, part_rows)
    )
    component_ids = components.select(
        F.col("node").alias("fingerprint"), "component_id"
    )
    return lookup(fingerprinted_docs, component_ids, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group, preserving all columns.

    Rows with that document's id and text are deduplicated. If all ids in a group are null, every
    distinct text is kept.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    row_count = F.col("count")
    groups = assign_simhash_groups(docs, shingle_words, max_distance)
    doc_counts = groups.groupBy(*DOCUMENT_KEY, "component_id").count()
    duplicates = snapshot(
        doc_counts.filter(~is_representative | (row_count > 1)),
        repeated=F.count_if(is_representative),
    )
    unique_docs = exclude_documents(docs, duplicates.rows)
    if not duplicates.metrics["repeated"]:
        return unique_docs
    representative_keys = duplicates.rows.filter(is_representative)
    repeated_docs = docs.join(
        representative_keys,
        document_join_condition(docs, representative_keys),
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))
