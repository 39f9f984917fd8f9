"""Rank the suffixes of a corpus by prefix doubling, using Spark for the sorts.

The rank of a position at length h is the earliest position at which the same h bytes begin.
Sorting the pairs (rank of p, rank of p + offset) gives the ranks at length h + offset, so the
length doubles with each pass (Manber and Myers, 1993).

Two optimizations keep the rank table much smaller than the text. Positions that are their own rank
are omitted. Within a repeated passage, position and rank increase together, so ranks are
run-length encoded with one row per run:

    doc_id, start, end, rank_doc, shift:  each p in [start, end) has the rank (rank_doc, p + shift)
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    Batches,
    counts_to_offsets,
    changes,
    flatten_bytes,
    to_list_array,
    map_batches,
    map_groups,
    concat_ranges,
    split_text_batches,
)
from wardlake.llm.minimizers import find_minimizer_spans
from wardlake.operators.joins import lookup
from wardlake.operators.ordered import split_large_groups
from wardlake.scratch import snapshot

RUN_SCHEMA = "doc_id long, start int, end int, rank_doc long, shift int"
PAIR_SCHEMA = """
    left_doc long, right_doc long, gap long, block int, low int, high int, doc_id long,
    both_repeat boolean, bases array<int>"""
# Ranks per block. Runs are compared as bitmasks with one bit per rank.
BLOCK_SIZE = 64


def _split_into_seeds(length: int, batches: Batches) -> Iterator[list]:
    """Split text fragments into rows of at most `length` prefixes that share a minimizer."""
    for batch in split_text_batches(batches):
        data, bounds = flatten_bytes(batch["text"])
        spans = find_minimizer_spans(
            data, bounds, length, length // 3 + 2 if length > 2 else 1
        )
        seed_counts = -((spans.start - spans.end) // length)
        row, span_start, span_end, minimizer = (
            np.repeat(column, seed_counts) for column in spans[:4]
        )
        start = span_start + length * concat_ranges(
            np.zeros_like(seed_counts), seed_counts
        )
        sizes = np.minimum(span_end - start, length) + length - 1
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (counts_to_offsets(sizes), data[concat_ranges(start, sizes)]),
            ),
        ]
        yield [
            minimizer,
            batch["doc_id"].take(row),
            batch["start"].to_numpy()[row] + start - bounds[row],
            pa.Array.from_buffers(pa.large_binary(), len(row), buffers),
        ]


def _rank_seeds(length: int, rows: pa.RecordBatch, _: np.ndarray) -> list[np.ndarray]:
    """Rank each prefix by its first occurrence. `rows` must be sorted by position."""
    data, bounds = flatten_bytes(rows["text"])
    counts = np.diff(bounds) - length + 1
    doc_ids = np.repeat(rows["doc_id"].to_numpy(), counts)
    positions = concat_ranges(rows["start"].to_numpy(), counts)
    prefix_buffer = pa.py_buffer(
        sliding_window_view(data, length)[concat_ranges(bounds[:-1], counts)]
    )
    prefixes = pa.Array.from_buffers(
        pa.binary(length), len(doc_ids), [None, prefix_buffer]
    )
    codes = prefixes.dictionary_encode().indices.to_numpy()
    first_occurrence = changes(np.maximum.accumulate(codes))[codes]
    rank_docs = doc_ids[first_occurrence]
    shifts = positions[first_occurrence] - positions

    run_starts = changes(
        doc_ids, positions - np.arange(len(positions)), rank_docs, shifts
    )
    ends = positions[run_starts] + np.diff(run_starts, append=len(positions))
    is_repeat = (rank_docs[run_starts] != doc_ids[run_starts]) | (
        shifts[run_starts] != 0
    )
    run_starts = run_starts[is_repeat]
    return [
        doc_ids[run_starts],
        positions[run_starts],
        ends[is_repeat],
        rank_docs[run_starts],
        shifts[run_starts],
    ]


def _rank_exploded_prefixes(seeds: DataFrame, length: int) -> DataFrame:
    """Rank prefixes using one row per prefix, so no task has to hold an entire minimizer group."""
    offsets = F.explode(F.sequence(F.lit(0), F.length("text") - length))
    prefixes = seeds.withColumn("skip", offsets).select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.substring("text", F.col("skip") + 1, length).alias("prefix"),
    )
    ranks = prefixes.groupBy("prefix").agg(
        F.min(F.struct("doc_id", "start")).alias("rank")
    )
    duplicates = lookup(prefixes, ranks, ["prefix"]).filter(
        F.col("rank") != F.struct("doc_id", "start")
    )
    return duplicates.select(
        "doc_id",
        "start",
        (F.col("start") + 1).alias("end"),
        F.col("rank.doc_id").alias("rank_doc"),
        (F.col("rank.start") - F.col("start")).alias("shift"),
    )


def compute_initial_ranks(fragments: DataFrame, length: int) -> DataFrame:
    """Rank the positions in `fragments` (doc_id, start, text) by their first `length` bytes."""
    schema = "minimizer long, doc_id long, start int, text binary"
    seeds = map_batches(fragments, partial(_split_into_seeds, length), schema)
    regular_seeds, skewed_seeds = split_large_groups(seeds, "minimizer")
    rank_fn = partial(_rank_seeds, length)
    runs = map_groups(
        regular_seeds, ["minimizer"], rank_fn, RUN_SCHEMA, order=["doc_id", "start"]
    )
    return (
        runs
        if skewed_seeds is None
        else runs.unionByName(_rank_exploded_prefixes(skewed_seeds, length))
    )


def _build_rank_pairs(
    offset: int, runs: pa.RecordBatch, bounds: np.ndarray
) -> np.ndarray:
    """Build runs of (rank of p, rank of p + offset) pairs where at least one side is a repeat.

    Result rows: left_doc, right_doc, gap, doc_id, both_repeat, start, end, left shift.
    """
    doc_ids, start, end, rank_docs, shifts = (
        column.to_numpy() for column in runs.columns
    )
    # Map the documents to widely spaced, non-overlapping ranges of global positions.
    doc_offsets = (np.arange(len(bounds) - 1) << 33) + (1 << 32)
    row_offsets = np.repeat(doc_offsets, np.diff(bounds))
    start, end = row_offsets + start, np.maximum.accumulate(row_offsets + end)
    first_rows = changes(np.cumsum(start > np.roll(end, 1)), rank_docs, shifts)
    start, end = start[first_rows], end[np.append(first_rows[1:], len(end)) - 1]

    split_points = np.sort(np.concatenate([start, end, start - offset, end - offset]))
    split_points = split_points[changes(split_points)]
    doc_idx = split_points[:-1] >> 33
    source_doc = doc_ids[bounds[doc_idx]]

    def lookup_ranks(
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        run_idx = np.searchsorted(start, positions, "right") - 1
        is_repeat = (run_idx >= 0) & (positions < end[run_idx])
        shift = is_repeat * shifts[first_rows[run_idx]].astype(np.int64)
        return (
            is_repeat,
            np.where(is_repeat, rank_docs[first_rows[run_idx]], source_doc),
            shift,
        )

    left_repeats, left_doc, left_shift = lookup_ranks(split_points[:-1])
    right_repeats, right_doc, right_shift = lookup_ranks(split_points[:-1] + offset)
    ranges = (
        split_points[:-1] - doc_offsets[doc_idx],
        split_points[1:] - doc_offsets[doc_idx],
    )
    pairs = np.stack(
        [
            left_doc,
            right_doc,
            right_shift - left_shift,
            source_doc,
            left_repeats & right_repeats,
            *ranges,
            left_shift,
        ]
    )
    return pairs[:, left_repeats | right_repeats]


def _split_pairs_by_block(
    offset: int, runs: pa.RecordBatch, bounds: np.ndarray
) -> list:
    """Split the `_build_rank_pairs` runs by left-rank block and group duplicates per document.

    Each row represents the left ranks `block + [low, high)` at the positions `base + [low, high)`.
    """
    *key, doc_ids, both_repeat, start, end, shift = _build_rank_pairs(
        offset, runs, bounds
    )
    is_aligned = (key[0] == key[1]) & (key[2] == 0)
    rank_start, rank_end = start + shift, end + shift
    block_counts = np.where(
        is_aligned, 1, (rank_end - 1) // BLOCK_SIZE - rank_start // BLOCK_SIZE + 1
    )
    pair_idx = np.repeat(np.arange(len(block_counts)), block_counts)
    block = BLOCK_SIZE * concat_ranges(rank_start // BLOCK_SIZE, block_counts)
    low = np.maximum(rank_start[pair_idx] - block, 0)
    high = rank_end[pair_idx] - block
    high = np.where(is_aligned[pair_idx], high, np.minimum(high, BLOCK_SIZE))

    columns = [
        *[key_col[pair_idx] for key_col in key],
        block,
        low,
        high,
        doc_ids[pair_idx],
        both_repeat[pair_idx] > 0,
    ]
    order = np.lexsort(columns)
    group_starts = changes(*[column[order] for column in columns])
    bases = to_list_array(
        (block - shift[pair_idx])[order].astype(np.int32),
        np.append(group_starts, len(order)),
    )
    return [*[column[order[group_starts]] for column in columns], bases]


def _set_bit_positions(mask_col: str) -> Column:
    positions = F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1))
    return F.filter(positions, lambda position: F.getbit(mask_col, position) == 1)


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort runs of rank pairs and rank each pair by its first occurrence.

    Equal pairs have the same two documents and the same gap between their ranks. Within a block
    of left ranks, each run is a bitmask whose bits are first occurrences unless an earlier run
    covers them. Equal masks are aggregated before the sort, which caps a block at 2,080 rows.
    """
    key_cols = ["left_doc", "right_doc", "gap", "block"]
    low, high, mask, base = map(F.col, ("low", "high", "mask", "base"))
    position = F.struct("doc_id", F.col("bases")[0].alias("base"))
    position_window = Window.partitionBy(*key_cols).orderBy("first")
    covered_mask = F.bit_or(mask).over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # If either side is a first occurrence, so is the pair, and it needs no lookup.
    lookup_mask = F.bit_or(F.when(F.col("asks"), mask)).over(full_window)
    run_mask = F.expr(
        f"shiftleft(shiftrightunsigned(-1L, {BLOCK_SIZE} - high + low), low)"
    )
    uncovered_mask = mask.bitwiseAND(F.bitwise_not(F.zeroifnull(covered_mask)))
    first_occurrences = (
        pairs.groupBy(*key_cols, low, high)
        .agg(F.min(position).alias("first"), F.max("both_repeat").alias("asks"))
        .withColumn("mask", run_mask)
        .withColumn("fresh", uncovered_mask.bitwiseAND(lookup_mask))
        .filter(F.col("fresh") != 0)
        .withColumn("rising", F.expr("fresh & ~shiftleft(fresh, 1)"))
        .withColumn("falling", F.expr("fresh & ~shiftrightunsigned(fresh, 1)"))
        .withColumns(
            {
                "from_bit": _set_bit_positions("rising"),
                "to_bit": _set_bit_positions("falling"),
            }
        )
        .select(*key_cols, "first", F.inline_outer(F.arrays_zip("from_bit", "to_bit")))
    )

    return (
        lookup(pairs.filter("both_repeat"), first_occurrences, key_cols, "inner")
        .withColumn("low", F.greatest(low, "from_bit"))
        .withColumn("high", F.least(high, F.col("to_bit") + 1))
        .filter(low < high)
        .withColumn("base", F.explode("bases"))
        .filter(F.col("first") != F.struct("doc_id", base))
        .transform(_pairs_to_runs, F.col("first.doc_id"), F.col("first.base"))
    )


def _pairs_to_runs(pairs: DataFrame, rank_doc: Column, rank_base: Column) -> DataFrame:
    base = F.col("base")
    return pairs.select(
        "doc_id",
        (base + F.col("low")).alias("start"),
        (base + F.col("high")).alias("end"),
        rank_doc.alias("rank_doc"),
        (rank_base - base).alias("shift"),
    )


def _compute_next_ranks(pairs: DataFrame) -> DataFrame:
    # When the two ranks are exactly one offset apart, the pair first occurs at the left rank.
    is_aligned = (F.col("left_doc") == F.col("right_doc")) & (F.col("gap") == 0)
    aligned_pairs = pairs.filter(is_aligned).withColumn("base", F.explode("bases"))
    reranked = _rerank(pairs.filter(~is_aligned))
    return _pairs_to_runs(aligned_pairs, F.col("left_doc"), F.col("block")).union(
        reranked
    )


def find_repeated_positions(
    fragments: DataFrame, length: int, initial_length: int
) -> DataFrame:
    """Return the runs of positions in `fragments` whose next `length` bytes also occur earlier.

    Iteration stops at that length, or as soon as every position is its own rank. Each pass is
    materialized.
    """
    prefix_length = min(initial_length, length)
    pairs_snapshot = None
    runs = compute_initial_ranks(fragments, prefix_length)
    while prefix_length < length and (pairs_snapshot is None or pairs_snapshot.count):
        offset = min(prefix_length, length - prefix_length)
        build_pairs = partial(_split_pairs_by_block, offset)
        pairs = map_groups(runs, ["doc_id"], build_pairs, PAIR_SCHEMA, order=["start"])
        pairs_snapshot = (
            pairs_snapshot.advance(pairs) if pairs_snapshot else snapshot(pairs)
        )
        runs = _compute_next_ranks(pairs_snapshot.rows)
        prefix_length = prefix_length + offset
    return runs
