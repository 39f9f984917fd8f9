"""Vectorized tokenization, feature hashing and corpus-level feature counts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    Batches,
    counts_to_offsets,
    changes,
    flatten_bytes,
    map_batches,
    concat_ranges,
    split_text_batches,
)

# Maximum number of labelled documents used to fit a model.
MAX_EXAMPLES = 500_000

SPACE, WORD, SYMBOL = range(3)


def _classify_byte(byte: int) -> int:
    if byte > 127 or chr(byte).isalnum():
        return WORD
    return SPACE if chr(byte).isspace() else SYMBOL


BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class Tokens:
    """Word and symbol tokens of a batch of texts, stored as offsets into the flat `data` buffer."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, symbols: bool) -> "Tokens":
        """Tokenize texts into words, plus symbol runs if `symbols` is set. Nulls have no tokens."""
        data, text_bounds = flatten_bytes(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[changes(byte_classes)] = is_boundary[text_bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        is_token = (
            byte_classes[run_bounds[:-1]] != SPACE
            if symbols
            else byte_classes[run_bounds[:-1]] == WORD
        )
        starts = run_bounds[:-1][is_token]
        padded = np.append(data, np.zeros(8, np.uint8))
        bounds = np.searchsorted(starts, text_bounds)
        return cls(
            padded, text_bounds[:-1], starts, np.diff(run_bounds)[is_token], bounds
        )

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each token."""
        return np.repeat(np.arange(len(self.text_starts)), np.diff(self.bounds))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first `prefix_bytes` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        chunk_counts = (lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        unused_bits = 8 * (8 - np.repeat(lengths, chunk_counts) + chunk_offsets).clip(
            0
        ).view(np.uint64)
        chunks = (
            uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            << unused_bits
        )
        prefix_sums = np.cumsum(mix64(chunks) * (chunk_offsets.view(np.uint64) + 1))
        return np.diff(
            prefix_sums[counts_to_offsets(chunk_counts)[1:] - 1], prepend=np.uint64(0)
        )


def count_slots(
    docs: DataFrame, get_slots: Callable[[pa.RecordBatch], np.ndarray], num_slots: int
) -> np.ndarray:
    """Count the occurrences of each feature slot across a corpus.

    Each task accumulates partial counts in one array, and Spark sums them. Nothing larger than
    `num_slots` entries is sent or collected, regardless of corpus size.
    """

    def count_partition(batches: Batches) -> Iterator[list[np.ndarray]]:
        counts = np.zeros(num_slots, np.int64)
        for batch in split_text_batches(batches):
            np.add.at(counts, get_slots(batch), 1)
        nonzero_slots = np.flatnonzero(counts)
        yield [nonzero_slots, counts[nonzero_slots]]

    partial_counts = map_batches(docs, count_partition, "slot int, share long")
    slot_counts = (
        partial_counts.groupBy("slot").agg(F.sum("share").alias("total")).toArrow()
    )
    totals = np.zeros(num_slots, np.int64)
    totals[slot_counts["slot"].to_numpy()] = slot_counts["total"].to_numpy()
    return totals


def aggregate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean `label` per doc_id, true if any of its rows is true. Nulls are dropped."""
    non_null_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labels by doc_id hash and join them to their texts.

    `labels` is the output of `aggregate_labels`. The limit keeps the sample small enough to
    broadcast, so no text is shuffled.
    Columns: doc_id, text, label.
    """
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
