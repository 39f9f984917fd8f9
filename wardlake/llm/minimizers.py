"""Split texts into spans of consecutive windows that share a minimizer.

The minimizer of a byte window is the smallest hash among its n-grams. Identical windows have the
same minimizer and adjacent windows usually share one, so a single row can shuffle many windows to
the task that also receives all their duplicates (Roberts et al., 2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wardlake.llm.batches import changes

HASH_BASE = 0x9E3779B97F4A7C15
WINDOW_BATCH_SIZE = 1 << 16


class MinimizerSpans(NamedTuple):
    """Spans of windows starting at flat byte offsets [`start`, `end`), all within text `row`.

    `recurs` is true if the minimizer occurs at more than one position in the span.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    minimizer: np.ndarray
    recurs: np.ndarray


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _iter_minimizer_changes(
    data: np.ndarray, window_size: int, ngram_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window offsets where the leftmost minimal n-gram changes position, and its hash."""
    max_chunk_size = WINDOW_BATCH_SIZE + window_size - 1
    powers = np.cumprod(np.full(max_chunk_size, HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(max_chunk_size, pow(HASH_BASE, -1, 1 << 64), np.uint64)
    ) * np.uint64(HASH_BASE)
    positions = np.arange(max_chunk_size, dtype=np.uint64)
    position_mask = np.uint64(2 ** max_chunk_size.bit_length() - 1)
    for offset in range(0, len(data) - window_size + 1, WINDOW_BATCH_SIZE):
        chunk = data[offset : offset + max_chunk_size]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        num_ngrams = len(chunk) - ngram_size + 1
        hashes = (
            prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        ) * inverse_powers[:num_ngrams]
        minima = _sliding_minimum(
            hashes & ~position_mask | positions[:num_ngrams],
            window_size - ngram_size + 1,
        )
        change_points = changes(minima)
        yield offset + change_points, hashes[minima[change_points] & position_mask]


def find_minimizer_spans(
    data: np.ndarray, bounds: np.ndarray, window_size: int, ngram_size: int
) -> MinimizerSpans:
    """Assign each window of `window_size` bytes that lies within one text to exactly one span."""
    no_changes = np.empty(0, np.int64), np.empty(0, np.uint64)
    change_points, hashes = map(
        np.concatenate,
        zip(
            no_changes,
            *_iter_minimizer_changes(data, window_size, ngram_size),
            strict=True
        ),
    )
    window_stops = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([change_points, bounds, window_stops]))
    split_points = split_points[changes(split_points)]
    row = np.searchsorted(bounds, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_stops[row]
    row = row[in_bounds]
    start = split_points[:-1][in_bounds]
    end = split_points[1:][in_bounds]
    minimizer = hashes[np.searchsorted(change_points, start, "right") - 1].view(
        np.int64
    )
    first = changes(row, minimizer)
    last = np.append(first, len(row))[1:] - 1
    return MinimizerSpans(
        row[first], start[first], end[last], minimizer[first], last > first
    )
