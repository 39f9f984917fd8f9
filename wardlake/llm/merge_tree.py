"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i stores `rank * width + i` for the pair starting at symbol i, and each internal node stores
the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates
three leaves and their paths to the root, so a word of n symbols takes O(n log n) steps.

Each word is padded to a power of two with at least one `GAP` and stored as a circular doubly linked
list, so its two ends need no special handling.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from wardlake.llm.batches import concat_ranges

GAP = -1
# Updates are vectorized for trees up to this width. Wider ones are too rare to justify the cost.
MAX_VECTORIZED_WIDTH = 64
# Sized so that a batch of symbols and their trees fit in the CPU cache.
SYMBOLS_PER_BATCH = 1 << 15


class MergeRules:
    """The merge rules of a vocabulary, each as (left id, right id, merged id), in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        table = np.array(rules, np.int64).reshape(-1, 3)
        self.no_rank = len(table)
        self.results = table[:, 2].copy()
        # A duplicate pair takes the rank of its last occurrence.
        pairs, reversed_indices = np.unique(
            (table[:, 0] << 32 | table[:, 1])[::-1], return_index=True
        )
        self._pairs = np.append(pairs, np.iinfo(np.int64).max)
        self._ranks = np.append(self.no_rank - 1 - reversed_indices, self.no_rank)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `no_rank` if it has no merge rule."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self.no_rank
        )

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        """Merge ranks keyed by `left << 32 | right`."""
        return dict(zip(self._pairs.tolist(), self._ranks.tolist(), strict=True))


def _build_trees(
    symbols: np.ndarray, merges: MergeRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's segment tree and the previous and next position of each symbol."""
    num_words, width = symbols.shape
    positions = np.tile(np.arange(width), (num_words, 1))
    tree = np.zeros((num_words, 2 * width), np.int64)
    tree[:, width:] = merges.ranks(symbols, np.roll(symbols, -1, 1)) * width + positions
    for level in reversed(range(width.bit_length() - 1)):
        children = tree[:, 2 << level : 4 << level]
        tree[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    return tree, np.roll(positions, 1, 1), np.roll(positions, -1, 1)


def _merge_single_word(word: np.ndarray, merges: MergeRules) -> None:
    """Apply merges to one padded word in place."""
    width, symbols = len(word), memoryview(word)
    tree, prev_pos, next_pos = (
        memoryview(array[0]) for array in _build_trees(word[None], merges)
    )
    get_rank = merges.rank_by_pair.get
    no_rank = merges.no_rank
    merged_ids = memoryview(merges.results)
    while tree[1] < no_rank * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        symbols[left], symbols[right] = merged_ids[rank], GAP
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for leaf in (prev_pos[left], left, right):
            min_key = (
                get_rank(symbols[leaf] << 32 | symbols[next_pos[leaf]], no_rank) * width
                + leaf
            )
            node = width + leaf
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node = node >> 1


def _merge_vectorized(words: np.ndarray, merges: MergeRules) -> None:
    """Apply merges in place to padded words of equal width, one merge per word per iteration."""
    width, symbols = words.shape[1], words.reshape(-1)
    tree, prev_pos, next_pos = (
        array.reshape(-1) for array in _build_trees(words, merges)
    )
    # Offset of each unfinished word in `symbols`; its tree starts at twice that offset.
    offsets = np.arange(0, len(symbols), width)
    while len(offsets := offsets[tree[2 * offsets + 1] < merges.no_rank * width]):
        rank, left = np.divmod(tree[2 * offsets + 1], width)
        right = next_pos[offsets + left]
        symbols[offsets + left], symbols[offsets + right] = merges.results[rank], GAP
        next_pos[offsets + left] = successor = next_pos[offsets + right]
        prev_pos[offsets + successor] = left
        base_offsets = np.tile(offsets, 3)
        leaves = np.concatenate([prev_pos[offsets + left], left, right])
        ranks = merges.ranks(
            symbols[base_offsets + leaves],
            symbols[base_offsets + next_pos[base_offsets + leaves]],
        )
        tree_offsets = 2 * base_offsets
        nodes = width + leaves
        tree[indices := tree_offsets + nodes] = ranks * width + leaves
        for level in range(1, width.bit_length()):
            min_keys = np.minimum(tree[indices], tree[indices ^ 1])
            indices = tree_offsets + (nodes >> level)
            tree[indices] = min_keys


def merge_words(
    symbols: np.ndarray, bounds: np.ndarray, merges: MergeRules
) -> np.ndarray:
    """Merge within each word until no rule applies. A merged pair's right symbol becomes `GAP`."""
    lengths = np.diff(bounds)
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    merged = np.empty(len(symbols), np.int64)
    for width in np.unique(widths).tolist():
        word_indices = np.flatnonzero(widths == width)
        positions = concat_ranges(bounds[word_indices], lengths[word_indices])
        symbol_mask = np.arange(width) < lengths[word_indices, None]
        padded = np.full(symbol_mask.shape, GAP, np.int64)
        padded[symbol_mask] = symbols[positions]
        if width <= MAX_VECTORIZED_WIDTH:
            for batch in np.array_split(padded, padded.size // SYMBOLS_PER_BATCH + 1):
                _merge_vectorized(batch, merges)
        else:
            for word in padded:
                _merge_single_word(word, merges)
        merged[positions] = padded[symbol_mask]
    return merged
