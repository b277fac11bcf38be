"""Enhanced suffix arrays (Abouelhoda et al., 2004): the suffix array, its inverse and longest common prefixes (LCP).

All operations are vectorised and use memory linear in the text length. Symbols are non-negative integers. The first and
last symbols must be unique sentinels, so that every comparison terminates within the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_COMPARISONS_PER_BATCH = 2**20
_BOUNDARIES_PER_BATCH = 2**17


class SuffixArray(NamedTuple):
    """``starts`` holds the suffix positions in sorted order, and ``ranks`` is its inverse, mapping position to rank.

    ``lcp[k]`` is the longest common prefix length of the suffixes ranked k - 1 and k, with 0 at both ends.
    """

    starts: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray


class ChildIntervals(NamedTuple):
    """Rank ranges ``[low, high)``, each a child of an LCP interval whose suffixes share a prefix of ``depth`` symbols.

    Suffixes in the same child also share the next symbol, while those in sibling intervals do not.
    """

    low: np.ndarray
    high: np.ndarray
    parent_low: np.ndarray
    parent_high: np.ndarray
    depth: np.ndarray

    def take(self, selection: np.ndarray) -> ChildIntervals:
        return ChildIntervals(*(field[selection] for field in self))


def build_enhanced_suffix_array(symbols: np.ndarray) -> SuffixArray:
    starts, ranks = _sort_suffixes(symbols)
    return SuffixArray(
        starts,
        ranks,
        np.append(_compute_permuted_lcp(symbols, starts[ranks - 1])[starts], 0),
    )


def iter_child_intervals(
    lcp: np.ndarray, min_suffixes: int = 2
) -> Iterator[ChildIntervals]:
    """Yield, in batches, the children of all LCP intervals with positive depth and at least ``min_suffixes`` suffixes.

    Each positive ``lcp`` value marks a boundary between two children. The children extend to the nearest smaller or
    equal values and their parent to the nearest strictly smaller values, so no explicit tree is needed.
    """
    last = len(lcp) - 1
    forward_minima = _block_minima(lcp)
    reverse_minima = _block_minima(lcp[::-1])

    def find_bounds(
        boundaries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lower_bounds = last - _first_at_most(
            reverse_minima, last - boundaries + 1, thresholds
        )
        return lower_bounds, _first_at_most(forward_minima, boundaries + 1, thresholds)

    for batch_start in range(0, last, _BOUNDARIES_PER_BATCH):
        boundaries = batch_start + np.flatnonzero(
            lcp[batch_start : batch_start + _BOUNDARIES_PER_BATCH]
        )
        low, high = find_bounds(boundaries, lcp[boundaries] - 1)
        boundaries, low, high = np.compress(
            high - low >= min_suffixes, [boundaries, low, high], axis=1
        )
        depth = lcp[boundaries]
        child_low, child_high = find_bounds(boundaries, depth)
        yield ChildIntervals(child_low, boundaries, low, high, depth).take(
            child_low == low
        )
        yield ChildIntervals(boundaries, child_high, low, high, depth)


def match_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return the longest common extension of each pair of distinct positions. Use ``step=-1`` to match backwards."""
    lengths = (symbols[first] == symbols[second]).astype(np.int64)
    pending, width = np.flatnonzero(lengths), 1
    while len(pending):
        offsets = step * (lengths[pending, None] + np.arange(width))
        mismatches = np.not_equal(
            *(
                symbols.take(starts[pending, None] + offsets, mode="clip")
                for starts in (first, second)
            )
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending, width = pending[~has_mismatch], min(
            2 * width, 1 + _COMPARISONS_PER_BATCH // len(pending)
        )
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007)."""
    n = len(symbols)
    starts = np.arange(n)
    ranks = np.zeros(n, np.int64)
    tied_indices = np.arange(n)
    keys = symbols
    depth = 1
    while len(tied_indices):
        order = np.argsort(keys)
        suffixes = starts[tied_indices] = starts[tied_indices[order]]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied_indices, 0)
        )
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * n + ranks[suffixes + depth]
        depth = 2 * depth
    return starts, ranks


def _compute_permuted_lcp(symbols: np.ndarray, predecessors: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its lexicographic predecessor, indexed by text position.

    If both are preceded by the same symbol, the value is the previous position's minus one. The remaining irreducible
    values sum to O(n log n), so they are computed directly (Kärkkäinen et al., 2009).
    """
    irreducible = np.flatnonzero(
        (np.roll(symbols, 1) != symbols[predecessors - 1])
        | (symbols != symbols[predecessors])
    )
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[irreducible] = irreducible + match_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(symbols))


def _block_minima(values: np.ndarray) -> list[np.ndarray]:
    """Build the levels of a min segment tree: the minima over blocks of size 1, 2, 4 and so on."""
    if len(values) == 1:
        return [values]
    right_children = np.append(values[1::2], values[-1])[: (len(values) + 1) // 2]
    return [values, *_block_minima(np.minimum(values[::2], right_children))]


def _first_at_most(
    minima: list[np.ndarray], positions: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Advance each position in place to the first value at or below its threshold, recursing on the block minima."""
    values, *upper_levels = minima
    pending = np.flatnonzero(values[positions] > thresholds)
    if len(pending):
        parents = _first_at_most(
            upper_levels, (positions[pending] + 1) // 2, thresholds[pending]
        )
        positions[pending] = 2 * parents + (values[2 * parents] > thresholds[pending])
    return positions
