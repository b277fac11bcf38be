"""Sorted 64-bit shingle hash sets, bitmap signatures and overlap bounds for Jaccard similarity between texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from claimsift.llm.chunks import chunk_slices, lengths_to_offsets, python_values

# Minimum signature bits per shingle. The signature width is rounded up to a power of two.
BITS_PER_SHINGLE = 4

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent`` percent.

    Threshold checks use integer arithmetic so that a pair exactly at the threshold matches.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )

    @property
    def band_width(self) -> float:
        """The maximum log size ratio of two matching sets, plus a small epsilon."""
        return math.log(100 / self.percent) + 1e-6

    def allows(
        self, difference_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets with a symmetric difference of ``difference_size`` shingles meet the threshold."""
        return difference_size * (100 + self.percent) <= total_size * (
            100 - self.percent
        )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix filter length: under any global ordering, every match contains a shingle of this prefix."""
        return size * (100 - self.percent) // 100 + 1

    def reach(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match for a set of ``size``, given no shared shingles before ``position``."""
        return (size - position) * (100 + self.percent) // self.percent - size


def iter_shingled_batches(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield chunks of rows with the ``text`` column dropped, each paired with the shingle sets of its texts."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice].drop_columns("text"), compute_shingle_sets(
                batch["text"][row_slice], shingle_size
            )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    n_words = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    vocabulary = word_lists.flatten().dictionary_encode()
    word_bytes = python_values(vocabulary.dictionary.cast(pa.large_binary()))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64).take(
        vocabulary.indices.to_numpy()
    )

    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded = np.insert(
        word_hashes, np.repeat(lengths_to_offsets(n_words)[1:], shingle_size), 0
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes ^= padded[offset : offset + len(hashes)]
        hashes *= np.uint64(_ODD_MULTIPLIER)
        hashes ^= hashes >> np.uint64(32)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0).tolist()
    return [
        _distinct(hashes[start : start + n])
        for start, n in zip(
            lengths_to_offsets(n_words + shingle_size).tolist(), n_shingles
        )
    ]


def signature(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap signature in which each shingle toggles one bit.

    Shared shingles toggle the same bits in both signatures, so each differing bit implies at least one shingle in the
    symmetric difference. The Hamming distance therefore gives an upper bound on the overlap (Sandes et al., 2020).
    """
    n_bits = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def signature_matrix(signatures: list[bytes]) -> np.ndarray:
    """Stack signatures as uint64 rows, XOR-folded to the narrowest width (equivalent to building at that width)."""
    n_words = min(map(len, signatures)) // 8
    blocks = np.frombuffer(b"".join(signatures), np.uint64).reshape(-1, n_words)
    return np.bitwise_xor.reduceat(
        blocks, lengths_to_offsets(map(len, signatures))[:-1] // (8 * n_words)
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first_occurrence[1:])
    return values[is_first_occurrence]
