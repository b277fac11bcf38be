"""Cache token ids so that each distinct word is tokenized once per worker.

Text can be split at any boundary that no token can span, and the resulting segments tokenized independently. Segments
are mostly words, so the cache hit rate is high.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from claimsift.llm.chunks import lengths_to_offsets, python_values

# About 130 MB for typical words. The character limit bounds memory use when segments are long.
MAX_SEGMENTS = 800_000
_MAX_CHARACTERS = 2**23


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return a tokenizer file's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class SegmentCache:
    """A cache of token ids per segment that is cleared when full.

    ``encode`` takes uncached segments and returns the token ids of each as bytes of packed 32-bit integers.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        capacity: int = MAX_SEGMENTS,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._known: dict[str, bytes] = {}
        self._n_characters = 0

    def ids(
        self, data: bytes, text_offsets: np.ndarray, split_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in ``data``, split between texts and at ``split_offsets`` (in bytes)."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        distinct = segments.dictionary_encode()
        ids_by_segment = self._look_up(python_values(distinct.dictionary)).take(
            distinct.indices
        )
        first_segment_indices = np.searchsorted(offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids_by_segment.offsets.take(first_segment_indices), ids_by_segment.values
        )

    def _look_up(self, segments: list[str]) -> pa.ListArray:
        if len(self._known) > self._capacity or self._n_characters > _MAX_CHARACTERS:
            self._known, self._n_characters = {}, 0
        packed_ids = list(map(self._known.get, segments))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        uncached_segments = [segments[i] for i in miss_indices]
        for i, segment, ids in zip(
            miss_indices,
            uncached_segments,
            self._encode(uncached_segments),
            strict=True,
        ):
            packed_ids[i] = self._known[segment] = ids
        self._n_characters += sum(map(len, uncached_segments))
        offsets = lengths_to_offsets(map(len, packed_ids)) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(packed_ids), np.int32)
        )
