"""Find and collapse consecutively repeated word sequences, as seen in spam and looping generated text.

A run is a maximal span whose words repeat with some smallest period. Every run ends in a branching square: two copies
of its period followed by a word that breaks the pattern (Stoye and Gusfield, 2002). The two halves of such a square
start suffixes that lie in different children of one LCP interval, whose depth is the period. At least one of these
children covers at most half of the interval, so only the suffixes of such small children are checked. This takes
O(n log n) checks for periods of any length. Each square is then rotated left as far as possible.

Words are compared exactly, not by hash. Each text is searched in the task that reads it, along with the rest of its
batch, and uses about 110 bytes of memory per word during the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct, when

from claimsift.llm.chunks import map_chunks, lengths_to_offsets, split_words
from claimsift.llm.columns import (
    column,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)
from claimsift.llm.suffix_arrays import (
    ChildIntervals,
    iter_child_intervals,
    build_enhanced_suffix_array,
    match_lengths,
)

_RESULT_SCHEMA = (
    "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped: bigint, collapsed: string>"
)
# Small enough to fit in the CPU cache.
_BYTES_PER_BATCH = 2**18
_CHECKS_PER_BATCH = 2**18


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and at least ``min_repeats`` repetitions of its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"a run holds its period at least twice, not {self.min_repeats} times"
            )


DEFAULT_RULE = RunRule()


def find_periodic_runs(
    docs: DataFrame, rule: RunRule = DEFAULT_RULE, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, all ``runs`` in the full text, and the ``collapsed`` text with ``n_dropped`` words removed.

    Each run has a ``start`` (zero-based word index), ``length`` and smallest ``period``. Runs may overlap or be nested,
    and are ordered by start and then period. A word is dropped if it lies in any run after that run's first period.
    The remaining words are joined by single spaces.

    A null or empty text has no words and no runs, and collapses to the empty string. Rows are processed independently
    without a shuffle, so duplicate rows get identical results and an empty input stays empty. The four columns
    overwrite existing columns of the same names, and all others pass through.
    """
    return with_struct_fields(
        docs,
        map_chunks(
            sanitize_text(text),
            _RESULT_SCHEMA,
            lambda: partial(_search, rule),
            _BYTES_PER_BATCH,
        ),
    )


def collapse_periodic_runs(
    docs: DataFrame, rule: RunRule = DEFAULT_RULE, text: str = "text"
) -> DataFrame:
    """Collapse every run to one period, keeping all rows and columns. Nulls and texts without runs are unchanged."""
    row_col = temp_column_name(docs)
    with_runs = find_periodic_runs(
        docs.select(struct("*").alias(row_col), column(text).alias("text")), rule
    )
    cleaned = when(size("runs") > 0, col("collapsed")).otherwise(col("text"))
    return with_runs.select(
        *(
            (cleaned if name == text else col(row_col)[name]).alias(name)
            for name in docs.columns
        )
    )


def _search(rule: RunRule, texts: pa.Array) -> pa.Array:
    words, n_words = split_words(texts)
    word_offsets = lengths_to_offsets(n_words)
    symbols, symbol_offsets = _encode_symbols(words, n_words)
    starts, lengths, periods = _find_runs(symbols, rule)

    text_indices = np.searchsorted(symbol_offsets, starts, side="right") - 1
    starts = starts - symbol_offsets[text_indices]
    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    run_offsets = word_offsets[text_indices] + starts
    drop_starts, drop_ends = (
        np.bincount(run_offsets + span, minlength=len(words) + 1)
        for span in (periods, lengths)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    retained_offsets = lengths_to_offsets(keep_mask)[word_offsets]
    retained_words = pa.ListArray.from_arrays(retained_offsets, words.filter(keep_mask))
    fields = {
        "n_words": np.diff(word_offsets),
        "runs": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))), runs
        ),
        "n_dropped": np.diff(word_offsets - retained_offsets),
        "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _encode_symbols(
    words: pa.Array, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one symbol array, and their start offsets. Each has its own alphabet and end sentinel."""
    vocabulary = words.dictionary_encode()
    sentinel = len(vocabulary.dictionary)
    terminated_ids = np.insert(
        vocabulary.indices.to_numpy(), lengths_to_offsets(n_words)[1:], sentinel
    )
    alphabet_offsets = np.repeat(
        1 + np.arange(len(n_words)) * (sentinel + 1), n_words + 1
    )
    return (
        np.append(0, alphabet_offsets + terminated_ids),
        1 + lengths_to_offsets(n_words + 1)[:-1],
    )


def _find_runs(
    symbols: np.ndarray, rule: RunRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and period of each run that satisfies ``rule``, ordered by start and then period."""
    n = len(symbols)
    ends, periods = np.divmod(
        np.unique(
            np.concatenate(
                [np.zeros(0, np.int64), *_find_branching_squares(symbols, rule)]
            )
        ),
        n,
    )
    # A long run also ends in a square for each multiple of its period. In sorted order, these are one period apart.
    is_multiple = (np.diff(ends, prepend=-1) == 0) & (
        periods % np.maximum(np.diff(periods, prepend=0), 1) == 0
    )
    ends = ends[~is_multiple]
    periods = periods[~is_multiple]
    lengths = 2 * periods + match_lengths(
        symbols, ends - 2 * periods - 1, ends - periods - 1, step=-1
    )
    starts = ends - lengths
    valid_indices = np.flatnonzero(
        lengths >= np.maximum(rule.min_words, rule.min_repeats * periods)
    )
    sorted_indices = valid_indices[
        np.lexsort([periods[valid_indices], starts[valid_indices]])
    ]
    return starts[sorted_indices], lengths[sorted_indices], periods[sorted_indices]


def _find_branching_squares(symbols: np.ndarray, rule: RunRule) -> Iterator[np.ndarray]:
    """Yield branching squares whose half occurs often enough for a run, each once or twice, as ``end * n + period``."""
    suffix_array, ranks, lcp = build_enhanced_suffix_array(symbols)
    for suffix_rank, child in chain.from_iterable(
        map(_iter_small_child_ranks, iter_child_intervals(lcp, rule.min_repeats))
    ):
        suffix = suffix_array[suffix_rank]
        for other_suffix in (suffix - child.depth, suffix + child.depth):
            other_rank = ranks.take(other_suffix, mode="clip")
            in_parent = (child.parent_low <= other_rank) & (
                other_rank < child.parent_high
            )
            matches = np.flatnonzero(
                in_parent & ((other_rank < child.low) | (child.high <= other_rank))
            )
            period = child.depth[matches]
            yield (np.maximum(suffix[matches], other_suffix[matches]) + period) * len(
                symbols
            ) + period


def _iter_small_child_ranks(
    children: ChildIntervals,
) -> Iterator[tuple[np.ndarray, ChildIntervals]]:
    """Yield bounded batches of ranks and their child intervals, for children covering at most half of their parent."""
    children = children.take(
        2 * (children.high - children.low) <= children.parent_high - children.parent_low
    )
    offsets = lengths_to_offsets(children.high - children.low)
    for batch_start in range(0, offsets[-1], _CHECKS_PER_BATCH):
        positions = np.arange(
            batch_start, min(batch_start + _CHECKS_PER_BATCH, offsets[-1])
        )
        child_indices = np.searchsorted(offsets, positions, side="right") - 1
        yield children.low[child_indices] + positions - offsets[
            child_indices
        ], children.take(child_indices)
