"""Streaming Viterbi segmentation of text into vocabulary pieces."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_MAX_CACHE_SIZE = 2**19
_NEG_INF = -math.inf


class _MemoTable(dict):
    """A dict that memoizes a function of one string. A dict lookup is much faster than calling a cached function."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self[key] = self._compute(key)
        return value


class StreamingViterbi:
    """Viterbi search over the pieces of a unigram or BPE model. Each unknown character becomes its own piece.

    In a unigram model, the transition score is the piece's log probability. In a BPE model (``by_merges``), scores
    only rank merges, so summing them would not reproduce the model's segmentation. However, a sequence of pieces is
    the BPE segmentation if and only if merging the characters of each adjacent pair reproduces that pair. A BPE
    transition therefore scores 0 if this holds for the piece and its predecessor, and negative infinity otherwise.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool = False) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        self._prefixes = {
            piece[:end] for piece in scores for end in range(len(piece))
        } | {""}
        self._unbeatable = 0.0 if by_merges else math.inf
        self._step = self._merge_step if by_merges else self._unigram_step
        self._forget()

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally, without waiting for the end of the input.

        The window is the input suffix that may still extend to a piece, so it is shorter than the longest piece. Only
        paths ending inside it survive. Once the pending input exceeds the maximum piece length, their backpointers
        are traced, and everything before the convergence point is emitted and dropped from the buffer.
        """
        if self._n_remembered > _MAX_CACHE_SIZE:
            self._forget()
        transitions = self._moves_from[""]
        flush_threshold = self._longest
        score_upper_bound = self._unbeatable
        # For each boundary since the last flush: the last piece of the best path to it, and that path's score.
        last_pieces, path_scores = [""], [0.0]
        for character in characters:
            transitions, window_length, candidates = transitions[character]
            best_score = _NEG_INF
            for piece, start, transition_scores in candidates:
                score = path_scores[start] + transition_scores[last_pieces[start]]
                if score > best_score:
                    best_score, best_piece = score, piece
                    if score == score_upper_bound:
                        break
            last_pieces.append(best_piece)
            path_scores.append(best_score)
            if len(path_scores) > flush_threshold:
                convergence_point = _find_convergence_point(last_pieces, window_length)
                yield from _backtrack(last_pieces, convergence_point)
                del last_pieces[:convergence_point], path_scores[:convergence_point]
                # Back off so unconverged paths (e.g. in a long run of one letter) are not retraced at every character.
                flush_threshold = max(self._longest, 2 * len(path_scores))
        yield from _backtrack(last_pieces, len(path_scores) - 1)

    def _forget(self) -> None:
        self._moves_from = _MemoTable(
            lambda window: _MemoTable(partial(self._move, window))
        )
        self._endings = _MemoTable(
            lambda piece: (piece, -len(piece), _MemoTable(partial(self._step, piece)))
        )
        self._n_remembered = 0

    def _move(self, window: str, character: str) -> tuple[_MemoTable, int, tuple]:
        """Return the next window's transition table and length, and the candidate pieces ending at ``character``."""
        self._n_remembered += 1
        suffixes = [(window + character)[start:] for start in range(len(window) + 2)]
        window = next(suffix for suffix in suffixes if suffix in self._prefixes)
        candidates = tuple(
            self._endings[suffix]
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        )
        return self._moves_from[window], len(window), candidates

    def _unigram_step(self, piece: str, _previous: str) -> float:
        self._n_remembered += 1
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, piece: str, previous: str) -> float:
        self._n_remembered += 1
        get_score = self._scores.get
        symbols = list(previous + piece)
        merge_scores = [
            get_score(left + right, _NEG_INF) for left, right in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > _NEG_INF:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i > 0:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], _NEG_INF)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], _NEG_INF)
        return 0.0 if symbols[-1] == piece else _NEG_INF


def _find_convergence_point(last_pieces: list[str], window_length: int) -> int:
    """Return the latest boundary shared by all paths that end in the window."""
    boundaries = set(range(len(last_pieces) - 1 - window_length, len(last_pieces)))
    while len(boundaries) > 1:
        latest = max(boundaries)
        boundaries.remove(latest)
        boundaries.add(latest - len(last_pieces[latest]))
    return boundaries.pop()


def _backtrack(last_pieces: list[str], boundary: int) -> Iterator[str]:
    path = []
    while boundary:
        path.append(piece := last_pieces[boundary])
        boundary -= len(piece)
    return reversed(path)
