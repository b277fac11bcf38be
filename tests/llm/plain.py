"""Brute-force reference implementations of the word-level operators."""

import re
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def periodic_runs(words, min_words=6, min_repeats=4):
    """Return ``(start, length, period)`` for each run by checking every period in ascending order."""
    word_ids = {word: word_id for word_id, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(),
            lengths[is_long_enough].tolist(),
            strict=True,
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def run_report(words):
    runs = periodic_runs(words)
    collapsed_words = collapsed(words, runs)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1_000 * longest[1] // longest[2]) if runs else (None,) * 4
    )
    texts = [
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(collapsed_words),
    ]
    digests = [sha256(text.encode()).hexdigest() for text in texts]
    return (
        len(runs),
        *longest_stats,
        *digests,
        len(words),
        len(words) - len(collapsed_words),
    )


def spelling_groups(occurrences, min_length=5, min_count=3, dominance=2):
    """Group spelling variants by enumerating every single-character edit of each word."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))

    def find_neighbours(word):
        splits = [(word[:pos], word[pos:]) for pos in range(len(word) + 1)]
        edits = {
            left + char + right[skip:]
            for left, right in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }
        return sorted(
            filter(counts.get, edits - {word}),
            key=lambda neighbour: (-counts[neighbour], neighbour),
        )

    neighbours = {word: find_neighbours(word) for word in counts}
    parents = {
        word: candidates[0] for word, candidates in neighbours.items() if candidates
    }
    parents = {
        word: parent
        for word, parent in parents.items()
        if counts[parent] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def base_license_findings(text):
    def is_word_char(character):
        return not character.isascii() or character.isalnum()

    words = [
        "".join(run)
        for is_word, run in groupby(lower_ascii(text), is_word_char)
        if is_word
    ]
    padded = f" {' '.join(words)} "
    matches = [
        (padded.count(" ", 0, match.start()), label)
        for phrase, label in BASE_PHRASES.items()
        for match in re.finditer(f"(?= {phrase} )", padded)
    ]
    positions = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )
