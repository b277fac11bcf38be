"""Tokenization of Arrow columns with the ``tokenizers`` library, cached so that each distinct word is encoded once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimsift.llm.chunks import lengths_to_offsets, python_values
from claimsift.llm.segments import SegmentCache

_WORDS_PER_CALL = 128


class TextTokenizer:
    """Produce the same token ids as the library does for each full text, without special tokens, padding or truncation.

    A plain byte-level BPE starts a new token at every space after a visible character and at every ASCII non-letter
    after a letter, so texts are split at such boundaries and only cache misses are encoded. Other tokenizers encode
    full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache = (
            SegmentCache(self._encode_segments)
            if _is_plain_byte_level(json.loads(tokenizer_json))
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so the string length equals the byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(self._encode(python_values(texts)), pa.list_(pa.int32()))
        utf8_texts = python_values(texts.cast(pa.large_binary()))
        data = b"".join(utf8_texts)
        return self._cache.ids(
            data,
            lengths_to_offsets(map(len, utf8_texts)),
            _find_token_boundaries(np.frombuffer(data, np.uint8)),
        )

    def _encode_segments(self, segments: list[str]) -> Iterator[bytes]:
        word_mask = [
            segment[0] == " " and segment[1:].isalpha() for segment in segments
        ]
        word_ids = self._encode_words(
            [segment for segment, is_word in zip(segments, word_mask) if is_word]
        )
        non_word_ids = self._encode(
            [segment for segment, is_word in zip(segments, word_mask) if not is_word]
        )
        return (
            next(word_ids) if is_word else np.int32(next(non_word_ids)).tobytes()
            for is_word in word_mask
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode space-prefixed words in concatenated batches, then split the ids per word using byte lengths."""
        joined_batches = ["".join(batch) for batch in batched(words, _WORDS_PER_CALL)]
        ids = np.fromiter(chain.from_iterable(self._encode(joined_batches)), np.int32)
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(map(len, map(str.encode, words))),
        )
        packed = ids.tobytes()
        return (
            packed[start:stop]
            for start, stop in pairwise((word_offsets * ids.itemsize).tolist())
        )

    def _encode(self, texts: list[str]) -> Iterator[list[int]]:
        for batch in batched(texts, _WORDS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                yield encoding.ids


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets at which byte-level pre-tokenization always starts a token, regardless of wider context."""
    ends_letter = (data | 0x20) - ord("a") < 26
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    ends_visible = data - ord("!") < 94
    # No two-byte character at or above U+00C0 is whitespace.
    ends_visible[1:] |= data[:-1] - 0xC3 < 29
    next_bytes = data[1:]
    is_non_letter = next_bytes < ord("A")
    return 1 + np.flatnonzero(
        ends_visible[:-1] & (next_bytes == ord(" ")) | ends_letter[:-1] & is_non_letter
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether splitting a text at the offsets from ``_find_token_boundaries`` preserves its token ids."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(map(_is_split_safe, config.get("added_tokens", ())))
    )


def _is_split_safe(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    content_bytes = np.frombuffer(added_token["content"].encode(), np.uint8)
    return not is_context_sensitive and not len(_find_token_boundaries(content_bytes))
