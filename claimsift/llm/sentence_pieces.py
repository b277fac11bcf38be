"""Encode text to SentencePiece ids with a streaming Viterbi search, and decode ids back to text.

Both are narrow transformations and need no shuffle. The ``sentencepiece`` package is only used to load the model and
apply its character normalisation. The ids match its encoder's output for unigram and BPE models, unless the model has
user-defined symbols, which are treated as normal pieces here.

Long texts are normalised and encoded in chunks, each ending at the next boundary where all Viterbi paths converge.
Beyond the text and its ids, worker memory is bounded by a few chunks or the longest span without such a boundary.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from claimsift.llm.chunks import (
    code_points,
    map_chunks,
    lengths_to_offsets,
    python_values,
)
from claimsift.llm.columns import column, sanitize_text, with_struct_fields
from claimsift.llm.segments import MAX_SEGMENTS, SegmentCache
from claimsift.llm.viterbi import StreamingViterbi

# SentencePiece's whitespace marker, and its placeholder for the unknown piece in decoded text.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

CHARS_PER_CHUNK = 2**20

_PAIR_BITS = 22
# Longer than any character sequence matched by a single normalisation rule.
_RULE_CONTEXT_LENGTH = 32


def encode_pieces(
    docs: DataFrame,
    model_path: str | os.PathLike[str],
    text_col: str = "text",
    output_col: str = "piece_ids",
    chars_at_once: int = CHARS_PER_CHUNK,
) -> DataFrame:
    """Add the piece ids of each text, without truncation. Encoding is deterministic; null or empty text yields no ids.

    Out-of-vocabulary characters use byte fallback if the model supports it, and otherwise one unknown piece per run.
    The model file is read on the driver and shipped with the tasks. Empty input yields empty output, and an existing
    ``output_col`` is overwritten. ``chars_at_once`` sets the chunk size and does not affect the result.
    """
    if chars_at_once < 1:
        raise ValueError(f"a slice cannot have {chars_at_once} characters")
    model = Path(model_path).read_bytes()
    ids = map_chunks(
        sanitize_text(text_col),
        "array<int>",
        lambda: _Encoder(model, chars_at_once=chars_at_once),
    )
    return docs.withColumn(output_col, ids)


def decode_pieces(
    df: DataFrame,
    model_path: str | os.PathLike[str],
    ids_col: str = "piece_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text for each array of piece ids. A null array decodes to an empty string.

    Control pieces are skipped. Null and out-of-range ids are treated as the unknown piece, and byte pieces that form
    invalid UTF-8 decode to U+FFFD. As in SentencePiece itself, a U+2581 in the original text decodes to a space.
    Decoding is deterministic. Empty input yields empty output, and an existing ``output_col`` is overwritten.
    """
    model = Path(model_path).read_bytes()
    return df.withColumn(
        output_col,
        map_chunks(
            column(ids_col).cast("array<int>"), "string", lambda: _build_decoder(model)
        ),
    )


def encode_and_verify(
    docs: DataFrame,
    model_path: str | os.PathLike[str],
    text_col: str = "text",
    cached_words: int = MAX_SEGMENTS,
) -> DataFrame:
    """Add ``piece_ids`` (see ``encode_pieces``), ``n_pieces`` and ``round_trip``, true if the ids decode to the input.

    Encoding and decoding share one call, avoiding a second transfer of the ids or the decoded text to Python.
    Each worker caches the ids of about ``cached_words`` words, trading memory for speed without affecting the result.
    Empty input yields empty output. Existing columns with the same names are overwritten.
    """
    model = Path(model_path).read_bytes()

    def build_verifier() -> Callable[[pa.Array], pa.Array]:
        # A reused worker may still hold the buffers of an earlier job.
        pa.default_memory_pool().release_unused()
        encode = _Encoder(model, cached_words)
        decode = _build_decoder(model)

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            fields = [
                ids,
                pc.list_value_length(ids).cast(pa.int64()),
                pc.equal(decode(ids), texts),
            ]
            return pa.StructArray.from_arrays(
                fields, ["piece_ids", "n_pieces", "round_trip"]
            )

        return encode_and_verify_batch

    result_type = "struct<piece_ids: array<int>, n_pieces: bigint, round_trip: boolean>"
    return with_struct_fields(
        docs, map_chunks(sanitize_text(text_col), result_type, build_verifier)
    )


class _Encoder:
    """Splits normalised text at boundaries no piece spans, where Viterbi paths converge, and encodes each segment."""

    def __init__(
        self,
        model: bytes,
        cached_words: int = MAX_SEGMENTS,
        chars_at_once: int = CHARS_PER_CHUNK,
    ) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._chars_at_once = chars_at_once
        self._opening = SPACE_MARK if _adds_dummy_prefix(self._model) else ""
        piece_to_id = {
            self._model.id_to_piece(piece_id): piece_id
            for piece_id in _normal_piece_ids(self._model)
        }
        scores = {
            piece: self._model.get_score(piece_id)
            for piece, piece_id in piece_to_id.items()
        }
        self._search = StreamingViterbi(scores, by_merges=not _is_unigram(self._model))
        self._packed_ids = {
            piece: np.int32(piece_id).tobytes()
            for piece, piece_id in piece_to_id.items()
        }
        self._may_join = np.zeros(2**_PAIR_BITS, bool)
        self._may_join[_pair_hashes("\0".join(piece_to_id))] = True
        self._cache = SegmentCache(self._encode_segments, cached_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = []
        pending = []
        n_pending_chars = 0
        part_offsets = [0]
        n_parts = 0
        for text in python_values(texts):
            for part in self._parts(text):
                pending.append(part.encode())
                n_pending_chars = n_pending_chars + len(part)
                n_parts = n_parts + 1
                if n_pending_chars >= self._chars_at_once:
                    encoded.append(self._encode_parts(pending))
                    pending, n_pending_chars = [], 0
            part_offsets.append(n_parts)
        encoded = pa.concat_arrays([*encoded, self._encode_parts(pending)])
        ids_per_text = pa.ListArray.from_arrays(
            encoded.offsets.take(part_offsets), encoded.values
        )
        return _collapse_runs(ids_per_text, self._model.unk_id())

    def _parts(self, text: str) -> Iterator[str]:
        """Yield the normalised text as one or more roughly chunk-sized parts, split at boundaries no piece spans."""
        chunks = self._normalised_slices(text)
        buffer = [next(chunks)]
        for chunk in chunks:
            is_boundary = ~self._may_join.take(_pair_hashes(chunk))
            if is_boundary.any():
                split_pos = int(is_boundary.argmax()) + 1
                yield "".join([*buffer, chunk[:split_pos]])
                buffer, chunk = [], chunk[split_pos:]
            buffer.append(chunk)
        yield "".join(buffer)

    def _normalised_slices(self, text: str) -> Iterator[str]:
        start, dummy_prefix = 0, ""
        for target_pos in range(self._chars_at_once, len(text), self._chars_at_once):
            candidates = range(
                max(target_pos, start + 1),
                min(target_pos + _RULE_CONTEXT_LENGTH, len(text)),
            )
            if stop := next(
                (pos for pos in candidates if self._normalises_apart(text, pos)), None
            ):
                yield self._model.normalize(text[start:stop]).removeprefix(dummy_prefix)
                start, dummy_prefix = stop, self._opening
        yield self._model.normalize(text[start:]).removeprefix(dummy_prefix)

    def _normalises_apart(self, text: str, pos: int) -> bool:
        """Return whether the text can be split at ``pos`` without changing its normalisation.

        If normalisation can remove an adjacent character, a rule could span ``pos`` from any distance.
        """
        normalize = self._model.normalize
        before = text[max(pos - _RULE_CONTEXT_LENGTH, 0) : pos]
        after = text[pos : pos + _RULE_CONTEXT_LENGTH]
        normalised_separately = normalize(before) + normalize(after).removeprefix(
            self._opening
        )
        neighbours_retained = all(
            normalize(character).removeprefix(self._opening)
            for character in text[pos - 1 : pos + 1]
        )
        return neighbours_retained and normalised_separately == normalize(
            before + after
        )

    def _encode_parts(self, parts: list[bytes]) -> pa.ListArray:
        data = b"".join(parts)
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        split_offsets = char_offsets[1:][
            ~self._may_join.take(_pair_hashes(data.decode()))
        ]
        return self._cache.ids(data, lengths_to_offsets(map(len, parts)), split_offsets)

    def _encode_segments(self, segments: list[str]) -> Iterator[bytes]:
        get_packed_id = self._packed_ids.get
        tokenize = self._search.pieces
        return (
            b"".join(
                [
                    get_packed_id(piece) or self._spell_out(piece)
                    for piece in tokenize(text)
                ]
            )
            for text in segments
        )

    def _spell_out(self, character: str) -> bytes:
        """Return a character's packed byte-fallback ids. Models without byte pieces yield the unknown id instead."""
        return np.int32(
            [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()]
        ).tobytes()


def _build_decoder(model_bytes: bytes) -> Callable[[pa.Array], pa.Array]:
    model = SentencePieceProcessor(model_proto=model_bytes)
    piece_bytes = pa.array(
        [_piece_to_bytes(model, piece_id) for piece_id in range(model.vocab_size())],
        pa.binary(),
    )
    has_dummy_prefix = _adds_dummy_prefix(model)
    starts_word = [
        has_dummy_prefix and model.id_to_piece(piece_id)[0] == SPACE_MARK
        for piece_id in range(len(piece_bytes))
    ]

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(piece_bytes)), ids, model.unk_id())
        text_bytes = python_values(
            pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, piece_bytes.take(ids)), b""
            )
        )
        texts = [
            data[1:] if data and starts_word[ids[offset]] else data
            for data, offset in zip(text_bytes, offsets)
        ]
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id):
        return b""
    return (
        UNKNOWN_TEXT if model.is_unknown(piece_id) else piece.replace(SPACE_MARK, " ")
    ).encode()


def _adds_dummy_prefix(model: SentencePieceProcessor) -> bool:
    """Return whether the model prepends a space to each text so that the first word is encoded like any other."""
    return model.normalize("a").startswith(SPACE_MARK)


def _normal_piece_ids(model: SentencePieceProcessor) -> list[int]:
    """Return the ids available for segmentation, excluding byte, control, unknown and unused pieces."""
    ids = list(range(model.vocab_size()))
    is_special = np.any(
        [
            check(ids)
            for check in (
                model.is_byte,
                model.is_control,
                model.is_unknown,
                model.is_unused,
            )
        ],
        0,
    )
    return np.flatnonzero(~is_special).tolist()


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying unigram-only n-best encoding, as the package does not expose the model type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except (RuntimeError, NotImplementedError):
        return False


def _pair_hashes(text: str) -> np.ndarray:
    """Hash each character bigram. A collision only causes a valid split point to be skipped."""
    codes = code_points(text)
    return (codes[:-1] * np.uint32(40_503) + codes[1:]) & np.uint32(2**_PAIR_BITS - 1)


def _collapse_runs(id_lists: pa.ListArray, value: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``value`` within each list into one."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    match_indices = np.flatnonzero(ids == value)
    duplicate_indices = np.setdiff1d(
        match_indices[1:][np.diff(match_indices) == 1], offsets
    )
    if not len(duplicate_indices):
        return id_lists
    new_offsets = offsets - np.searchsorted(duplicate_indices, offsets)
    return pa.ListArray.from_arrays(
        new_offsets.astype(np.int32), np.delete(ids, duplicate_indices)
    )
