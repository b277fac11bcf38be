"""Frozen text encoders.

An encoder is a lightweight config object sent to the executors, which call ``load`` and pass batches of texts to the
returned function. Model weights are therefore never serialized with a task. Texts are first repartitioned across the
cluster, unless the encoder sets ``is_cheap`` to indicate that encoding is not worth a shuffle. The ``identity``
attribute identifies the model and its settings, so that stored vectors from different encoders are never mixed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import ClassVar, Protocol

import numpy as np

from claimsift.schemas import VECTOR_WIDTH

EncodeBatch = Callable[[Sequence[str]], np.ndarray]

_TOKEN_PATTERN = re.compile(r"[^\W_]+")
_TOKEN_CACHE_SIZE = 2**17


class TextEncoder(Protocol):
    def load(self) -> EncodeBatch:
        """Return a function that maps n texts to a matrix of n rows, encoding each text independently."""


def is_expensive(encoder: TextEncoder) -> bool:
    """Return whether to repartition the input and keep the encoder loaded. True unless it sets ``is_cheap``."""
    return not getattr(encoder, "is_cheap", False)


@dataclass(frozen=True)
class HashingEncoder:
    """A bag-of-words encoder that uses feature hashing and needs no model files.

    Each alphanumeric token in the lowercased text is counted in a bucket given by the first four bytes of its MD5
    hash, modulo ``width``. The counts are L2-normalized; a text without tokens produces a zero vector.
    """

    width: int = VECTOR_WIDTH
    is_cheap: ClassVar[bool] = True

    @property
    def identity(self) -> str:
        return f"hashing:{self.width}"

    def load(self) -> EncodeBatch:
        @lru_cache(maxsize=_TOKEN_CACHE_SIZE)
        def hash_tokens(word: str) -> bytes:
            tokens = _TOKEN_PATTERN.findall(word)
            return b"".join(
                hashlib.md5(token.encode(), usedforsecurity=False).digest()[:4]
                for token in tokens
            )

        def encode(texts: Sequence[str]) -> np.ndarray:
            hashes = [
                b"".join(map(hash_tokens, text.lower().split())) for text in texts
            ]
            buckets = np.frombuffer(b"".join(hashes), dtype=">u4") % self.width
            row_indices = np.repeat(
                np.arange(len(texts)), [len(text_hashes) // 4 for text_hashes in hashes]
            )
            counts = np.bincount(
                row_indices * self.width + buckets, minlength=len(texts) * self.width
            )
            counts = counts.reshape(len(texts), self.width)
            return counts / np.maximum(
                np.linalg.norm(counts, axis=1, keepdims=True), 1.0
            )

        return encode


DEFAULT_ENCODER = HashingEncoder()


@dataclass(frozen=True)
class SentenceTransformerEncoder:
    """Runs a pretrained model, specified by name or path, with the optional ``sentence-transformers`` package.

    Texts over the model's maximum sequence length are encoded in windows and averaged rather than truncated.
    """

    model: str
    device: str | None = None

    @property
    def identity(self) -> str:
        return f"sentence:{self.model}"

    def load(self) -> EncodeBatch:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "this encoder needs the sentence-transformers package on every executor"
            ) from error

        model = SentenceTransformer(self.model, device=self.device)
        window_size = model.max_seq_length - model.tokenizer.num_special_tokens_to_add()

        def get_token_offsets(text: str) -> list[int]:
            tokens = model.tokenizer(
                text,
                add_special_tokens=False,
                return_offsets_mapping=True,
                verbose=False,
            )
            return [start for start, _ in tokens["offset_mapping"]]

        def encode(passages: Sequence[str]) -> np.ndarray:
            return model.encode(
                list(passages), batch_size=len(passages), show_progress_bar=False
            )

        return _make_windowed_encoder(encode, get_token_offsets, window_size)


@dataclass(frozen=True)
class OnnxSentenceEncoder:
    """A pretrained model exported as ``model.onnx`` and ``tokenizer.json`` to a folder that every executor has.

    The model's first output must hold one vector per token; their mean is the text's vector. A text of more than
    ``max_tokens`` tokens is encoded window by window and averaged, so all of it counts.
    """

    folder: str
    max_tokens: int = 512

    @property
    def identity(self) -> str:
        return f"onnx:{Path(self.folder)} in windows of {self.max_tokens}"

    def load(self) -> EncodeBatch:
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "this encoder needs the onnxruntime and tokenizers packages on every executor"
            ) from error

        tokenizer = Tokenizer.from_file(str(Path(self.folder, "tokenizer.json")))
        pad_id = tokenizer.padding["pad_id"] if tokenizer.padding else 0
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.max_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # Spark already runs one task per core.
        session = onnxruntime.InferenceSession(Path(self.folder, "model.onnx"), options)
        input_names = [model_input.name for model_input in session.get_inputs()]

        def sum_token_vectors(windows: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.full(mask.shape, pad_id, dtype=np.int64)
            ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            vectors = session.run(None, {name: inputs[name] for name in input_names})[0]
            return (vectors * mask[:, :, None]).sum(axis=1)

        def encode(texts: Sequence[str]) -> np.ndarray:
            encodings = [tokenizer.encode(text) for text in texts]
            windows = [
                [window.ids for window in (encoding, *encoding.overflowing)]
                for encoding in encodings
            ]
            n_tokens = np.array(
                [sum(map(len, text_windows)) for text_windows in windows]
            )
            return (
                _sum_window_vectors(sum_token_vectors, windows)
                / np.maximum(n_tokens, 1)[:, None]
            )

        return encode


def _sum_window_vectors(
    encode_windows: Callable[[Sequence], np.ndarray], windows: Sequence[Sequence]
) -> np.ndarray:
    """Sum the window vectors of each text. The batch size is capped at the number of texts, whatever their length."""
    flattened = [window for text_windows in windows for window in text_windows]
    batch_size = len(windows)
    vectors = np.concatenate(
        [
            encode_windows(flattened[i : i + batch_size])
            for i in range(0, len(flattened), batch_size)
        ]
    )
    return np.add.reduceat(vectors, np.cumsum([0, *map(len, windows[:-1])]))


def _make_windowed_encoder(
    encode: EncodeBatch, get_token_offsets: Callable[[str], list[int]], window_size: int
) -> EncodeBatch:
    """Wrap ``encode`` to handle any text length, using a token-weighted mean over windows of ``window_size`` tokens."""

    def split_into_windows(text: str) -> list[tuple[str, float]]:
        offsets = get_token_offsets(text) or [0]
        bounds = [0, *offsets[window_size::window_size], len(text)]
        sizes = [
            min(window_size, len(offsets) - start)
            for start in range(0, len(offsets), window_size)
        ]
        return [
            (text[bounds[index] : bounds[index + 1]], size / len(offsets))
            for index, size in enumerate(sizes)
        ]

    def encode_weighted(batch: Sequence[tuple[str, float]]) -> np.ndarray:
        texts, weights = zip(*batch, strict=True)
        return encode(texts) * np.array(weights)[:, None]

    return lambda texts: _sum_window_vectors(
        encode_weighted, [split_into_windows(text) for text in texts]
    )
