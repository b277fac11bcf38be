"""A toy sentence embedding model in the same file format as a real one: a tokenizer and an ONNX embedding lookup."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

_FLOAT, _INT64 = 1, 7


def write_toy_model(model_dir, words, width):
    """Write ``tokenizer.json`` and ``model.onnx``, and return each token's random vector; ``[UNK]`` is for the rest."""
    vocabulary = {token: index for index, token in enumerate(["[UNK]", *words])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(Path(model_dir, "tokenizer.json")))
    embeddings = np.random.default_rng(0).standard_normal(
        (len(vocabulary), width), dtype=np.float32
    )
    Path(model_dir, "model.onnx").write_bytes(_build_lookup_model(embeddings))
    return dict(zip(vocabulary, embeddings, strict=True))


def _build_lookup_model(embeddings):
    """Serialize a model with a single Gather node to protobuf. Each tuple is (ONNX field number, value)."""
    node = _encode_message(
        (1, "table"), (1, "input_ids"), (2, "token_vectors"), (4, "Gather")
    )
    weights = _encode_message(
        (1, embeddings.shape[0]),
        (1, embeddings.shape[1]),
        (2, _FLOAT),
        (8, "table"),
        (9, embeddings.tobytes()),
    )
    inputs = [
        (11, _encode_tensor_info(name, _INT64))
        for name in ("input_ids", "attention_mask")
    ]
    graph = _encode_message(
        (1, node),
        (2, "lookup"),
        (5, weights),
        *inputs,
        (12, _encode_tensor_info("token_vectors", _FLOAT))
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_tensor_info(name, element_type):
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields):
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
