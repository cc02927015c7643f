"""Helpers for writing a stub ONNX encoder that performs a single embedding lookup."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

# Element types in the ONNX file format.
FLOAT, INT64 = 1, 7


def write_encoder(output_dir: Path, tokens: list[str], vectors: np.ndarray) -> str:
    """Write the tokenizer and ONNX model, using the first token as the unknown (UNK) token."""
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(tokens)}, tokens[0]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    output_dir.mkdir()
    tokenizer.save(str(output_dir / "tokenizer.json"))
    (output_dir / "model.onnx").write_bytes(_build_lookup_model(vectors))
    return str(output_dir)


def _build_lookup_model(vectors: np.ndarray) -> bytes:
    """Build an ONNX model with one Gather node, hand-encoding the protobuf because the onnx package is unavailable."""
    n_tokens, dim = vectors.shape
    initializer = _encode_message(
        (1, n_tokens),
        (1, dim),
        (2, FLOAT),
        (8, b"table"),
        (9, vectors.astype("<f4").tobytes()),
    )
    node = _encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
    )
    graph_input, graph_output = (
        _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
        )
        for name, elem_type in ((b"input_ids", INT64), (b"vectors", FLOAT))
    )
    graph = _encode_message(
        (1, node),
        (2, b"lookup"),
        (5, initializer),
        (11, graph_input),
        (12, graph_output),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
