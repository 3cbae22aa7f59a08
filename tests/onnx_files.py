"""Minimal synthetic ONNX models, encoded directly by protobuf field number so that the tests need no exporter."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def build_matmul_model(
    weights: np.ndarray,
    input_name: str = "encoder",
    covariates: Sequence[str] = (),
    history: int = 168,
) -> bytes:
    """Build a serialised ONNX model that flattens the `input_name` tensor and multiplies it by `weights`."""

    def encode_value_info(name: str, *dims: int) -> bytes:
        shape = _encode_field(1, _encode_field(2, "windows")) + b"".join(
            _encode_field(1, _encode_field(1, dim)) for dim in dims
        )
        return _encode_field(1, name) + _encode_field(
            2, _encode_field(1, _encode_field(1, 1) + _encode_field(2, shape))
        )

    n_rows, n_columns = weights.shape
    flatten_node = (
        _encode_field(1, input_name)
        + _encode_field(2, "flat")
        + _encode_field(4, "Flatten")
    )
    matmul_node = (
        _encode_field(1, "flat")
        + _encode_field(1, "weights")
        + _encode_field(2, "yhat")
        + _encode_field(4, "MatMul")
    )
    tensor = (
        _encode_field(1, n_rows)
        + _encode_field(1, n_columns)
        + _encode_field(2, 1)
        + _encode_field(8, "weights")
    )
    tensor += _encode_field(9, weights.astype("<f4").tobytes())
    graph = (
        _encode_field(1, flatten_node)
        + _encode_field(1, matmul_node)
        + _encode_field(2, "matrix")
        + _encode_field(5, tensor)
    )
    graph += _encode_field(
        11, encode_value_info("encoder", history, len(covariates) + 1)
    ) + _encode_field(12, encode_value_info("yhat", n_columns))
    if covariates:
        graph += _encode_field(
            11, encode_value_info("decoder", n_columns, len(covariates))
        )
    metadata = _encode_field(1, "covariates") + _encode_field(2, ",".join(covariates))
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
        + _encode_field(14, metadata)
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
