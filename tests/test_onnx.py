"""Tests for ONNX inference, using a hand-encoded model that performs a single addition."""

import numpy as np
import pytest

from tests.support import to_sorted_rows, write_table
from timepoint.jobs.forecast import forecast_series

FLOAT, INT64 = 1, 7


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_message(*fields):
    """Encode ``(field number, value)`` pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def encode_tensor(name, values, data_type):
    return encode_message(
        *((1, dim) for dim in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes())
    )


def encode_value_info(name, *dims):
    shape = encode_message(
        (1, encode_message((2, "series"))),
        *((1, encode_message((1, dim))) for dim in dims)
    )
    return encode_message(
        (1, name), (2, encode_message((1, encode_message((1, FLOAT), (2, shape)))))
    )


def build_widening_interval_model():
    """Build an ONNX model that maps one value ``x`` per series to the quantiles ``(x - step, x, x + step)``."""
    offsets = np.outer(np.arange(1, 13), [-1, 0, 1]).astype("<f4")
    graph = encode_message(
        (
            1,
            encode_message(
                (1, "context"), (1, "axes"), (2, "latest"), (4, "Unsqueeze")
            ),
        ),
        (1, encode_message((1, "latest"), (1, "band"), (2, "quantiles"), (4, "Add"))),
        (2, "widening band"),
        (5, encode_tensor("axes", np.array([2], dtype="<i8"), INT64)),
        (5, encode_tensor("band", offsets, FLOAT)),
        (11, encode_value_info("context", 1)),
        (12, encode_value_info("quantiles", 12, 3)),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def test_onnx_model_forecasts_all_valid_series(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "band.onnx").write_bytes(build_widening_interval_model())
    rows = [
        {"row_id": i, "item_id": "a", "target": text}
        for i, text in enumerate(["[1, 2.5]", "[7]", "[]"])
    ]
    source = write_table(tmp_path, "series_text", rows)
    result = forecast_series(
        spark,
        source,
        str(tmp_path / "out"),
        "parquet",
        str(tmp_path / "band.onnx"),
        horizon=2,
    )
    assert to_sorted_rows(result) == [
        (0, "a", 1, 1.5, 2.5, 3.5),
        (0, "a", 2, 0.5, 2.5, 4.5),
        (1, "a", 1, 6, 7, 8),
        (1, "a", 2, 5, 7, 9),
    ]
