"""A stub ONNX backbone for tests, built without the ``onnx`` package.

It has a real backbone's interface, [n, 3, height, width] to [n, 512, 1, 1], and seeded random
weights. The model is serialized field by field following the public ONNX protobuf schema.
"""

from __future__ import annotations

import numpy as np

CHANNELS = (3, 16, 32, 512)
_FLOAT, _INTS = 1, 7


def make_stub_kernels() -> list[np.ndarray]:
    """Return random zero-mean filters, which, like trained ones, respond to edges rather than brightness."""
    rng = np.random.default_rng(0)
    kernels = [
        rng.normal(0, n_in**-0.5, (n_out, n_in, 3, 3))
        for n_in, n_out in zip(CHANNELS, CHANNELS[1:])
    ]
    return [
        (kernel - kernel.mean(axis=(1, 2, 3), keepdims=True)).astype("<f4")
        for kernel in kernels
    ]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: list[int]
) -> tuple[int, bytes]:
    attribute_fields = [
        (5, _encode_message((1, name), (20, _INTS), *((8, n) for n in ints)))
        for name, ints in attributes.items()
    ]
    return 1, _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attribute_fields
    )


def _encode_value_info(name: str, *dimensions: int | str) -> bytes:
    shape = _encode_message(
        *(
            (1, _encode_message((1 if isinstance(size, int) else 2, size)))
            for size in dimensions
        )
    )
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, _FLOAT), (2, shape)))))
    )


def make_stub_backbone() -> bytes:
    """Return a serialized ONNX model with three strided Conv + ReLU layers and global average pooling."""
    graph, prev_output = [(2, "stand-in")], "frames"
    for n, kernel in enumerate(make_stub_kernels()):
        graph += [
            (
                5,
                _encode_message(
                    *((1, size) for size in kernel.shape),
                    (2, _FLOAT),
                    (8, f"kernel{n}"),
                    (9, kernel.tobytes()),
                ),
            ),
            _encode_node(
                "Conv",
                [prev_output, f"kernel{n}"],
                f"conv{n}",
                strides=[2, 2],
                pads=[1, 1, 1, 1],
            ),
            _encode_node("Relu", [f"conv{n}"], f"relu{n}"),
        ]
        prev_output = f"relu{n}"
    graph += [
        _encode_node("GlobalAveragePool", [prev_output], "features"),
        (11, _encode_value_info("frames", "n", 3, "height", "width")),
        (12, _encode_value_info("features", "n", CHANNELS[-1], 1, 1)),
    ]
    return _encode_message(
        (1, 8), (8, _encode_message((2, 13))), (7, _encode_message(*graph))
    )
