"""Model architectures: layer shapes and forward passes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from clipworks.kernels.layers import Layers

N_FEATURES = 128
N_HIDDEN = 256
# The encoder applies 2x2 pooling twice, so frames need at least this height and width.
MIN_FRAME_SIDE = 4
# The receptive field of two width-3 convolutions extends this many frames to each side.
TEMPORAL_RADIUS = 2
IMAGE_SIDE = 28
IMAGE_CLASSES = 10

ENCODER_SHAPES = {
    "encoder.conv1": (32, 1, 3, 3),
    "encoder.conv2": (64, 32, 3, 3),
    "encoder.conv3": (128, 64, 3, 3),
}
BACKBONE_LAYERS = ("backbone.conv1", "backbone.conv2", "backbone.conv3")
HEADS = ("pool", "tconv", "lstm")

_PIXELS_PER_BATCH = 1 << 13
_BACKBONE_SIDE = 16
_BACKBONE_BATCH_SIZE = 3


def head_shapes(head: str, n_features: int = N_FEATURES) -> dict[str, tuple[int, ...]]:
    """Return the weight shape of each layer that a head uses to reduce a sequence to one vector."""
    return {
        "pool": {},
        "tconv": {
            "tconv.conv1": (N_HIDDEN, n_features, 3),
            "tconv.conv2": (N_HIDDEN, N_HIDDEN, 3),
        },
        "lstm": {
            "lstm.input": (4 * N_HIDDEN, n_features),
            "lstm.hidden": (4 * N_HIDDEN, N_HIDDEN),
        },
    }[head]


def output_layer_name(head: str, from_pixels: bool = False) -> str:
    """Return the name of the linear layer that maps a head's output vector to logits."""
    return "encoder.out" if from_pixels and head == "pool" else f"{head}.out"


class PackedSequences(NamedTuple):
    """Concatenated sequences of vectors. ``shares`` holds each vector's weight in the mean over its video."""

    vectors: np.ndarray
    lengths: np.ndarray
    shares: np.ndarray

    @classmethod
    def whole(cls, vectors: np.ndarray, lengths: Sequence[int]) -> PackedSequences:
        """Pack sequences that each span a complete video, weighting their vectors uniformly."""
        lengths = np.asarray(lengths)
        return cls(vectors, lengths, (1 / lengths).repeat(lengths))


def encode_frames(layers: Layers, frames: np.ndarray) -> np.ndarray:
    """Encode each grayscale frame as 128 features. Consecutive duplicates, such as padding, are encoded once."""

    def encode(x: np.ndarray) -> np.ndarray:
        for layer, pool in zip(ENCODER_SHAPES, (2, 2, 1)):
            x = layers.image_conv(x, layer, pad=1, pool=pool)
        return layers.channel_means(x)

    run_starts = np.flatnonzero(
        np.append(True, (frames[1:] != frames[:-1]).any(axis=(1, 2)))
    )
    features = layers.in_chunks(
        encode,
        frames[run_starts, :, :, None],
        max(1, _PIXELS_PER_BATCH // frames[0].size),
    )
    return layers.repeat(features, np.diff(run_starts, append=len(frames)))


@lru_cache(maxsize=256)
def _pooling_matrix(size: int, side: int) -> np.ndarray:
    out_index, in_index = np.ogrid[:side, :size]
    overlaps = ((in_index + 1) * side > out_index * size) & (
        in_index * side < (out_index + 1) * size
    )
    return overlaps / overlaps.sum(axis=1, keepdims=True)


def _adaptive_avg_pool(x: np.ndarray, side: int) -> np.ndarray:
    """Resize the last two axes to ``side`` x ``side``. Each output cell is the mean of the inputs it overlaps."""
    return _pooling_matrix(x.shape[-2], side) @ x @ _pooling_matrix(x.shape[-1], side).T


def backbone_features(layers: Layers, frames: np.ndarray) -> np.ndarray:
    """Run the small frozen backbone on frames of shape [n, 3, height, width].

    Features are flattened in (channel, row, column) order. Grayscale input is resized first, then broadcast to
    three channels.
    """

    def embed(x: np.ndarray) -> np.ndarray:
        for layer in BACKBONE_LAYERS:
            x = layers.image_conv(x, layer, pad=1, pool=1)
        return _adaptive_avg_pool(np.moveaxis(x, -1, 1), _BACKBONE_SIDE // 2).reshape(
            len(x), -1
        )

    resized = np.broadcast_to(
        _adaptive_avg_pool(frames, _BACKBONE_SIDE),
        (len(frames), 3, _BACKBONE_SIDE, _BACKBONE_SIDE),
    )
    return layers.in_chunks(embed, np.moveaxis(resized, 1, -1), _BACKBONE_BATCH_SIZE)


def motion_features(layers: Layers, packed: PackedSequences) -> np.ndarray:
    """Compute 256 features per frame using two temporal convolutions."""
    x = packed.vectors.astype(layers.dtype, copy=False)
    for layer in head_shapes("tconv"):
        x = layers.time_conv(x, packed.lengths, layer)
    return x


def pool_sequences(layers: Layers, head: str, packed: PackedSequences) -> np.ndarray:
    """Reduce each sequence to one vector: its mean, its mean motion features, or the final LSTM hidden state."""
    vectors = packed.vectors.astype(layers.dtype, copy=False)
    if head == "lstm":
        return layers.lstm(vectors, packed.lengths)[0]
    if head == "tconv":
        vectors = motion_features(layers, packed._replace(vectors=vectors))
    return layers.sequence_sums(
        layers.scale(vectors, packed.shares[:, None]), packed.lengths
    )


def image_logits(layers: Layers, model: str, pixels: np.ndarray) -> np.ndarray:
    """Compute logits using the image classifier with layers ``<model>.conv`` and ``<model>.out``."""
    pooled = layers.image_conv(
        pixels.reshape(-1, IMAGE_SIDE, IMAGE_SIDE, 1), f"{model}.conv", pad=0, pool=4
    )
    return layers.linear(layers.flatten(pooled), f"{model}.out")
