"""Frame selection and pixel operations. All arithmetic is exact, so output is byte-identical across machines."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from clipworks.kernels.containers import Video

# ITU-R BT.601 luma weights of blue, green and red, in thousandths.
_LUMA_WEIGHTS = (114, 587, 299)
_STORAGE_DTYPES = {"float32": np.dtype("<f4"), "uint8": np.dtype("u1")}


def trim_frame_indices(
    video: Video | None, start: int | None, end: int | None
) -> np.ndarray:
    """Return the indices t of readable frames with ``start <= t < min(end, declared frames - 1)``.

    Indices are 0-based and the last declared frame is always excluded: range 1..40 of a 40-frame video
    gives frames 1 to 38. The result is empty if the video or either bound is None.
    """
    if video is None or start is None or end is None:
        return np.arange(0)
    return video.readable(max(start, 0), min(end, video.declared_frames - 1))


def sample(frame_indices: np.ndarray, n_samples: int) -> np.ndarray:
    """Sample evenly from the first to the last frame, or pad with the last frame if there are too few."""
    positions = np.arange(n_samples)
    if len(frame_indices) < n_samples:
        return frame_indices[np.minimum(positions, len(frame_indices) - 1)]
    return frame_indices[positions * (len(frame_indices) - 1) // max(n_samples - 1, 1)]


def clamp_crop_window(
    window: Sequence[int], video: Video
) -> tuple[slice, slice, slice] | None:
    """Clamp an expanded bounding box to the frame size and return its frame-stack slices, or None if empty."""
    x1, y1, x2, y2 = window
    x2 = min(x2, video.width)
    y2 = min(y2, video.height)
    return np.s_[:, y1:y2, x1:x2] if x1 < x2 and y1 < y2 else None


def to_gray(frames: np.ndarray) -> np.ndarray:
    """Convert channels-last BGR frames to 8-bit grayscale."""
    scaled_luma = sum(
        frames[..., c].astype(np.uint32) * weight
        for c, weight in enumerate(_LUMA_WEIGHTS)
    )
    return ((scaled_luma + 500) // 1000).astype(np.uint8)


@lru_cache(maxsize=256)
def _interpolation_weights(source: int, target: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source indices used along one axis, and their weights in units of ``1 / (2 * target)``."""
    scale = 2 * target
    centres = np.clip(
        (2 * np.arange(target) + 1) * source - target, 0, (source - 1) * scale
    )
    weights = np.maximum(
        0, scale - np.abs(centres[:, None] - np.arange(source) * scale)
    )
    used_indices = np.flatnonzero(weights.any(axis=0))
    exact_dtype = np.float32 if 256 * scale**2 <= 2**24 else np.float64
    return used_indices, weights[:, used_indices].astype(exact_dtype)


def resize(gray: np.ndarray, size: int) -> np.ndarray:
    """Resize grayscale frames to a square with bilinear interpolation, half-pixel centres and half-up rounding.

    Weights are integers stored as floats, which makes the two matrix products fast and exact.
    """
    rows, row_weights = _interpolation_weights(gray.shape[1], size)
    columns, column_weights = _interpolation_weights(gray.shape[2], size)
    horizontal_pass = (
        gray.take(rows, 1).take(columns, 2).reshape(-1, len(columns)) @ column_weights.T
    )
    resized = row_weights @ horizontal_pass.reshape(len(gray), len(rows), size)
    resized += 2 * size**2
    resized /= 4 * size**2
    return resized.astype(np.uint8)


def checksums(stack: np.ndarray) -> np.ndarray:
    """Return each item's checksum: the 64-bit sum of its values weighted by their 1-based positions.

    Checksums are stored alongside the pixels so tables can be compared and audited without reading pixel data.
    """
    flat = stack.reshape(len(stack), -1)
    return np.einsum("ij,j->i", flat, np.arange(1, flat.shape[1] + 1))


def load_tensor(
    shape: Sequence[int | None] | None, data: bytes | None, dtype: str = "float32"
) -> np.ndarray | None:
    """Deserialize a stored clip to float32 frames, or return None if its shape, dtype or byte length is invalid.

    8-bit clips, which take a quarter of the space, are scaled to [0, 1].
    """
    storage_dtype = _STORAGE_DTYPES.get(dtype)
    if storage_dtype is None or data is None or shape is None or len(shape) != 3:
        return None
    if (
        not all(n and n > 0 for n in shape)
        or len(data) != math.prod(shape) * storage_dtype.itemsize
    ):
        return None
    values = np.frombuffer(data, storage_dtype).reshape(shape)
    return normalize(values) if dtype == "uint8" else values


def normalize(gray: np.ndarray) -> np.ndarray:
    return gray / np.float32(255)
