"""Naive reference implementations of the media and model computations. They share no code with the library."""

import math
import struct
import zlib
from collections import defaultdict
from fractions import Fraction
from functools import cache
from types import SimpleNamespace

import numpy as np

from tests.support import read_rows

SUBSETS = ("train", "val", "test")


def pad_video_id(video_id):
    return None if video_id is None else video_id.rjust(5, "0")


def parse_action(entry):
    return [*(entry["action"] or []), None, None, None][:3]


def get_clip_path(entry):
    return (
        None
        if entry["subset"] is None
        else f"clips/{entry['subset']}/{entry['video_id']}.pt"
    )


def find_common_classes(entries):
    class_sets = [
        {parse_action(entry)[0] for entry in entries if entry["subset"] == subset}
        for subset in SUBSETS
    ]
    return sorted(set.intersection(*class_sets) - {None})


def is_complete_bbox(bbox):
    return bbox is not None and len(bbox) == 4 and None not in bbox


def read_instances(data_dir):
    entries = sorted(
        read_rows(data_dir, "annotations"), key=lambda entry: entry["entry_no"]
    )
    return [
        {**item, "entry_no": entry["entry_no"], "pos": pos, "gloss": entry["gloss"]}
        for entry in entries
        for pos, item in enumerate(entry["instances"] or [])
        if item is not None
    ]


def get_latest_bboxes(data_dir):
    return {
        item["video_id"]: item["bbox"]
        for item in read_instances(data_dir)
        if is_complete_bbox(item["bbox"])
    }


def decode(content):
    if len(content) < 12 or content[:4] != b"RVID":
        return None
    fps, declared_frames, height, width = struct.unpack("<4H", content[4:12])
    if height == 0 or width == 0:
        return None
    try:
        raw = zlib.decompress(content[12:])
    except zlib.error:
        raw = b""
    n_frames = len(raw) // (height * width * 3)
    frames = np.frombuffer(raw[: n_frames * height * width * 3], np.uint8).reshape(
        n_frames, height, width, 3
    )
    return SimpleNamespace(
        fps=fps, declared=declared_frames, height=height, width=width, frames=frames
    )


@cache
def videos(data_dir):
    return {
        row["video_id"]: decode(row["content"]) for row in read_rows(data_dir, "videos")
    }


def verdict(videos_by_id, video_id):
    if video_id not in videos_by_id:
        return "File not found"
    video = videos_by_id[video_id]
    if video is None:
        return "Cannot open video"
    if len(video.frames) == 0:
        return "Cannot read frames"
    return "Invalid video properties" if video.fps == 0 or video.declared == 0 else None


def checksum(values):
    return (values.ravel() * np.arange(1, values.size + 1)).sum().item()


def to_grayscale(frame):
    blue, green, red = np.moveaxis(frame.astype(int), -1, 0)
    return (114 * blue + 587 * green + 299 * red + 500) // 1000


@cache
def _interpolation_taps(source, target):
    half, taps = Fraction(1, 2), []
    for i in range(target):
        position = min(max((i + half) * source / target - half, 0), source - 1)
        taps.append(
            (math.floor(position), math.ceil(position), int(position % 1 * 2 * target))
        )
    return np.array(taps).T


def resize(frame, size=112):
    for _ in range(2):
        low, high, weight = _interpolation_taps(frame.shape[1], size)
        frame = (frame[:, low] * (2 * size - weight) + frame[:, high] * weight).T
    return (frame + 2 * size**2) // (4 * size**2)


def get_trimmed_frame_indices(video, entry):
    _, start, end = parse_action(entry)
    if video is None or start is None or end is None:
        return []
    return [
        t for t in range(len(video.frames)) if start <= t < min(end, video.declared - 1)
    ]


def sample_frame_indices(indices, n_slots=32):
    if len(indices) < n_slots:
        return indices + indices[-1:] * (n_slots - len(indices))
    return [
        indices[slot * (len(indices) - 1) // (n_slots - 1)] for slot in range(n_slots)
    ]


def get_crop_window(bbox, video):
    x1, y1, x2, y2 = bbox
    dx = math.trunc(Fraction(x2 - x1, 20))
    dy = math.trunc(Fraction(y2 - y1, 20))
    return (
        max(0, x1 - dx),
        max(0, y1 - dy),
        min(video.width, x2 + dx),
        min(video.height, y2 + dy),
    )


@cache
def clips(data_dir):
    """Return (index entry, status, trimmed frame count, grayscale clip) for each indexed video that has a file."""
    bboxes, results = get_latest_bboxes(data_dir), []
    for entry in read_rows(data_dir, "clip_index"):
        if entry["video_id"] not in videos(data_dir):
            continue
        video, bbox = videos(data_dir)[entry["video_id"]], bboxes.get(entry["video_id"])
        indices = get_trimmed_frame_indices(video, entry)
        if bbox is None or not indices:
            results.append(
                (entry, "no_box" if bbox is None else "no_frames", None, None)
            )
            continue
        x1, y1, x2, y2 = get_crop_window(bbox, video)
        if x2 <= x1 or y2 <= y1:
            results.append((entry, "empty_crop", None, None))
        else:
            clip = np.array(
                [
                    resize(to_grayscale(video.frames[t, y1:y2, x1:x2]))
                    for t in sample_frame_indices(indices)
                ]
            )
            results.append((entry, "ok", len(indices), clip))
    return results


def decode_tensor(row):
    shape, data = row["shape"], row["data"]
    if shape is None or len(shape) != 3 or None in shape or min(shape) < 1:
        return None
    if data is None or len(data) != 4 * math.prod(shape):
        return None
    return np.frombuffer(data, "<f4").reshape(shape).astype(float)


@cache
def sound_clips(data_dir):
    clips_by_path = {
        row["path"]: decode_tensor(row) for row in read_rows(data_dir, "stored_clips")
    }
    return {
        path: clip
        for path, clip in clips_by_path.items()
        if clip is not None and np.isfinite(clip).all()
    }


def is_valid_vector(values, length):
    return (
        values is not None
        and len(values) == length
        and None not in values
        and np.isfinite(values).all()
    )


@cache
def sequences(data_dir):
    """Return the sorted frame indices and valid feature vectors of each video."""
    features = defaultdict(dict)
    for row in read_rows(data_dir, "frame_features"):
        if is_valid_vector(row["features"], 128):
            features[row["video_id"]][row["t"]] = row["features"]
    return {
        video_id: (sorted(by_t), np.array([by_t[t] for t in sorted(by_t)]))
        for video_id, by_t in features.items()
    }


def rows_to_weights(rows):
    return {row["name"]: np.reshape(row["weights"], row["shape"]) for row in rows}


@cache
def weights(data_dir):
    return rows_to_weights(read_rows(data_dir, "model_weights"))


def linear(w, layer, x):
    return w[f"{layer}.w"] @ x + w[f"{layer}.b"]


def softmax(logits):
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def cross_entropy(logits, label):
    return float(np.logaddexp.reduce(logits) - logits[label])


def convolve(w, layer, feature_maps):
    height = feature_maps.shape[1] - 2
    width = feature_maps.shape[2] - 2
    tap_outputs = (
        np.tensordot(
            w[f"{layer}.w"][:, :, i, j],
            feature_maps[:, i : i + height, j : j + width],
            1,
        )
        for i, j in np.ndindex(3, 3)
    )
    return sum(tap_outputs) + w[f"{layer}.b"][:, None, None]


def pooling_windows(feature_maps, size):
    """Return the pooling windows, indexed as [channel, row, column, offset within the window]."""
    n_channels = len(feature_maps)
    rows = feature_maps.shape[1] // size
    columns = feature_maps.shape[2] // size
    windows = feature_maps[:, : rows * size, : columns * size].reshape(
        n_channels, rows, size, columns, size
    )
    return windows.swapaxes(2, 3).reshape(n_channels, rows, columns, size * size)


def encode(w, frame):
    x = frame[None]
    for n in (1, 2, 3):
        x = np.maximum(
            convolve(w, f"encoder.conv{n}", np.pad(x, [(0, 0), (1, 1), (1, 1)])), 0
        )
        x = pooling_windows(x, 2).max(axis=3) if n < 3 else x
    return x.mean(axis=(1, 2))


def backbone_forward(w, frame):
    rows, columns = (
        [slice(i * n // 16, math.ceil((i + 1) * n / 16)) for i in range(16)]
        for n in frame.shape
    )
    x = np.array(
        [[[frame[row, column].mean() for column in columns] for row in rows]] * 3
    )
    for n in (1, 2, 3):
        x = np.maximum(
            convolve(w, f"backbone.conv{n}", np.pad(x, [(0, 0), (1, 1), (1, 1)])), 0
        )
    return pooling_windows(x, 2).mean(axis=3).ravel()


def pixel_logits(w, clip):
    return linear(
        w, "encoder.out", np.mean([encode(w, frame) for frame in clip], axis=0)
    )


def motion_forward(w, vectors):
    for layer in ("tconv.conv1", "tconv.conv2"):
        padded = np.pad(vectors, [(1, 1), (0, 0)])
        convolved = sum(
            padded[k : k + len(vectors)] @ w[f"{layer}.w"][:, :, k].T for k in range(3)
        )
        vectors = np.maximum(convolved + w[f"{layer}.b"], 0)
    return vectors


def recurrent_forward(w, vectors):
    h = c = np.zeros(256)
    for x in vectors:
        i, f, g, o = (linear(w, "lstm.input", x) + linear(w, "lstm.hidden", h)).reshape(
            4, 256
        )
        c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        h = np.tanh(c) / (1 + np.exp(-o))
    return h


def head_logits(w, head, vectors, out_layer=None):
    embedding = (
        recurrent_forward(w, vectors)
        if head == "lstm"
        else (motion_forward(w, vectors) if head == "tconv" else vectors).mean(0)
    )
    return linear(w, out_layer or f"{head}.out", embedding)


def image_forward_backward(w, model, pixels, label=None):
    """Return an image's logits and its loss gradients. The gradients are None if no label is given."""
    image = np.reshape(pixels, (1, 28, 28))
    windows = pooling_windows(convolve(w, f"{model}.conv", image), 4)
    hidden = np.maximum(windows.max(axis=3), 0)
    logits = linear(w, f"{model}.out", hidden.ravel())
    if label is None:
        return logits, None
    d_logits = softmax(logits) - np.eye(10)[label]
    d_pooled = (d_logits @ w[f"{model}.out.w"]).reshape(hidden.shape) * (hidden > 0)
    d_kernels = np.zeros((2, 1, 3, 3))
    for channel, row, column in np.ndindex(hidden.shape):
        i, j = divmod(windows[channel, row, column].argmax(), 4)
        d_kernels[channel] += (
            d_pooled[channel, row, column]
            * image[:, 4 * row + i :, 4 * column + j :][:, :3, :3]
        )
    gradients = {
        "conv.w": d_kernels,
        "conv.b": d_pooled.sum(axis=(1, 2)),
        "out.w": np.outer(d_logits, hidden),
        "out.b": d_logits,
    }
    return logits, {f"{model}.{name}": value for name, value in gradients.items()}


def read_image_examples(data_dir, split):
    images = sorted(
        read_rows(data_dir, "hand_images"), key=lambda image: image["image_id"]
    )
    return [
        i
        for i in images
        if i["split"] == split
        and is_valid_vector(i["pixels"], 784)
        and i["label"] in range(10)
    ]


def mean_image_gradient(w, model, images):
    gradients = [
        image_forward_backward(w, model, image["pixels"], image["label"])[1]
        for image in images
    ]
    return {
        name: np.mean([gradient[name] for gradient in gradients], axis=0)
        for name in gradients[0]
    }


def compute_metrics(predictions, clip_loss=False):
    """Return the mean loss and accuracy of (logits, label) pairs."""
    if not predictions:
        return None, None
    losses = [
        min(cross_entropy(logits, label), -math.log(1e-15) if clip_loss else math.inf)
        for logits, label in predictions
    ]
    return float(np.mean(losses)), float(
        np.mean([logits.argmax() == label for logits, label in predictions])
    )
