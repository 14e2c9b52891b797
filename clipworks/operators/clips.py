"""Conversion of videos of any length and resolution into fixed-size grayscale training clips."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import Record, map_records
from clipworks.functions.boxes import MARGIN_PERCENT, grow_box
from clipworks.kernels import pixels
from clipworks.kernels.containers import lacks_codec, open_video
from clipworks.operators.index import build_clip_entries
from clipworks.sources.media import read_video

FRAMES_PER_CLIP = 32
FRAME_SIZE = 112
STATUSES = ("ok", "no_box", "no_codec", "no_frames", "empty_crop")
# Partition columns used when writing prepared clips.
CLIP_PARTITION_COLUMNS = ("status", "part")


@dataclass(frozen=True)
class ClipFormat:
    n_frames: int = FRAMES_PER_CLIP
    size: int = FRAME_SIZE
    margin_percent: int = MARGIN_PERCENT

    @property
    def shape(self) -> tuple[int, int, int]:
        return self.n_frames, self.size, self.size


DEFAULT_CLIP_FORMAT = ClipFormat()


class Cut(NamedTuple):
    """Clip extraction result: a status and, on success, the frame count after trimming and the 8-bit frames."""

    status: str
    n_kept: int | None = None
    gray: np.ndarray | None = None


def build_clip_requests(
    index: DataFrame, boxes: DataFrame, clip_format: ClipFormat = DEFAULT_CLIP_FORMAT
) -> DataFrame:
    """Add the ``bbox`` from ``get_latest_boxes`` and the crop ``window`` to each index entry; null if it has no box."""
    windows = boxes.withColumn(
        "window", grow_box(F.col("bbox"), clip_format.margin_percent)
    )
    return build_clip_entries(index).join(windows, "video_id", "left")


def extract_clip(record: Record, clip_format: ClipFormat) -> Cut:
    """Trim, sample, crop, grayscale and resize the video of one request. Only sampled frames are converted."""
    if record["row_no"] is None:
        return Cut("not_indexed")
    if record["window"] is None:
        return Cut("no_box")
    if lacks_codec(content := read_video(record)):
        return Cut("no_codec")
    video = open_video(content)
    frame_indices = pixels.trim_frame_indices(
        video, record["start_frame"], record["end_frame"]
    )
    if not len(frame_indices):
        return Cut("no_frames")
    window = pixels.clamp_crop_window(record["window"], video)
    if window is None:
        return Cut("empty_crop")
    chunks = video.frames(pixels.sample(frame_indices, clip_format.n_frames))
    gray = np.concatenate(
        [
            pixels.resize(pixels.to_gray(frames[window]), clip_format.size)
            for _, frames in chunks
        ]
    )
    if gray.shape != clip_format.shape:
        raise ValueError(
            f"Clip {record['video_id']} has shape {gray.shape}, not {clip_format.shape}."
        )
    return Cut("ok", len(frame_indices), gray)


def prepare_clips(
    requests: DataFrame, clip_format: ClipFormat = DEFAULT_CLIP_FORMAT
) -> DataFrame:
    """Return a status and, if it is 'ok', a clip for each row of ``build_clip_requests`` joined to its video.

    A clip and its status share a row, so neither can be written without the other. Clips are stored
    as 8-bit grayscale and load as float32 in [0, 1]. ``part`` is the subset for successful clips
    whose subset is a safe directory name, and 'other' otherwise.
    """

    def prepare_clip(record: Record) -> Iterator[Record]:
        status, n_kept, gray = extract_clip(record, clip_format)
        if gray is None:
            yield {"status": status}
        else:
            tensor_fields = {
                "shape": gray.shape,
                "dtype": "uint8",
                "data": gray.tobytes(),
            }
            yield {
                "status": status,
                "n_kept": n_kept,
                "checksum": pixels.checksums(gray[None])[0],
                **tensor_fields,
            }

    prepared = map_records(
        requests,
        prepare_clip,
        "status string, n_kept int, checksum bigint, shape array<int>, dtype string, data binary",
        carry=[
            name
            for name in requests.columns
            if name not in ("content", "location", "window")
        ],
    )
    partition_expr = r"IF(status = 'ok' AND subset RLIKE r'\A[\w-]{1,64}\z', subset, 'other') AS part"
    return prepared.selectExpr("*", partition_expr)


def as_clip_table(prepared: DataFrame) -> DataFrame:
    """Convert the successful rows of ``prepare_clips`` to a clip table for validation, embedding or training."""
    successes = prepared.filter("status = 'ok' AND tensor_path IS NOT NULL")
    return successes.selectExpr("tensor_path AS path", "shape", "dtype", "data")
