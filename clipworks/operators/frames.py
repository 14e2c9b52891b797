"""Operators that explode videos into one row per frame.

Frames are selected, cropped and converted in the task that decodes their video, so pixels are never
shuffled. Frame rows have the ``status`` 'ok'. A video that yields no frames produces a single row
whose ``status`` gives the reason.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import Record, map_records, repartition_small_scan
from clipworks.functions.boxes import MARGIN_PERCENT, grow_box
from clipworks.kernels import pixels
from clipworks.kernels.containers import Video, lacks_codec, open_video
from clipworks.operators.clips import FRAME_SIZE, FRAMES_PER_CLIP
from clipworks.operators.joins import attach_media
from clipworks.sources.media import read_video, select_video_columns

_FRAME_SCHEMA = "t int, height int, width int, channels int, pixels binary, checksum bigint, status string"


def _iter_frame_records(indices: np.ndarray, frames: np.ndarray) -> Iterator[Record]:
    _, height, width, channels = frames.shape
    common_fields = {
        "height": height,
        "width": width,
        "channels": channels,
        "status": "ok",
    }
    for t, frame, checksum in zip(
        indices.tolist(), frames, pixels.checksums(frames).tolist()
    ):
        yield {"t": t, "pixels": frame.tobytes(), "checksum": checksum, **common_fields}


def _explode_frames(
    videos: DataFrame,
    generate_rows: Callable[[Video, Record], Iterator[Record]],
    *extra_fields: str,
) -> DataFrame:
    def explode_video(record: Record) -> Iterator[Record]:
        video = open_video(content := read_video(record))
        rows = generate_rows(video, record) if video else iter(())
        yield next(
            rows, {"status": "no_codec" if lacks_codec(content) else "no_frames"}
        )
        yield from rows

    return map_records(
        videos,
        explode_video,
        ", ".join([*extra_fields, _FRAME_SCHEMA]),
        carry=["video_id"],
    )


def decode_frames(videos: DataFrame) -> DataFrame:
    """Decode every readable frame to BGR bytes, with ``t`` as the zero-based frame index."""

    def decode(video: Video, _: Record) -> Iterator[Record]:
        for indices, frames in video.frames():
            yield from _iter_frame_records(indices, frames)

    return _explode_frames(repartition_small_scan(select_video_columns(videos)), decode)


def resize_gray_frames(videos: DataFrame, size: int = FRAME_SIZE) -> DataFrame:
    """Convert every readable frame to grayscale and resize it to a square. ``gray_checksum`` precedes resizing."""

    def resize(video: Video, _: Record) -> Iterator[Record]:
        for indices, frames in video.frames():
            gray = pixels.to_gray(frames)
            rows = _iter_frame_records(indices, pixels.resize(gray, size)[..., None])
            yield from (
                row | {"gray_checksum": checksum}
                for row, checksum in zip(rows, pixels.checksums(gray).tolist())
            )

    return _explode_frames(
        repartition_small_scan(select_video_columns(videos)),
        resize,
        "gray_checksum bigint",
    )


def _join_frame_ranges(entries: DataFrame, videos: DataFrame) -> DataFrame:
    return attach_media(
        entries.select("video_id", "start_frame", "end_frame"),
        select_video_columns(videos),
        "video_id",
    )


def trim_frames(entries: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the frames of each indexed video with ``start_frame <= t < min(end_frame, declared frames - 1)``."""

    def trim(video: Video, record: Record) -> Iterator[Record]:
        for indices, frames in video.frames(
            pixels.trim_frame_indices(video, record["start_frame"], record["end_frame"])
        ):
            yield from _iter_frame_records(indices, frames)

    return _explode_frames(_join_frame_ranges(entries, videos), trim)


def summarize_trimming(trimmed: DataFrame, n_slots: int = FRAMES_PER_CLIP) -> DataFrame:
    """Summarize ``trim_frames`` per video: the frames kept, and whether its clip is rejected, padded or downsampled."""
    frame_stats = trimmed.groupBy("video_id").agg(
        F.expr("int(count(t)) AS n_kept"),
        F.expr("min(t) AS first_t"),
        F.expr("max(t) AS last_t"),
    )
    fit_expr = f"""CASE WHEN n_kept = 0 THEN 'rejected'
                   WHEN n_kept < {n_slots} THEN 'padded'
                   WHEN n_kept = {n_slots} THEN 'exact'
                   ELSE 'thinned' END AS fit"""
    return frame_stats.selectExpr("*", fit_expr)


def sample_frames(
    entries: DataFrame, videos: DataFrame, n_slots: int = FRAMES_PER_CLIP
) -> DataFrame:
    """Sample evenly spaced frames from each trimmed video, one per ``slot``. ``padded`` slots repeat the last frame."""

    def sample(video: Video, record: Record) -> Iterator[Record]:
        indices = pixels.trim_frame_indices(
            video, record["start_frame"], record["end_frame"]
        )
        if len(indices):
            rows = (
                row
                for chunk in video.frames(pixels.sample(indices, n_slots))
                for row in _iter_frame_records(*chunk)
            )
            yield from (
                row | {"slot": slot, "padded": slot >= len(indices)}
                for slot, row in enumerate(rows)
            )

    return _explode_frames(
        _join_frame_ranges(entries, videos), sample, "slot int", "padded boolean"
    )


def crop_frames(
    boxes: DataFrame, videos: DataFrame, margin_percent: int = MARGIN_PERCENT
) -> DataFrame:
    """Crop every readable frame to its video's ``bbox`` plus the margin. ``boxes`` must have one row per video."""

    def crop(video: Video, record: Record) -> Iterator[Record]:
        if record["window"] is None:
            yield {"status": "no_box"}
        elif (window := pixels.clamp_crop_window(record["window"], video)) is None:
            yield {"status": "empty_crop"}
        else:
            for indices, frames in video.frames():
                yield from _iter_frame_records(indices, frames[window])

    windows = boxes.select(
        "video_id", grow_box(F.col("bbox"), margin_percent).alias("window")
    )
    requests = videos.select("video_id").join(windows, "video_id", "left")
    return _explode_frames(
        attach_media(requests, select_video_columns(videos), "video_id"), crop
    )
