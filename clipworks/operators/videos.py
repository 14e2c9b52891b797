"""Validate full-length videos and crop them to the exact bounding box of a manifest row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import Record, map_records, get_task_count
from clipworks.functions.boxes import (
    MARGIN_PERCENT,
    fits_frame,
    grow_box,
    is_whole_box,
    parse_box,
)
from clipworks.kernels import pixels
from clipworks.kernels.containers import (
    RAW_HEADER,
    RAW_MAGIC,
    EncodingError,
    Video,
    lacks_codec,
    open_video,
)
from clipworks.operators.joins import attach_media, join_lookup
from clipworks.sinks.files import write_video
from clipworks.sources.media import read_video, select_video_columns
from clipworks.workspace import materialize

# Video rejection reasons, in the order they are checked.
_VIDEO_ERROR_SQL = """
    CASE WHEN length IS NULL THEN 'File not found'
         WHEN lacks_codec THEN 'Codec not installed'
         WHEN fps IS NULL THEN 'Cannot open video'
         WHEN n_readable = 0 THEN 'Cannot read frames'
         WHEN fps = 0 OR declared_frames = 0 THEN 'Invalid video properties' END
"""
_HEADER_SCHEMA = "fps int, declared_frames int, height int, width int"
_BOXES_PER_DECODE = 1024


def _header_to_record(video: Video) -> Record:
    return {
        "fps": video.fps,
        "declared_frames": video.declared_frames,
        "height": video.height,
        "width": video.width,
    }


def read_headers(videos: DataFrame, video_ids: DataFrame) -> DataFrame:
    """Read the frame rate, declared frame count and frame size of each video in ``video_ids`` that can be opened.

    Files in the raw container format are truncated to their header in the scan stage.
    """

    def read_header(record: Record) -> Iterator[Record]:
        if video := open_video(read_video(record)):
            yield _header_to_record(video)

    if "content" in videos.columns:
        is_raw = F.substring("content", 1, len(RAW_MAGIC)) == RAW_MAGIC
        header = F.when(is_raw, F.substring("content", 1, RAW_HEADER.size)).otherwise(
            F.col("content")
        )
        videos = videos.withColumn("content", header)
    return map_records(
        filter_listed_videos(video_ids, videos),
        read_header,
        _HEADER_SCHEMA,
        carry=["video_id"],
    )


def filter_listed_videos(manifest: DataFrame, videos: DataFrame) -> DataFrame:
    """Filter the video table to the videos listed in the manifest, distributed across the available cores."""
    return attach_media(
        manifest.select("video_id").distinct(), select_video_columns(videos), "video_id"
    )


def probe_videos(
    videos: DataFrame, *, keep_media: bool = False, count_frames: bool = False
) -> DataFrame:
    """Return each file's ``length``, ``n_readable`` and, if it can be opened, its header fields.

    Counting stops at the first readable frame unless ``count_frames`` is set. With ``keep_media``,
    the result retains the video table's columns.
    """

    def probe(record: Record) -> Iterator[Record]:
        content = read_video(record)
        info = {
            "length": None if content is None else len(content),
            "lacks_codec": lacks_codec(content),
        }
        if video := open_video(content):
            info |= _header_to_record(video) | {
                "n_readable": (
                    video.n_readable if count_frames else len(video.readable(stop=1))
                )
            }
        yield {"n_readable": 0} | info

    videos = select_video_columns(videos)
    passthrough = videos.columns if keep_media else ["video_id"]
    return map_records(
        videos,
        probe,
        f"length bigint, lacks_codec boolean, n_readable int, {_HEADER_SCHEMA}",
        passthrough,
    )


def with_validation_result(probed: DataFrame) -> DataFrame:
    """Add each probed video's first validation ``error``, and an ``ok`` flag that is true if there is none."""
    return probed.selectExpr("*", f"{_VIDEO_ERROR_SQL} AS error").selectExpr(
        "*", "error IS NULL AS ok"
    )


def verify_listed_videos(manifest: DataFrame, probed: DataFrame) -> DataFrame:
    """Return the validation result for each distinct video in the manifest."""
    video_ids = manifest.filter("video_id IS NOT NULL").select("video_id").distinct()
    return with_validation_result(video_ids.join(probed, "video_id", "left"))


def count_manifest_references(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``n_manifest_rows``, the number of manifest rows that reference each file."""
    reference_counts = manifest.groupBy("video_id").agg(
        F.count("*").alias("n_manifest_rows")
    )
    return files.join(reference_counts, "video_id", "left").fillna(
        {"n_manifest_rows": 0}
    )


def compute_crop_windows(
    instances: DataFrame, headers: DataFrame, margin_percent: int = MARGIN_PERCENT
) -> DataFrame:
    """Compute a crop window for each complete box by expanding it by the margin and clamping it to the frame."""
    expanded = instances.filter(is_whole_box("bbox")).withColumn(
        "grown", grow_box(F.col("bbox"), margin_percent)
    )
    clamped = join_lookup(expanded, headers, "video_id").selectExpr(
        "*",
        "grown[0] AS cx1",
        "grown[1] AS cy1",
        "least(grown[2], width) AS cx2",
        "least(grown[3], height) AS cy2",
    )
    edges = [
        f"try_cast({edge} AS INT) AS {edge}" for edge in ("cx1", "cy1", "cx2", "cy2")
    ]
    return clamped.selectExpr(
        "entry_no", "pos", "video_id", *edges, "cx2 <= cx1 OR cy2 <= cy1 AS is_empty"
    )


def validate_manifest_rows(manifest: DataFrame, probed: DataFrame) -> DataFrame:
    """Return each manifest row's first video or box ``error``, and the parsed ``box`` if the video is valid."""
    verified = with_validation_result(
        join_lookup(
            manifest.select("row_no", "video_id", "bbox"), probed, "video_id", "left"
        )
    )
    # Wrap the parse in a generator so it runs once. Spark would inline a plain expression into every filter on it.
    parsed = verified.withColumn(
        "box", F.explode(F.array(F.when(F.col("ok"), parse_box(F.col("bbox")))))
    )
    error = F.coalesce(
        "error",
        F.when(F.col("box").isNull(), "Bbox parsing error"),
        F.when(~fits_frame("box", F.col("width"), F.col("height")), "Crop failed"),
    )
    return parsed.select("row_no", "video_id", "box", error.alias("error"))


def batch_boxes_by_video(df: DataFrame, videos: DataFrame, size: int) -> DataFrame:
    """Group each video's distinct boxes into batches of about ``size``, and join each batch to its video.

    ``boxes`` lists each ``box`` with its ``last_row``, latest first. ``bundle`` is the batch index out of
    ``n_bundles``, and a video's latest box is always in batch 0. The other batches are repartitioned to
    avoid skew from videos with very many boxes.
    """
    boxes = df.groupBy("video_id", "box").agg(F.max("row_no").alias("last_row"))
    n_batches = F.ceil(F.count("*") / size).alias("n_bundles")
    video_stats = boxes.groupBy("video_id").agg(
        F.max("last_row").alias("newest"), n_batches
    )
    batch_id = F.expr(
        "IF(last_row = newest, 0, pmod(xxhash64(box), n_bundles)) AS bundle"
    )
    grouped = join_lookup(boxes, video_stats, "video_id").groupBy(
        "video_id", "n_bundles", batch_id
    )
    batches = materialize(
        grouped.agg(
            F.expr("sort_array(collect_list(struct(last_row, box)), false) AS boxes")
        )
    )
    first_batches = attach_media(
        batches.filter("bundle = 0"), select_video_columns(videos), "video_id"
    )
    if (extra_batches := batches.filter("bundle > 0")).isEmpty():
        return first_batches
    extra_batches = attach_media(
        extra_batches, select_video_columns(videos), "video_id"
    )
    return first_batches.union(
        extra_batches.repartition(get_task_count(videos), "video_id", "bundle")
    )


def _crop_to_boxes(record: Record, folder: str) -> Iterator[Record]:
    """Decode a video once for a batch of boxes. Only the crop for the video's latest box is written to a file.

    A crop's checksum is linear in its pixels, so it can be derived for any box from two per-pixel
    sums (plain and weighted by frame index), accumulated as frames stream to the encoder.
    """
    video, n_frames = open_video(read_video(record)), 0
    pixel_sum, weighted_sum = np.zeros((2, video.height, video.width), np.int64)
    boxes = [entry["box"] for entry in record["boxes"]]
    windows = [np.s_[..., y1:y2, x1:x2] for x1, y1, x2, y2 in boxes]

    def convert_and_accumulate(
        frame_indices: np.ndarray, frames: np.ndarray
    ) -> np.ndarray:
        nonlocal n_frames
        gray = pixels.to_gray(frames)
        pixel_sum[:] += gray.sum(axis=0, dtype=np.int64)
        weighted_sum[:] += np.einsum("t,tyx->yx", frame_indices, gray)
        n_frames += len(gray)
        return gray

    file_info = {}
    if record["bundle"] == 0:
        try:
            crops = (
                convert_and_accumulate(*chunk)[windows[0]] for chunk in video.stream()
            )
            content = video.encode_gray(crops, *pixel_sum[windows[0]].shape)
            file_info["location"] = write_video(folder, record["video_id"], content)
        except EncodingError as error:
            yield {"box": boxes[0], "encoding_error": str(error)}
            return
    else:
        for chunk in video.stream():
            convert_and_accumulate(*chunk)
    for box, window in zip(boxes, windows):
        height, width = pixel_sum[window].shape
        checksum = (
            pixels.checksums(pixel_sum[window][None])[0]
            + height * width * weighted_sum[window].sum()
        )
        yield {
            "box": box,
            "n_frames": n_frames,
            "height": height,
            "width": width,
            "checksum": checksum,
            **file_info,
        }
        file_info = {}


def crop_gray_videos(validated: DataFrame, videos: DataFrame, folder: str) -> DataFrame:
    """Crop each video in grayscale to every distinct box that passed ``validate_manifest_rows``; return crop stats.

    The crop for a video's last valid row is written to ``folder`` when the result is evaluated. Its
    output row has either the ``location`` or an ``encoding_error``. Boxes are deduplicated per video,
    so each is cropped once.
    """
    return map_records(
        batch_boxes_by_video(
            validated.filter("error IS NULL"), videos, _BOXES_PER_DECODE
        ),
        lambda record: _crop_to_boxes(record, folder),
        "box array<int>, n_frames int, height int, width int, checksum bigint, location string, encoding_error string",
        carry=["video_id"],
    )


def build_row_outcomes(validated: DataFrame, crops: DataFrame) -> DataFrame:
    """Return each manifest row's ``ok`` and ``error``, with its crop's stats if it has one.

    A video that fails to encode has no output file, so all of its rows are marked as failed.
    """
    encoding_failures = crops.filter("encoding_error IS NOT NULL").select(
        "video_id", "encoding_error"
    )
    outcomes = join_lookup(validated, encoding_failures, "video_id", "left").selectExpr(
        "row_no",
        "video_id",
        "coalesce(error, encoding_error) AS error",
        "IF(encoding_error IS NULL, box, NULL) AS box",
    )
    return join_lookup(outcomes, crops, ["video_id", "box"], "left").selectExpr(
        "row_no",
        "video_id",
        "error IS NULL AS ok",
        "error",
        "n_frames",
        "height",
        "width",
        "checksum",
    )
