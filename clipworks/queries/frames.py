"""Queries that write frame tables. The returned DataFrames omit the pixel data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipworks.operators import frames
from clipworks.operators.clips import STATUSES
from clipworks.operators.index import get_latest_boxes, unpack_action
from clipworks.sinks.versions import filter_ok, publish
from clipworks.sources.tables import TableCollection


def _publish_frames(frames_df: DataFrame, output: str | None) -> DataFrame:
    """Publish the ``frames`` table, partitioned by status.

    Frames are written to ``frames/status=ok``. Videos that produced no frames go to the other
    partitions and are counted in the report.
    """
    return publish(frames_df, output, "frames", STATUSES)


def decode_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode every video into one row per frame."""
    decoded_df = frames.decode_frames(TableCollection(spark, data_dir)["videos"])
    return filter_ok(_publish_frames(decoded_df, output)).select(
        "video_id", "t", "height", "width", "checksum"
    )


def trim_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trim each indexed video to its annotated range and report which clips will be rejected, padded or downsampled."""
    tables = TableCollection(spark, data_dir)
    trimmed_df = frames.trim_frames(
        unpack_action(tables["clip_index"]), tables["videos"]
    )
    return frames.summarize_trimming(_publish_frames(trimmed_df, output))


def sample_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample 32 evenly spaced frames from each trimmed video, padding short videos with their last frame."""
    tables = TableCollection(spark, data_dir)
    sampled_df = frames.sample_frames(
        unpack_action(tables["clip_index"]), tables["videos"]
    )
    return filter_ok(_publish_frames(sampled_df, output)).select(
        "video_id", "slot", "t", "padded", "checksum"
    )


def crop_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crop every frame of each annotated video to the signer's bounding box plus a margin."""
    tables = TableCollection(spark, data_dir)
    cropped_df = frames.crop_frames(
        get_latest_boxes(tables["annotations"], tables["videos"]), tables["videos"]
    )
    return filter_ok(_publish_frames(cropped_df, output)).select(
        "video_id", "t", "height", "width", "checksum"
    )


def resize_gray_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert every frame to grayscale and resize it to 112x112."""
    resized_df = _publish_frames(
        frames.resize_gray_frames(TableCollection(spark, data_dir)["videos"]), output
    )
    return filter_ok(resized_df).selectExpr(
        "video_id", "t", "gray_checksum", "checksum AS resized_checksum"
    )
