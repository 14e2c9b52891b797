"""Queries for validating, cleaning and exporting full-length videos."""

from __future__ import annotations

import shlex

from pyspark.sql import DataFrame, SparkSession

from clipworks.operators import videos
from clipworks.operators.manifest import flatten_annotations, normalize_ids
from clipworks.plans import transcoding, video_dataset
from clipworks.sources.deliveries import parse_exclusion_lines
from clipworks.sources.media import scan_folder
from clipworks.sources.tables import TableCollection


def scan_media(spark: SparkSession, data_dir: str, video_dir: str) -> DataFrame:
    """List the video files in a directory with their sizes, and count the manifest rows that reference each."""
    files_df = scan_folder(spark, video_dir).select("video_id", "file_name", "length")
    return videos.count_manifest_references(
        files_df, normalize_ids(TableCollection(spark, data_dir)["manifest_rows"])
    )


def verify_media(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that each video in the manifest exists, opens and is readable, reporting the first error for each."""
    tables = TableCollection(spark, data_dir)
    results_df = video_dataset.verify_media(
        tables["manifest_rows"], tables["videos"], output
    ).table("verdicts")
    return results_df.select("video_id", "ok", "error", "fps", "declared_frames")


def expand_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crop window of each annotated bounding box with a 5% margin, and flag empty windows."""
    tables = TableCollection(spark, data_dir)
    instances_df = flatten_annotations(tables["annotations"])
    return videos.compute_crop_windows(
        instances_df, videos.read_headers(tables["videos"], instances_df)
    )


def clean_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate, crop and convert each manifest video to grayscale, log failures and write the cleaned manifest."""
    tables = TableCollection(spark, data_dir)
    return video_dataset.clean_videos(
        tables["manifest_rows"], tables["videos"], output
    ).table("outcomes")


def transcode_videos(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    command: str = transcoding.FFMPEG_COMMAND,
    time_limit: float = transcoding.TIMEOUT_SECONDS,
    run: int = 1,
) -> DataFrame:
    """Run an external command on each video and bounding box in the manifest, recording errors and timeouts as outcomes."""
    tables = TableCollection(spark, data_dir)
    external_command = transcoding.ExternalCommand(
        tuple(shlex.split(command)), time_limit
    )
    version = transcoding.transcode_videos(
        tables["manifest_rows"], tables["videos"], external_command, output, run
    )
    return version.table("outcomes").select(
        "run", "row_no", "video_id", "ok", "error", "n_bytes"
    )


def export_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the train and test videos to one directory per split, with label files and a dataset descriptor."""
    tables = TableCollection(spark, data_dir)
    version = video_dataset.export_dataset(
        tables["manifest_rows"], tables["videos"], tables["vocabulary"], output
    )
    return version.table("rows").select(
        "row_no", "split", "video_id", "path", "code", "line", "line_no"
    )


def annotations_to_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the manifest, clean the videos and export them as a resumable pipeline, returning row counts per stage."""
    tables = TableCollection(spark, data_dir)
    inputs = (
        tables["annotations"],
        parse_exclusion_lines(tables["inbox_files"]),
        tables["vocabulary"],
        tables["videos"],
    )
    return video_dataset.annotations_to_dataset(*inputs, output).table("kept")
