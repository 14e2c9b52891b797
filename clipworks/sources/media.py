"""Readers for videos and clips.

A *video table* has ``video_id`` and either the file's ``content`` or its ``location``. With
locations, joins shuffle only paths, and the decoding task reads each file by byte range. Clip
preparation jobs also accept the addressed video tables defined in ``ledger``.

A *clip table* has ``path``, ``shape``, ``data`` and, unless the data is float32, ``dtype``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks import storage
from clipworks.arrow import Record, map_records
from clipworks.functions.ids import VIDEO_SUFFIX
from clipworks.kernels.containers import Content
from clipworks.kernels.pixels import load_tensor
from clipworks.operators.joins import join_lookup
from clipworks.session import configure_for_large_rows
from clipworks.sources.listing import Lister, list_files
from clipworks.workspace import materialize


def list_video_files(
    spark: SparkSession,
    folder: str,
    suffix: str = VIDEO_SUFFIX,
    lister: Lister | None = None,
) -> DataFrame:
    """List ``folder`` recursively as ``video_id, file_name, length, modified_at, location, shadowed``.

    If a file name appears in several directories, the latest file is used, with ties broken by the
    location that sorts last. The other files are marked ``shadowed``.

    The listing is materialized in balanced partitions so that every step of a job sees the same files without skew.
    """
    parallelism = spark.sparkContext.defaultParallelism
    video_id = f"left(file_name, length(file_name) - {len(suffix)}) AS video_id"
    listing = list_files(spark, folder, suffix, lister).selectExpr(video_id, "*")
    latest_location = F.expr(
        "IF(count(*) > 1, max(struct(modified_at, location)).location, NULL) AS newest"
    )
    duplicates = (
        listing.groupBy("video_id").agg(latest_location).filter("newest IS NOT NULL")
    )
    flagged = join_lookup(listing, duplicates, "video_id", "left").withColumn(
        "shadowed", F.expr("(location != newest) IS TRUE")
    )
    return materialize(flagged.drop("newest").repartition(parallelism, "location"))


def scan_folder(
    spark: SparkSession,
    folder: str,
    suffix: str = VIDEO_SUFFIX,
    lister: Lister | None = None,
) -> DataFrame:
    """Return a video table with the latest file for each ID in ``list_video_files``."""
    return (
        list_video_files(spark, folder, suffix, lister)
        .filter("NOT shadowed")
        .drop("shadowed")
    )


def select_video_columns(videos: DataFrame) -> DataFrame:
    """Select ``video_id`` and the column needed to read the video."""
    configure_for_large_rows(videos.sparkSession)
    return videos.select(
        "video_id",
        next(x for x in ("content", "address", "location") if x in videos.columns),
    )


def read_video(record: Record) -> Content | None:
    """Return the content of a video table row, or None if its file is missing. Files are read lazily when sliced."""
    if "content" in record:
        return record["content"]
    try:
        return storage.RandomAccessFile(record["location"])
    except FileNotFoundError:
        return None


def with_content(files: DataFrame) -> DataFrame:
    """Read the files listed by ``scan_folder`` into rows of ``video_id, modified_at, content``."""

    def load_content(record: Record) -> list[Record]:
        return [
            {} if (content := read_video(record)) is None else {"content": content[:]}
        ]

    return map_records(
        files, load_content, "content binary", ["video_id", "modified_at"]
    )


def select_clip_columns(clips: DataFrame) -> DataFrame:
    """Select ``path`` and the columns required by ``decode_clip``."""
    configure_for_large_rows(clips.sparkSession)
    return clips.selectExpr(
        "path",
        "shape",
        "data",
        "dtype" if "dtype" in clips.columns else "'float32' AS dtype",
    )


def decode_clip(record: Record) -> np.ndarray | None:
    """Decode a clip table row into float32 frames. Return None if it is incomplete or has non-finite values."""
    clip = load_tensor(record["shape"], record["data"], record["dtype"])
    return clip if clip is not None and np.isfinite(clip).all() else None
