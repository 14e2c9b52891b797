"""Queries for preparing, validating and loading fixed-size clips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators import tensors
from clipworks.operators.clips import FRAMES_PER_CLIP
from clipworks.operators.index import (
    build_clip_entries,
    apply_box_corrections,
    get_latest_boxes,
    get_latest_index_entries,
    upsert_entries,
)
from clipworks.operators.sheets import render_sheets
from clipworks.plans import clip_dataset, refresh
from clipworks.queries.inputs import load_clip_table
from clipworks.sinks.versions import OutputFolder, filter_ok, publish
from clipworks.sources.deliveries import (
    get_accepted_rows,
    parse_annotation_instances,
    parse_index_entries,
)
from clipworks.sources.ledger import with_content_address, get_latest_video_files
from clipworks.sources.media import scan_folder
from clipworks.sources.tables import TableCollection


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = TableCollection(spark, data_dir)
    return tables["clip_index"], tables["annotations"], tables["videos"]


def prepare_clips(
    spark: SparkSession, data_dir: str, output: str | None = None, n_buckets: int = 0
) -> DataFrame:
    """Trim, sample, crop and resize each indexed video into a 32x112x112 grayscale clip, partitioned by subset."""
    clips_df = clip_dataset.prepare_clips(
        *_load_inputs(spark, data_dir), output, n_buckets=n_buckets
    ).table("clips")
    return clips_df.select("video_id", "subset", "status", "n_kept", "checksum")


def resume_clip_preparation(
    spark: SparkSession, data_dir: str, output: str, mb_per_core: float = 256.0
) -> DataFrame:
    """Prepare only the videos with no outcome in the output directory yet, and return all outcomes.

    Results are committed in batches of ``mb_per_core`` MB of video per core, so an interruption loses
    at most one batch.
    """
    tables = TableCollection(spark, data_dir)
    video_batches = tables.instalments(
        "videos", int(mb_per_core * 2**20 * spark.sparkContext.defaultParallelism)
    )
    clip_dataset.prepare_remaining_clips(
        tables["clip_index"], tables["annotations"], video_batches, output
    )
    return clip_dataset.read_published_clips(spark, output).select(
        "video_id", "subset", "status", "checksum", "run"
    )


def finalize_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop rows whose clip is missing, keep classes found in every subset, renumber them and write manifests."""
    tables = TableCollection(spark, data_dir)
    version = clip_dataset.finalize_splits(
        tables["clip_index"], tables["annotations"], tables["stored_clips"], output
    )
    return version.table("final").select(
        "video_id",
        "subset",
        "action",
        "class_id",
        "start_frame",
        "end_frame",
        "bbox",
        "tensor_path",
    )


def index_to_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None, n_buckets: int = 0
) -> DataFrame:
    """Build a label-aligned clip dataset from the clip index and raw videos, without reusing previous output."""
    final_df = clip_dataset.index_to_dataset(
        *_load_inputs(spark, data_dir), output, n_buckets=n_buckets
    ).table("final")
    return final_df.select("video_id", "subset", "old_class", "class_id", "tensor_path")


def refresh_dataset(
    spark: SparkSession, data_dir: str, output: str, video_dir: str | None = None
) -> DataFrame:
    """Incrementally update the dataset in the output directory from all deliveries, reprocessing only changes.

    Delivered index files are upserted into the index, and delivered annotations correct the bounding boxes.
    Each video uses its latest version across the collection and deliveries, or its file in ``video_dir`` if set.
    """
    tables = TableCollection(spark, data_dir)
    inbox_files_df = tables["inbox_files"]
    inbox_videos_df = None
    index_df = upsert_entries(
        tables["clip_index"],
        get_latest_index_entries(
            get_accepted_rows(parse_index_entries(inbox_files_df))
        ),
    )
    boxes_df = apply_box_corrections(
        get_latest_boxes(tables["annotations"]),
        get_accepted_rows(parse_annotation_instances(inbox_files_df)),
        inbox_files_df,
    )
    if video_dir:
        videos_df = scan_folder(spark, video_dir)
    elif "inbox_videos" in tables:
        videos_df = get_latest_video_files(
            tables["videos"], inbox_videos_df := tables["inbox_videos"]
        )
    else:
        videos_df = with_content_address(tables["videos"])
    return refresh.refresh_dataset(
        index_df, boxes_df, videos_df, output, deliveries=inbox_videos_df
    ).changes


def render_clip_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clips_dir: str | None = None,
) -> DataFrame:
    """Render all frames of each stored clip as a contact sheet, ``sheets/<path>.png``, for visual inspection."""
    clips_df = load_clip_table(TableCollection(spark, data_dir), clips_dir)
    with OutputFolder(spark, output).new_version() as version:
        report_metrics = {
            "n_rendered": F.count_if("rendered"),
            "n_unsound": F.expr("count_if(NOT rendered)"),
        }
        return version.save(
            "outcomes", render_sheets(clips_df, version.path("sheets")), report_metrics
        ).drop("location")


def check_clips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clips_dir: str | None = None,
    n_frames: int = FRAMES_PER_CLIP,
    size: int = 16,
) -> DataFrame:
    """Validate the shape and value range of every stored clip."""
    checked_df = tensors.check_clips(
        load_clip_table(TableCollection(spark, data_dir), clips_dir),
        (n_frames, size, size),
    )
    results_df = publish(checked_df, output, "verdicts", tensors.VERDICTS)
    return results_df.selectExpr(
        "path", "status AS verdict", "min_value", "max_value", "mean_value"
    )


def frame_differences(
    spark: SparkSession, data_dir: str, clips_dir: str | None = None
) -> DataFrame:
    """Compute differences between consecutive frames of each stored clip to detect frozen or padded clips."""
    return tensors.frame_differences(
        load_clip_table(TableCollection(spark, data_dir), clips_dir)
    )


def load_labelled_clips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clips_dir: str | None = None,
) -> DataFrame:
    """Load each indexed video as a three-channel clip with its label, and report clips that fail to load."""
    tables = TableCollection(spark, data_dir)
    entries_df = build_clip_entries(tables["clip_index"])
    loaded_df = tensors.load_labelled_clips(
        entries_df, load_clip_table(tables, clips_dir), keep_data=False
    )
    return filter_ok(publish(loaded_df, output, "loaded", tensors.LOAD_STATUSES))
