"""Build a dataset of cropped grayscale videos and label files from annotations and raw videos."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.functions.ids import video_file_name
from clipworks.operators import manifest as manifests
from clipworks.operators.attempts import outcome_aggregates, get_latest_video_status
from clipworks.operators.joins import attach_media
from clipworks.operators.manifest import EXPORTED_SPLITS, filter_splits, normalize_ids
from clipworks.operators.videos import (
    crop_gray_videos,
    validate_manifest_rows,
    filter_listed_videos,
    probe_videos,
    build_row_outcomes,
    verify_listed_videos,
)
from clipworks.plans.manifests import build_manifest, read_processing_manifest
from clipworks.session import run_concurrently
from clipworks.sinks.files import StagedVideos, copy_videos, write_descriptor
from clipworks.sinks.text import write_csv, write_lines
from clipworks.sinks.versions import OutputFolder, Version, fingerprint
from clipworks.sources.ledger import build_file_inventory
from clipworks.sources.media import select_video_columns
from clipworks.workspace import materialize

# Export directory, relative to the version directory. Also the prefix of the paths in the dataset descriptor.
EXPORT_ROOT = "data"


def verify_media(
    manifest: DataFrame, videos: DataFrame, output: str | None = None
) -> Version:
    """Check that each video in the manifest exists, opens and is readable, and publish the ``verdicts`` table."""
    manifest = normalize_ids(manifest)
    results_df = verify_listed_videos(
        manifest, probe_videos(filter_listed_videos(manifest, videos))
    )
    with OutputFolder(manifest.sparkSession, output).new_version() as version:
        version.save(
            "verdicts",
            results_df,
            {"n_valid": F.count_if("ok"), "n_invalid": F.expr("count_if(NOT ok)")},
        )
    return version


def clean_videos(
    manifest: DataFrame, videos: DataFrame, output: str | None = None
) -> Version:
    """Validate videos, crop them to their bounding boxes, convert them to grayscale and drop failures.

    ``manifest`` must have ``row_no``, ``video_id`` and a string ``bbox`` column. The output version
    contains the video files in ``processed_videos``, the ``manifest`` CSV, a ``failures`` CSV (if any
    row failed), and the ``probes``, ``crops`` and ``outcomes`` tables. ``outcomes`` has one row per
    manifest row.
    """
    manifest = normalize_ids(manifest)
    with OutputFolder(manifest.sparkSession, output).new_version() as version:
        validated_df = validate_manifest_rows(
            manifest,
            version.save(
                "probes", probe_videos(filter_listed_videos(manifest, videos))
            ),
        )
        crops_df = version.save(
            "crops",
            crop_gray_videos(validated_df, videos, version.path("processed_videos")),
        )

        def write_outcomes() -> None:
            outcomes_df = version.save(
                "outcomes",
                build_row_outcomes(validated_df, crops_df),
                outcome_aggregates(),
            )
            if version.report["n_failed"]:
                write_csv(
                    outcomes_df.filter("NOT ok"),
                    version.path("failures"),
                    ["row_no"],
                    columns=["video_id", "error"],
                )

        cleaned_df = manifests.keep_videos(manifest, processed_videos(version))
        _, n_kept = run_concurrently(
            version.spark,
            write_outcomes,
            lambda: write_csv(cleaned_df, version.path("manifest"), ["row_no"]),
        )
        version.report["n_removed"] = version.report["n_total"] - n_kept
    return version


def processed_videos(cleaned_version: Version) -> DataFrame:
    """Return the files written by ``clean_videos`` as a video table."""
    return (
        cleaned_version.table("crops")
        .filter("location IS NOT NULL")
        .select("video_id", "location")
    )


def export_dataset(
    manifest: DataFrame,
    videos: DataFrame,
    vocabulary: DataFrame,
    output: str | None = None,
    splits: Sequence[str] = EXPORTED_SPLITS,
) -> Version:
    """Lay out ``data/videos/<split>``, ``data/labels/split=<split>`` and ``data/dataset.yaml``.

    The table ``rows`` has each exported manifest row with its path and label line, and ``files``
    lists the copies. The report counts the copied, missing and unlabelled rows of each split.
    """
    listed_df = normalize_ids(filter_splits(manifest, splits)).select(
        "row_no", "split", "video_id", "gloss"
    )
    encoded_df = materialize(
        manifests.with_first_code(manifests.keep_videos(listed_df, videos), vocabulary)
    )
    path_col = F.concat_ws(
        "/", F.lit(f"{EXPORT_ROOT}/videos"), "split", video_file_name()
    )
    with OutputFolder(manifest.sparkSession, output).new_version() as version:

        def export_videos() -> None:
            video_splits_df = encoded_df.select("video_id", "split").distinct()
            media_df = attach_media(
                video_splits_df, select_video_columns(videos), "video_id"
            )
            version.save(
                "files",
                copy_videos(
                    media_df, version.path(f"{EXPORT_ROOT}/videos"), folder_per="split"
                ),
            )

        def export_labels() -> None:
            labels_df = version.save(
                "rows",
                manifests.with_label_lines(encoded_df).withColumn("path", path_col),
            )
            write_lines(
                labels_df.filter("line IS NOT NULL"),
                version.path(f"{EXPORT_ROOT}/labels"),
            )

        def export_descriptor() -> None:
            write_descriptor(
                vocabulary,
                version.path(f"{EXPORT_ROOT}/dataset.yaml"),
                EXPORT_ROOT,
                splits,
            )

        def report_split_counts() -> None:
            stage_dfs = {
                "listed": listed_df,
                "copied": encoded_df,
                "unlabelled": encoded_df.filter("code IS NULL"),
            }
            for row in count_per_split(stage_dfs, splits).collect():
                counts = {
                    "copied": row.copied,
                    "missing": row.listed - row.copied,
                    "unlabelled": row.unlabelled,
                }
                version.report[row["split"]] = counts

        run_concurrently(
            version.spark,
            export_videos,
            export_labels,
            export_descriptor,
            report_split_counts,
        )
    return version


def count_per_split(
    stage_dfs: dict[str, DataFrame], splits: Sequence[str]
) -> DataFrame:
    """Return one row per split, including empty splits, with a row count column for each named DataFrame."""
    spark = next(iter(stage_dfs.values())).sparkSession
    all_splits_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(splits))).alias("split"), F.lit("")
    )
    tagged_dfs = [
        filter_splits(df, splits).select("split", F.lit(name).alias("stage"))
        for name, df in stage_dfs.items()
    ]
    count_exprs = [F.count_if(F.col("stage") == name).alias(name) for name in stage_dfs]
    return (
        reduce(DataFrame.union, [*tagged_dfs, all_splits_df])
        .groupBy("split")
        .agg(*count_exprs)
    )


def annotations_to_dataset(
    annotations: DataFrame,
    exclusions: DataFrame,
    vocabulary: DataFrame,
    videos: DataFrame,
    output: str | None = None,
) -> Version:
    """Run ``build_manifest``, ``clean_videos`` and ``export_dataset`` as a resumable pipeline.

    Each stage reads the previous stage's output. They write to the ``built``, ``cleaned`` and
    ``exported`` directories, and the ``kept`` table counts the rows remaining after each stage.
    Rerunning after an interruption skips completed stages whose inputs are unchanged. Changes to
    videos are detected by file size and modification time.
    """
    with OutputFolder(annotations.sparkSession, output).new_version(
        resume=True
    ) as version:
        manifest_inputs = annotations, exclusions, vocabulary
        built_version = version.stage(
            "built",
            fingerprint(*manifest_inputs),
            partial(build_manifest, *manifest_inputs),
        )
        manifest_df = materialize(read_processing_manifest(built_version))
        input_fingerprint = built_version.folder + fingerprint(
            build_file_inventory(videos)
        )
        cleaned_version = version.stage(
            "cleaned", input_fingerprint, partial(clean_videos, manifest_df, videos)
        )
        processed_df = processed_videos(cleaned_version)
        cleaned_df = manifests.keep_videos(manifest_df, processed_df)
        exported_version = version.stage(
            "exported",
            cleaned_version.folder,
            partial(export_dataset, cleaned_df, processed_df, vocabulary),
        )
        stage_dfs = {
            "n_instances": manifests.flatten_annotations(annotations),
            "n_manifest": manifest_df,
            "n_cleaned": cleaned_df,
            "n_files": exported_version.table("files"),
            "n_lines": exported_version.table("rows").filter("line IS NOT NULL"),
        }
        version.save("kept", count_per_split(stage_dfs, EXPORTED_SPLITS))
    return version


def purge_failed_outputs(
    staged_videos: StagedVideos, attempts_df: DataFrame, output: str | None = None
) -> Version:
    """Remove the staged files of videos whose latest attempt failed, and publish the ``purged`` table."""
    failed_df = (
        get_latest_video_status(attempts_df)
        .filter("NOT ok")
        .select("video_id", "attempt_id")
    )
    with OutputFolder(attempts_df.sparkSession, output).new_version() as version:
        report_metrics = {
            "n_deleted": F.count_if("deleted"),
            "n_undeletable": F.count("delete_error"),
        }
        version.save("purged", staged_videos.withdraw(failed_df), report_metrics)
    return version
