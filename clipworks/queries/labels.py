"""Queries for aligning class labels across train, val and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators import labels
from clipworks.operators.attempts import get_successful_attempts
from clipworks.operators.index import (
    AGREEMENT_STATUSES,
    filter_instances_with_boxes,
    reconcile_labels,
    unpack_action,
)
from clipworks.operators.manifest import flag_videos, normalize_ids
from clipworks.plans import clip_dataset
from clipworks.sinks.versions import OutputFolder, tally
from clipworks.sources.deliveries import parse_exclusion_lines
from clipworks.sources.tables import TableCollection


def align_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep videos with a bounding box whose class appears in train, val and test, and renumber the classes from 0."""
    tables = TableCollection(spark, data_dir)
    aligned_df = clip_dataset.align_labels(
        tables["clip_index"], tables["annotations"], output
    ).table("aligned")
    return aligned_df.select(
        "entry_no", "pos", "video_id", "subset", "old_class", "class_id"
    )


def aligned_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report video count, class count and label range per subset after alignment.

    Excludes videos with no bounding box or no successful attempt, and classes missing from any subset.
    """
    tables = TableCollection(spark, data_dir)
    box_counts_df = (
        filter_instances_with_boxes(tables["annotations"])
        .groupBy("video_id")
        .agg(F.count("*").alias("n_rows"))
    )
    processed_ids_df = (
        get_successful_attempts(tables["transcode_log"]).select("video_id").distinct()
    )
    valid_df = (
        unpack_action(tables["clip_index"])
        .join(box_counts_df, "video_id")
        .join(processed_ids_df, "video_id", "left_semi")
    )
    return labels.summarize_alignment(valid_df)


def class_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's video count per subset, whether alignment retains it, and its new label."""
    return labels.class_mapping(
        unpack_action(TableCollection(spark, data_dir)["clip_index"])
    )


def class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes in each subset and the classes common to all subsets."""
    return labels.compute_class_coverage(
        unpack_action(TableCollection(spark, data_dir)["clip_index"])
    )


def check_labels(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Run the pre-training label checks before and after alignment. If ``strict``, raise when a check fails."""
    raw_df = unpack_action(TableCollection(spark, data_dir)["clip_index"])
    aligned_df = labels.apply_mapping(raw_df, labels.class_mapping(raw_df))
    return labels.check_labels({"raw": raw_df, "aligned": aligned_df}, strict=strict)


def label_shift_after_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the exclusion lists change the aligned labels, to check whether saved models remain compatible."""
    tables = TableCollection(spark, data_dir)
    entries_df = normalize_ids(unpack_action(tables["clip_index"]))
    return labels.compute_label_shift(
        flag_videos(
            entries_df, parse_exclusion_lines(tables["inbox_files"]), "excluded"
        )
    )


def reconcile_label_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each video's class and split in the clip index with those in the annotations.

    The clip dataset uses the index while the export uses the annotations, so a conflict makes them inconsistent.
    """
    tables = TableCollection(spark, data_dir)
    comparison_df = reconcile_labels(
        tables["clip_index"], tables["annotations"], tables["vocabulary"]
    )
    report_metrics = {
        f"{field}_{state}": expr
        for field in ("label", "split")
        for state, expr in tally(f"{field}_state", AGREEMENT_STATUSES).items()
    }
    with OutputFolder(spark, output).new_version() as version:
        return version.save("compared", comparison_df, report_metrics)
