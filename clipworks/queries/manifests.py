"""Queries for building, cleaning and writing manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipworks.operators import batching, index, manifest
from clipworks.operators.manifest import filter_splits, normalize_ids
from clipworks.plans import manifests as jobs
from clipworks.sources.deliveries import parse_exclusion_lines
from clipworks.sources.tables import TableCollection
from clipworks.sources.text import read_csv


def build_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the annotations, drop excluded videos, encode each gloss and write the manifest as CSV."""
    tables = TableCollection(spark, data_dir)
    exclusions_df = parse_exclusion_lines(tables["inbox_files"])
    version = jobs.build_manifest(
        tables["annotations"], exclusions_df, tables["vocabulary"], output
    )
    return jobs.read_built_manifest(version)


def parse_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manifest's bounding box strings into corners, width and height, failing only the malformed rows."""
    return manifest.parse_boxes(
        normalize_ids(TableCollection(spark, data_dir)["manifest_rows"])
    )


def exclude_missing_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove videos on any exclusion list from the manifest, ignoring zero padding when matching IDs."""
    tables = TableCollection(spark, data_dir)
    manifest_df = tables["manifest_rows"].select("row_no", "video_id", "split", "gloss")
    return jobs.exclude_missing(
        manifest_df, parse_exclusion_lines(tables["inbox_files"]), output
    ).table("manifest")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the gloss's label code to each manifest row, handling duplicate entries in the vocabulary."""
    tables = TableCollection(spark, data_dir)
    gloss_to_code = manifest.build_gloss_to_code(tables["vocabulary"])
    return manifest.encode_labels(
        tables["manifest_rows"].select("row_no", "gloss"), gloss_to_code
    )


def keep_successful_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the manifest rows whose video was processed successfully at least once."""
    tables = TableCollection(spark, data_dir)
    manifest_df = tables["manifest_rows"]
    version = jobs.write_successful_manifest(
        manifest_df, tables["transcode_log"], output
    )
    return read_csv(spark, version.path("manifest"), manifest_df.schema).drop("url")


def first_label_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the first gloss per video and split to each row, and flag the rows whose gloss it overrides."""
    manifest_df = normalize_ids(
        TableCollection(spark, data_dir)["manifest_rows"].filter("video_id IS NOT NULL")
    )
    labelled_df = manifest.with_first_gloss(
        manifest_df.select("row_no", "video_id", "split", "gloss")
    )
    return labelled_df.selectExpr("*", "NOT first_gloss <=> gloss AS overridden")


def write_split_manifests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one CSV manifest per split, then read back and return the written rows."""
    manifest_df = TableCollection(spark, data_dir)["manifest_rows"]
    return read_csv(
        spark,
        jobs.write_split_manifests(manifest_df, output).path("splits"),
        manifest_df.schema,
        empty_as_null=True,
    )


def write_label_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the train and test label files for every video that was processed successfully."""
    tables = TableCollection(spark, data_dir)
    version = jobs.write_label_files(
        tables["manifest_rows"], tables["transcode_log"], tables["vocabulary"], output
    )
    return (
        version.table("lines")
        .filter("line IS NOT NULL")
        .select("split", "line_no", "line")
    )


def write_failure_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all failed attempts to a CSV log, then read back and return the written rows."""
    return jobs.read_failure_log(
        jobs.write_failure_log(
            TableCollection(spark, data_dir)["transcode_log"], output
        )
    )


def attach_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clip manifest by joining each unpacked index entry to every bounding box annotated for its video."""
    tables = TableCollection(spark, data_dir)
    return index.attach_boxes(
        index.build_clip_entries(tables["clip_index"]), tables["annotations"]
    ).select(
        "entry_no",
        "pos",
        "video_id",
        "subset",
        "class_id",
        "start_frame",
        "end_frame",
        "bbox",
        "tensor_path",
    )


def reconcile_clip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the clip index with the stored clips, marking each clip as present, missing or stale."""
    tables = TableCollection(spark, data_dir)
    return index.reconcile_store(tables["clip_index"], tables["stored_clips"])


def assign_evaluation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group validation and test clips into batches of 8 in index order."""
    eval_df = filter_splits(
        TableCollection(spark, data_dir)["clip_index"], ("val", "test"), "subset"
    )
    return batching.ordered_batches(eval_df).drop("action", "row_no")


def shuffle_training_batches(
    spark: SparkSession, data_dir: str, epochs: int = 20, seed: int = 0
) -> DataFrame:
    """Shuffle the training clips deterministically for each epoch and group them into batches of 8."""
    train_df = TableCollection(spark, data_dir)["clip_index"].filter("subset = 'train'")
    return batching.shuffled_batches(train_df, epochs, seed=seed)
