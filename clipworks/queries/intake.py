"""Queries for ingesting delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipworks.arrow import create_small_dataframe
from clipworks.operators.index import unpack_action
from clipworks.operators.manifest import summarize_exclusions
from clipworks.plans import intake as jobs
from clipworks.sources import deliveries
from clipworks.sources.tables import TableCollection


def import_collection(
    spark: SparkSession,
    video_dir: str,
    annotations: str,
    index: str | None = None,
    missing: str | None = None,
    vocabulary: str | None = None,
    output: str | None = None,
    n_buckets: int = 0,
) -> DataFrame:
    """Import a dataset's raw JSON, text and video files as a collection, and return row and reject counts."""
    optional_paths = {
        "annotations": annotations,
        "index": index,
        "missing": missing,
        "vocabulary": vocabulary,
    }
    paths = {kind: path for kind, path in optional_paths.items() if path}
    version = jobs.import_collection(spark, paths, video_dir, output, n_buckets)
    row_counts = [
        {"table_name": name, "n_rows": n_rows}
        for name, n_rows in sorted(version.report.items())
    ]
    return create_small_dataframe(spark, row_counts, "table_name string, n_rows bigint")


def read_annotation_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse nested JSON annotation files into one row per instance, quarantining malformed files."""
    parsed_df = deliveries.parse_annotation_instances(
        TableCollection(spark, data_dir)["inbox_files"]
    )
    return deliveries.get_accepted_rows(
        jobs.publish_parsed_deliveries(parsed_df, output).table("parsed")
    )


def read_index_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse ID-keyed JSON index files into rows with class, start and end frame, quarantining malformed files."""
    parsed_df = deliveries.parse_index_entries(
        TableCollection(spark, data_dir)["inbox_files"]
    )
    return unpack_action(
        deliveries.get_accepted_rows(
            jobs.publish_parsed_deliveries(parsed_df, output).table("parsed")
        ).drop("sent_at")
    )


def read_exclusion_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all exclusion lists of missing videos into one row per zero-padded video ID."""
    return summarize_exclusions(
        deliveries.parse_exclusion_lines(
            TableCollection(spark, data_dir)["inbox_files"]
        )
    )


def read_vocabulary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tab-separated class lists into typed rows, flagging malformed lines."""
    return deliveries.parse_vocabulary_lines(
        TableCollection(spark, data_dir)["inbox_files"]
    )


def read_manifest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse CSV clip manifests into typed rows, flagging and quarantining malformed lines."""
    parsed_df = deliveries.parse_manifest_lines(
        TableCollection(spark, data_dir)["inbox_files"]
    )
    return (
        jobs.publish_parsed_deliveries(parsed_df, output)
        .table("parsed")
        .drop("quarantined", "raw")
    )


def merge_index_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered index files into the clip index, keeping the latest entry for each video."""
    tables = TableCollection(spark, data_dir)
    return (
        jobs.merge_index(tables["clip_index"], tables["inbox_files"], output)
        .table("clip_index")
        .drop("row_no")
    )
