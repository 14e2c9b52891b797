"""Ingestion jobs for delivered files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators.index import get_latest_index_entries, upsert_entries
from clipworks.operators.joins import join_lookup
from clipworks.session import run_concurrently
from clipworks.sinks.buckets import BucketSpec
from clipworks.sinks.versions import OutputFolder, Version, tally
from clipworks.sources.deliveries import (
    get_accepted_rows,
    parse_annotation_entries,
    parse_annotation_instances,
    parse_index_entries,
    read_deliveries,
    parse_vocabulary_lines,
)
from clipworks.sources.media import list_video_files, with_content
from clipworks.sources.ranges import RANGE_BYTES

_REJECT_REASONS = ("broken_files", "malformed_lines", "shadowed_videos")


def _save_parsed(version: Version, parsed: DataFrame) -> DataFrame:
    metrics = {
        "n_accepted": F.expr("count_if(NOT quarantined)"),
        "n_quarantined": F.expr("count_if(quarantined)"),
    }
    return version.save("parsed", parsed, metrics, partition_by=["quarantined"])


def publish_parsed_deliveries(parsed: DataFrame, output: str | None = None) -> Version:
    """Publish parser output as the ``parsed`` table, with rejected rows in the ``quarantined=true`` partition."""
    with OutputFolder(parsed.sparkSession, output).new_version() as version:
        _save_parsed(version, parsed)
    return version


def merge_index(
    index: DataFrame, files: DataFrame, output: str | None = None
) -> Version:
    """Upsert delivered index files into the clip index and publish it as the ``clip_index`` table.

    The previous index is not modified, so it stays readable if the job is interrupted. Unreadable files are
    quarantined in the ``parsed`` table.
    """
    with OutputFolder(index.sparkSession, output).new_version() as version:
        index_entries = get_accepted_rows(
            _save_parsed(version, parse_index_entries(files))
        )
        metrics = tally("change", ("inserted", "updated", "unchanged"))
        version.save(
            "clip_index",
            upsert_entries(index, get_latest_index_entries(index_entries)),
            metrics,
        )
    return version


def _deduplicate_index_entries(files: DataFrame) -> DataFrame:
    """Return each video's latest entry with the video's first position in that entry's source file.

    The result does not depend on how the file was split into chunks.
    """
    index_entries = join_lookup(
        get_accepted_rows(parse_index_entries(files)),
        files.select("file_no", "origin"),
        "file_no",
    )
    latest_entry = F.expr("max_by(struct(subset, action), file_no) AS entry")
    first_position = F.expr(
        "max_by(struct(file_no, pos), struct(origin, -file_no)) AS place"
    )
    return (
        index_entries.groupBy("video_id")
        .agg(latest_entry, first_position)
        .select("video_id", "entry.*", "place.*")
    )


def _build_label_tables(files: DataFrame) -> dict[str, DataFrame]:
    """Build the tables parsed from text files. Rows are numbered by file, then by position within the file."""

    def build_row_id_expr(position_col: str, alias: str) -> str:
        return f"shiftleft(file_no, 32) + {position_col} AS {alias}"

    annotation_entries = get_accepted_rows(parse_annotation_entries(files))
    instances = get_accepted_rows(parse_annotation_instances(files)).orderBy(
        "file_no", "entry_pos", "pos"
    )
    index_entries = _deduplicate_index_entries(files)
    vocabulary_lines = parse_vocabulary_lines(files).filter("ok")
    manifest_exprs = [
        "video_id",
        "string(bbox) AS bbox",
        "split",
        "gloss",
        "string(NULL) AS url",
    ]
    return {
        "annotations": annotation_entries.selectExpr(
            build_row_id_expr("entry_pos", "entry_no"), "gloss", "instances"
        ),
        "manifest_rows": instances.selectExpr(
            "monotonically_increasing_id() AS row_no", *manifest_exprs
        ),
        "clip_index": index_entries.selectExpr(
            "video_id", "subset", "action", build_row_id_expr("pos", "row_no")
        ),
        "vocabulary": vocabulary_lines.selectExpr(
            build_row_id_expr("line_no", "line_no"), "code", "gloss"
        ),
    }


def _build_rejects_table(files: DataFrame, video_files: DataFrame) -> DataFrame:
    """Return the files and lines rejected during an import, each with its ``reason``."""
    corrupt_files = parse_annotation_entries(files).select("file_no", "quarantined")
    corrupt_files = corrupt_files.union(
        parse_index_entries(files).select("file_no", "quarantined")
    ).filter("quarantined")
    corrupt_files = corrupt_files.join(
        files.select("file_no", "origin"), "file_no"
    ).groupBy(F.col("origin").alias("location"))
    corrupt_files = corrupt_files.agg(F.min("file_no").alias("file_no"))
    malformed_lines = (
        parse_vocabulary_lines(files).filter("NOT ok").select("file_no", "line_no")
    )
    rejects_by_reason = zip(
        _REJECT_REASONS,
        (
            corrupt_files,
            malformed_lines,
            video_files.filter("shadowed").select("location"),
        ),
    )
    reject_dfs = (
        df.select(F.lit(reason).alias("reason"), "*")
        for reason, df in rejects_by_reason
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reject_dfs)


def import_collection(
    spark: SparkSession,
    paths: Mapping[str, str],
    video_dir: str,
    output: str | None = None,
    n_buckets: int = 0,
    range_bytes: int = RANGE_BYTES,
) -> Version:
    """Import a dataset's raw files as tables. The version's folder can then be read as a ``TableCollection``.

    ``paths`` maps any of the kinds annotations, index, missing and vocabulary to a file or folder.
    Files in a folder are ordered by name, regardless of modification time, and a video's entry in
    the last index file takes precedence. Every file is stored in ``inbox_files``, whether or not it
    parses. Video files are deduplicated by id, keeping the newest. The ``rejects`` table lists the
    dropped duplicates, unparseable files and malformed lines. The report includes a count for each
    of these three reasons and the row count of each table.

    JSON files larger than ``range_bytes`` are read and stored in chunks. With ``n_buckets``, videos are
    bucketed by id, which shuffles only the file listing and avoids shuffling videos in downstream jobs.
    """
    readers = (
        partial(read_deliveries, spark, path, kind, range_bytes)
        for kind, path in paths.items()
    )
    video_files, *delivery_dfs = run_concurrently(
        spark, partial(list_video_files, spark, video_dir), *readers
    )
    delivery_dfs = [
        files.withColumn("file_no", F.col("file_no") * len(paths) + i)
        for i, files in enumerate(delivery_dfs)
    ]
    with OutputFolder(spark, output).new_version() as version:

        def save_table(
            name: str, df: DataFrame, buckets: BucketSpec | None = None
        ) -> DataFrame:
            return version.save(
                f"{name}.parquet", df, {name: F.count("*")}, buckets=buckets
            )

        files = save_table("inbox_files", reduce(DataFrame.union, delivery_dfs))
        latest_videos = video_files.filter("NOT shadowed")
        bucket_spec = BucketSpec("video_id", n_buckets) if n_buckets else None
        run_concurrently(
            spark,
            lambda: version.save(
                "rejects",
                _build_rejects_table(files, video_files),
                tally("reason", _REJECT_REASONS),
            ),
            lambda: save_table(
                "videos",
                with_content(
                    bucket_spec.deal(latest_videos) if bucket_spec else latest_videos
                ),
                bucket_spec,
            ),
            *(
                partial(save_table, name, df)
                for name, df in _build_label_tables(files).items()
            ),
        )
    return version
