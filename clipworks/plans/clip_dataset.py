"""Build fixed-size clips with aligned labels from the clip index and raw videos."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipworks.operators import clips as clip_operators
from clipworks.operators.clips import (
    CLIP_PARTITION_COLUMNS,
    DEFAULT_CLIP_FORMAT,
    STATUSES,
    ClipFormat,
    as_clip_table,
    build_clip_requests,
)
from clipworks.operators.index import (
    attach_boxes,
    build_clip_entries,
    filter_stored_entries,
    get_latest_boxes,
)
from clipworks.operators.joins import attach_media
from clipworks.operators.labels import (
    SUBSETS,
    Labels,
    apply_mapping,
    class_mapping,
    validate_label_alignment,
)
from clipworks.operators.manifest import filter_splits
from clipworks.session import run_concurrently
from clipworks.sinks.buckets import BucketSpec
from clipworks.sinks.compaction import auto_compact
from clipworks.sinks.text import write_csv
from clipworks.sinks.versions import OutputFolder, Version, filter_ok, tally
from clipworks.sources.deliveries import MANIFEST_FIELDS
from clipworks.sources.ledger import fetch_content, get_file_fingerprints
from clipworks.sources.media import select_video_columns
from clipworks.sources.text import read_csv
from clipworks.workspace import materialize

LINEAGE_SCHEMA = (
    "video_id string, row_no bigint, subset string, action array<int>, bbox array<int>, "
    "file_no bigint, stamp string, status string, checksum bigint"
)

_MANIFEST_SCHEMA = ", ".join(
    f"{name} {'int' if name == 'class_id' else 'string'}" for name in MANIFEST_FIELDS
)


def save_clips(
    version: Version,
    requests: DataFrame,
    videos: DataFrame,
    clip_format: ClipFormat,
    n_buckets: int = 0,
) -> DataFrame:
    """Save the ``clips`` table. Videos are bucketed before decoding to avoid shuffling decoded frames.

    Clips appended to a bucketed table inherit its bucket spec.
    """
    requested_videos = attach_media(requests, select_video_columns(videos), "video_id")
    if "address" in requested_videos.columns:
        requested_videos = fetch_content(materialize(requested_videos))
    bucket_spec = (
        BucketSpec("tensor_path", n_buckets)
        if n_buckets
        else version.buckets.get("clips")
    )
    prepared = clip_operators.prepare_clips(
        bucket_spec.deal(requested_videos) if bucket_spec else requested_videos,
        clip_format,
    )
    metrics = {"n_with_file": F.count("*"), **tally("status", STATUSES)}
    return version.save("clips", prepared, metrics, CLIP_PARTITION_COLUMNS, bucket_spec)


def save_lineage(
    version: Version, outcomes: DataFrame, clip_format: ClipFormat
) -> DataFrame:
    """Save each outcome's lineage for change detection in later refreshes, and return it as clip entries."""
    version.report["clip_format"] = asdict(clip_format)
    return build_clip_entries(
        version.save(
            "ledger", outcomes.select(StructType.fromDDL(LINEAGE_SCHEMA).names)
        )
    )


def get_clip_fingerprints(dataset: Version) -> DataFrame | None:
    """Return a fingerprint (``origin``) per video, covering all inputs to its clip but not its label or subset.

    The fingerprint is null for files without a timestamp. Returns None if the dataset has no ``ledger`` table.
    """
    if "ledger" not in dataset.schemas:
        return None
    frames = F.slice("action", 2, 2)
    clip_format = F.lit(list(dataset.report["clip_format"].values()))
    clip_inputs = F.struct(
        "stamp", frames.alias("frames"), "bbox", clip_format.alias("format"), "checksum"
    )
    fingerprint = F.when(F.col("stamp").isNotNull(), F.to_json(clip_inputs))
    return dataset.table("ledger").select("video_id", fingerprint.alias("origin"))


def _prepare_index(
    version: Version,
    index: DataFrame,
    annotations: DataFrame,
    videos: DataFrame,
    clip_format: ClipFormat,
    n_buckets: int,
) -> DataFrame:
    requests = build_clip_requests(
        index, get_latest_boxes(annotations, videos), clip_format
    )
    n_indexed, prepared = run_concurrently(
        version.spark,
        index.count,
        lambda: save_clips(version, requests, videos, clip_format, n_buckets),
    )
    version.report["n_without_file"] = n_indexed - version.report["n_with_file"]
    return prepared


def prepare_clips(
    index: DataFrame,
    annotations: DataFrame,
    videos: DataFrame,
    output: str | None = None,
    clip_format: ClipFormat = DEFAULT_CLIP_FORMAT,
    n_buckets: int = 0,
) -> Version:
    """Publish the ``clips`` table: one outcome per indexed video that has a file, including the clip if 'ok'.

    Clips are partitioned as ``status=ok/part=<subset>``. The report counts each status and the missing files.
    With ``n_buckets``, clips are bucketed by path, so joining a manifest of any size does not shuffle them.
    """
    with OutputFolder(index.sparkSession, output).new_version() as version:
        _prepare_index(version, index, annotations, videos, clip_format, n_buckets)
    return version


def prepare_remaining_clips(
    index: DataFrame,
    annotations: DataFrame,
    video_batches: Iterable[DataFrame],
    output: str,
    clip_format: ClipFormat = DEFAULT_CLIP_FORMAT,
) -> list[Version]:
    """Prepare only the videos that have no outcome in ``output`` yet; failures are not retried.

    ``video_batches`` are disjoint subsets of the video table. Each batch with pending videos is published
    as its own version, so an interruption loses at most one batch, and partial writes are ignored.
    Versions are appended and small ones are compacted: ``read_published_clips`` reads them all, and
    every row records its ``run``. Clips that ``prepare_clips`` published in ``output`` count as the first run.
    Videos that failed only because of a missing codec are still considered pending.
    """
    folder = OutputFolder(index.sparkSession, output)
    run = 1
    if previous_version := folder.latest():
        index = index.join(
            read_published_clips(folder.spark, output).select("video_id"),
            "video_id",
            "left_anti",
        )
        run += previous_version.report.get("run", 1)
    requests = materialize(
        build_clip_requests(
            index, get_latest_boxes(annotations), clip_format
        ).withColumn("run", F.lit(run))
    )
    versions = []
    for videos in video_batches:
        if (previous_version or versions) and videos.select("video_id").join(
            requests, "video_id", "left_semi"
        ).isEmpty():
            continue
        with folder.new_version(adds="clips") as version:
            version.report["run"] = run
            save_clips(version, requests, videos, clip_format)
        versions.append(version)
        auto_compact(folder)
    return versions


def read_published_clips(spark: SparkSession, output: str) -> DataFrame:
    """Read the outcomes and clips published in ``output`` so far, with their ``run``."""
    clips = OutputFolder(spark, output).table("clips").filter("status != 'no_codec'")
    return (
        clips.fillna({"run": 1})
        if "run" in clips.columns
        else clips.withColumn("run", F.lit(1))
    )


def save_class_mapping(version: Version, rows: DataFrame) -> DataFrame:
    """Save the ``class_mapping`` table and report the class and retained row counts per subset."""
    metrics = {"n_common_classes": F.count_if("common")}
    for subset in SUBSETS:
        metrics[f"n_{subset}_classes"] = F.expr(f"count_if(n_{subset} > 0)")
        metrics[f"n_{subset}"] = F.expr(f"coalesce(sum(IF(common, n_{subset}, 0)), 0)")
    return version.save("class_mapping", class_mapping(rows), metrics)


def align_labels(
    index: DataFrame, annotations: DataFrame, output: str | None = None
) -> Version:
    """Publish the validated ``aligned`` table of videos that have a bounding box.

    Only classes present in every subset are kept, and their labels are renumbered.
    """
    entries = filter_splits(build_clip_entries(index), SUBSETS, "subset").select(
        "video_id", "subset", "class_id"
    )
    annotated_entries = materialize(attach_boxes(entries, annotations).drop("bbox"))
    with OutputFolder(index.sparkSession, output).new_version() as version:
        aligned = apply_mapping(
            annotated_entries, save_class_mapping(version, annotated_entries)
        )
        run_concurrently(
            version.spark,
            lambda: version.save("aligned", aligned),
            lambda: validate_label_alignment(aligned),
        )
    return version


def _finalize(version: Version, cleaned: DataFrame, order_by: list[str]) -> DataFrame:
    """Align and validate the labels of ``cleaned``, and write the cleaned and final manifests as CSV by subset."""

    def write_manifests(name: str, df: DataFrame) -> None:
        write_csv(
            df,
            version.path(name),
            order_by,
            columns=MANIFEST_FIELDS,
            folder_per="subset",
        )

    final = apply_mapping(cleaned, save_class_mapping(version, cleaned))
    run_concurrently(
        version.spark,
        lambda: write_manifests("cleaned_manifests", cleaned),
        lambda: write_manifests("final_manifests", final),
        lambda: version.save("final", final),
        lambda: validate_label_alignment(final),
    )
    return version.table("final")


def finalize_prepared(version: Version, outcomes: DataFrame) -> None:
    """Write the manifests for the 'ok' ``outcomes`` and verify that every final row has a stored clip."""
    cleaned = filter_splits(filter_ok(outcomes), SUBSETS, "subset").withColumn(
        "file_exists", F.lit(True)
    )
    final = _finalize(version, cleaned.select("row_no", *MANIFEST_FIELDS), ["row_no"])
    clip_paths = as_clip_table(version.table("clips")).selectExpr("path AS tensor_path")
    if not final.join(clip_paths, "tensor_path", "left_anti").isEmpty():
        raise RuntimeError("The final manifests name clips that were not written.")


def read_final_labels(dataset: Version) -> Labels:
    """Read the labels from the final manifests written by ``finalize_splits`` or ``index_to_dataset``."""
    manifest = read_csv(
        dataset.spark, dataset.path("final_manifests"), _MANIFEST_SCHEMA, numbered=True
    )
    columns = "row_no", "video_id", "subset", "class_id", "tensor_path"
    return Labels(
        materialize(manifest.select(*columns)), dataset.table("class_mapping")
    )


def finalize_splits(
    index: DataFrame,
    annotations: DataFrame,
    clips: DataFrame,
    output: str | None = None,
) -> Version:
    """Drop rows without a stored clip and align the labels of the remaining rows.

    The version contains the ``final`` and ``class_mapping`` tables, and the ``cleaned_manifests``
    and ``final_manifests`` CSVs, both partitioned by subset.
    """
    stored_entries = filter_stored_entries(
        filter_splits(build_clip_entries(index), SUBSETS, "subset"), clips
    )
    with OutputFolder(index.sparkSession, output).new_version() as version:
        _finalize(
            version,
            materialize(attach_boxes(stored_entries, annotations)),
            ["row_no", "entry_no", "pos"],
        )
    return version


def index_to_dataset(
    index: DataFrame,
    annotations: DataFrame,
    videos: DataFrame,
    output: str | None = None,
    clip_format: ClipFormat = DEFAULT_CLIP_FORMAT,
    n_buckets: int = 0,
) -> Version:
    """Combine ``prepare_clips`` and ``finalize_splits`` in one version, using only this run's successful clips."""
    with OutputFolder(index.sparkSession, output).new_version() as version:
        prepared = _prepare_index(
            version, index, annotations, videos, clip_format, n_buckets
        )
        run_concurrently(
            version.spark,
            lambda: finalize_prepared(version, prepared),
            lambda: save_lineage(
                version,
                prepared.drop("file_no").join(
                    get_file_fingerprints(videos), "video_id"
                ),
                clip_format,
            ),
        )
    return version
