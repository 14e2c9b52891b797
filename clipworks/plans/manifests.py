"""Jobs that write manifests, label files and logs without reading video content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.operators import manifest as manifests
from clipworks.operators.attempts import get_failed_attempts, get_successful_attempts
from clipworks.operators.labels import SUBSETS
from clipworks.operators.manifest import EXPORTED_SPLITS, filter_splits, normalize_ids
from clipworks.session import run_concurrently
from clipworks.sinks.text import write_csv, write_lines
from clipworks.sinks.versions import OutputFolder, Version
from clipworks.sources.text import read_csv
from clipworks.workspace import materialize

_ENCODED_MANIFEST_SCHEMA = "entry_no long, pos int, video_id string, bbox {box}, split string, gloss string, gloss_encode int"
_FAILURE_LOG_SCHEMA = "attempt_id bigint, video_id string, error string"


def attrition_metrics(n_before: int, n_after: int) -> dict[str, int]:
    return {"n_before": n_before, "n_after": n_after, "n_removed": n_before - n_after}


def build_manifest(
    annotations: DataFrame,
    exclusions: DataFrame,
    vocabulary: DataFrame,
    output: str | None = None,
) -> Version:
    """Flatten the annotations, drop excluded videos, encode the glosses and write the ``manifest`` CSV."""
    instances = manifests.exclude_videos(
        normalize_ids(manifests.flatten_annotations(annotations)), exclusions
    )
    encoded = manifests.encode_labels(
        instances, manifests.build_gloss_to_code(vocabulary)
    )
    with OutputFolder(annotations.sparkSession, output).new_version() as version:
        version.report["n_rows"] = write_csv(
            encoded, version.path("manifest"), ["entry_no", "pos"]
        )
    return version


def read_built_manifest(version: Version) -> DataFrame:
    return read_csv(
        version.spark,
        version.path("manifest"),
        _ENCODED_MANIFEST_SCHEMA.format(box="array<int>"),
    )


def read_processing_manifest(version: Version) -> DataFrame:
    """Read a built manifest in the schema the video jobs expect: with ``row_no``, and ``bbox`` as a string."""
    return read_csv(
        version.spark,
        version.path("manifest"),
        _ENCODED_MANIFEST_SCHEMA.format(box="string"),
        numbered=True,
    )


def exclude_missing(
    manifest: DataFrame, exclusions: DataFrame, output: str | None = None
) -> Version:
    """Publish the ``manifest`` table without the excluded videos and report the number of rows removed."""
    filtered = manifests.exclude_videos(normalize_ids(manifest), exclusions)
    with OutputFolder(manifest.sparkSession, output).new_version() as version:
        n_before, _ = run_concurrently(
            version.spark,
            manifest.count,
            lambda: version.save("manifest", filtered, {"n_after": F.count("*")}),
        )
        version.report.update(attrition_metrics(n_before, version.report["n_after"]))
    return version


def write_successful_manifest(
    manifest: DataFrame, attempt_log: DataFrame, output: str | None = None
) -> Version:
    """Write a ``manifest`` CSV of the rows whose video was processed successfully at least once."""
    successful = manifests.keep_videos(
        normalize_ids(manifest), get_successful_attempts(attempt_log)
    )
    with OutputFolder(manifest.sparkSession, output).new_version() as version:
        counts = run_concurrently(
            version.spark,
            manifest.count,
            lambda: write_csv(successful, version.path("manifest"), ["row_no"]),
        )
        version.report.update(attrition_metrics(*counts))
    return version


def write_split_manifests(
    manifest: DataFrame, output: str | None = None, splits: Sequence[str] = SUBSETS
) -> Version:
    """Write one CSV manifest per split to ``splits/part=<split>``."""
    filtered = normalize_ids(filter_splits(manifest, splits))
    with OutputFolder(manifest.sparkSession, output).new_version() as version:
        version.report["n_rows"] = write_csv(
            filtered, version.path("splits"), ["row_no"], folder_per="split"
        )
    return version


def write_label_files(
    manifest: DataFrame,
    attempt_log: DataFrame,
    vocabulary: DataFrame,
    output: str | None = None,
    splits: Sequence[str] = EXPORTED_SPLITS,
) -> Version:
    """Write ``labels/split=<split>`` for the successfully processed videos.

    The ``lines`` table has one row per manifest row of those videos, with a null ``line`` where the gloss
    has no code.
    """
    processed = manifests.keep_videos(
        normalize_ids(filter_splits(manifest, splits)),
        get_successful_attempts(attempt_log),
    )
    encoded = manifests.with_first_code(
        processed.select("row_no", "split", "video_id", "gloss"), vocabulary
    )
    with OutputFolder(manifest.sparkSession, output).new_version() as version:
        metrics = {
            "n_lines": F.count("line"),
            "n_without_code": F.expr("count_if(code IS NULL)"),
        }
        lines = version.save(
            "lines", manifests.with_label_lines(materialize(encoded)), metrics
        )
        write_lines(lines.filter("line IS NOT NULL"), version.path("labels"))
    return version


def write_failure_log(attempt_log: DataFrame, output: str | None = None) -> Version:
    """Write every failed attempt to the ``failures`` CSV. No CSV is written if there are no failures."""
    failed_attempts = get_failed_attempts(attempt_log).drop("run_id")
    with OutputFolder(attempt_log.sparkSession, output).new_version() as version:
        version.report["n_failed"] = 0
        if not attempt_log.filter("ok IS NOT TRUE").isEmpty():
            version.report["n_failed"] = write_csv(
                failed_attempts, version.path("failures"), ["attempt_id"]
            )
    return version


def read_failure_log(version: Version) -> DataFrame:
    if not version.report["n_failed"]:
        return version.spark.createDataFrame([], _FAILURE_LOG_SCHEMA)
    return read_csv(
        version.spark, version.path("failures"), _FAILURE_LOG_SCHEMA, empty_as_null=True
    )
