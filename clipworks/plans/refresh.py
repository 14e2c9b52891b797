"""Incrementally refresh a clip dataset, reprocessing only what has changed.

Every dataset is published with a lineage table (``ledger``) that records the inputs of each outcome. A refresh
compares its inputs with that table, reprocesses the changed videos and retracts the superseded clips.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import create_small_dataframe
from clipworks.kernels import containers
from clipworks.operators.clips import (
    DEFAULT_CLIP_FORMAT,
    ClipFormat,
    build_clip_requests,
)
from clipworks.operators.joins import join_lookup
from clipworks.plans.clip_dataset import (
    LINEAGE_SCHEMA,
    finalize_prepared,
    save_clips,
    save_lineage,
)
from clipworks.session import run_concurrently
from clipworks.sinks.compaction import auto_compact
from clipworks.sinks.parquet import write_parquet
from clipworks.sinks.versions import OutputFolder, Version, tally
from clipworks.sources.ledger import with_delivered_video_id, get_file_fingerprints
from clipworks.workspace import Scratch

CHANGE_TYPES = ("new", "replaced", "corrected", "unchanged", "removed")

_CHANGE_TYPE_SQL = """
    CASE WHEN is_wanted IS NULL THEN 'removed'
         WHEN old IS NULL THEN 'new'
         WHEN (stamp = old.stamp) IS NOT TRUE THEN 'replaced'
         WHEN NOT (subset <=> old.subset AND action <=> old.action AND bbox <=> old.bbox) THEN 'corrected'
         ELSE 'unchanged' END
"""


@dataclass(frozen=True)
class RefreshResult:
    """The current ``dataset`` and, for each of its videos, the change type, outcome, and old and new labels."""

    dataset: Version
    changes: DataFrame


def _with_old_and_new_labels(
    df: DataFrame, before: Version | None, after: Version
) -> DataFrame:
    for label_col, dataset in {"label_before": before, "label_after": after}.items():
        final = dataset.table("final") if dataset else after.table("final").limit(0)
        df = df.join(
            final.selectExpr("video_id", f"class_id AS {label_col}"), "video_id", "left"
        )
    return df.select(
        "video_id",
        "subset",
        "file_no",
        "change",
        "status",
        "checksum",
        "label_before",
        "label_after",
    )


def _save_label_changes(version: Version, before: Version | None) -> None:
    """Save the classes whose label was changed, added or removed. Any such change invalidates earlier models."""
    new_mapping = version.table("class_mapping")
    old_mapping = before.table("class_mapping") if before else new_mapping.limit(0)
    label_dfs = (
        df.selectExpr("class_id", f"new_label AS label_{suffix}")
        for df, suffix in ((old_mapping, "before"), (new_mapping, "after"))
    )
    relabelled = (
        next(label_dfs)
        .join(next(label_dfs), "class_id", "full")
        .filter("NOT label_before <=> label_after")
    )
    version.save(
        "relabelled_classes", relabelled, {"n_relabelled_classes": F.count("*")}
    )


def _save_unused(version: Version, deliveries: DataFrame | None) -> None:
    if deliveries is not None:
        used_files = version.table("ledger").selectExpr(
            "video_id", "file_no AS winner", "true AS indexed"
        )
        joined = join_lookup(
            with_delivered_video_id(deliveries.select("file_no", "file_name")),
            used_files,
            "video_id",
            "left",
        )
        reason_sql = "CASE WHEN video_id IS NULL THEN 'misnamed' WHEN indexed THEN 'superseded' ELSE 'not_indexed' END"
        unused = joined.filter("NOT file_no <=> winner").selectExpr(
            "file_no", "file_name", f"{reason_sql} AS reason"
        )
        version.save("unused_deliveries", unused, {"n_unused_deliveries": F.count("*")})


def refresh_dataset(
    index: DataFrame,
    boxes: DataFrame,
    videos: DataFrame,
    output: str,
    clip_format: ClipFormat = DEFAULT_CLIP_FORMAT,
    deliveries: DataFrame | None = None,
) -> RefreshResult:
    """Incrementally update the dataset in ``output`` to match a full ``index_to_dataset`` run on these inputs.

    ``boxes`` has one ``bbox`` per video. A video is 'replaced' if its file's timestamp or origin differs
    from the lineage table, and 'corrected' if its subset, action or box differs. Unchanged videos are not
    reprocessed (or even read, if ``videos`` has locations or addresses), unless a codec they were missing is
    now installed. If there is no existing dataset in this ``clip_format``, all videos are 'new'.

    The manifests and class mapping are rewritten, and the report counts each of the ``CHANGE_TYPES``. The
    ``relabelled_classes`` table and, if ``deliveries`` is given, ``unused_deliveries`` list items to review.
    The previous version stays current until the new one is fully written and validated. If nothing has
    changed, nothing is written.
    """
    spark = index.sparkSession
    folder = OutputFolder(spark, output)
    latest = folder.latest()
    before = latest if latest and "ledger" in latest.schemas else None
    is_incremental = before is not None and before.report["clip_format"] == asdict(
        clip_format
    )
    lineage = (
        before.table("ledger")
        if is_incremental
        else create_small_dataframe(spark, [], LINEAGE_SCHEMA)
    )
    requests = build_clip_requests(
        index.select("video_id", "subset", "action", "row_no"), boxes, clip_format
    )
    requested = requests.join(get_file_fingerprints(videos), "video_id").withColumn(
        "is_wanted", F.lit(True)
    )
    joined = requested.join(
        lineage.selectExpr("video_id", "struct(*) AS old"), "video_id", "full"
    )
    is_stale = F.expr(
        f"change != 'unchanged' OR (old.status = 'no_codec' AND {containers.av is not None})"
    )
    with Scratch() as scratch:
        diff = write_parquet(
            joined.withColumn("change", F.expr(_CHANGE_TYPE_SQL)), scratch.folder(spark)
        )
        needs_update = is_stale | F.expr("row_no != old.row_no")
        n_updates, *change_counts = diff.agg(
            F.count_if(needs_update), *tally("change", CHANGE_TYPES).values()
        ).first()
        if is_incremental and not n_updates:
            return RefreshResult(
                before,
                _with_old_and_new_labels(
                    lineage.withColumn("change", F.lit("unchanged")), before, before
                ),
            )
        with folder.new_version(adds="clips" if is_incremental else None) as version:
            version.report.update(zip(CHANGE_TYPES, change_counts))
            current = diff.filter("is_wanted")
            prepared, _ = run_concurrently(
                spark,
                lambda: save_clips(
                    version,
                    current.filter(is_stale).select(requests.columns),
                    videos,
                    clip_format,
                ),
                lambda: is_incremental
                and version.retract(
                    diff.filter(is_stale & F.col("old").isNotNull()).select("video_id")
                ),
            )
            reused = current.filter(~is_stale).select(
                "video_id", "old.status", "old.checksum"
            )
            outcomes = current.join(
                reused.union(prepared.select(reused.columns)), "video_id"
            )
            finalize_prepared(version, save_lineage(version, outcomes, clip_format))
            lineage_with_changes = version.table("ledger").join(
                diff.select("video_id", "change"), "video_id"
            )
            changes, *_ = run_concurrently(
                spark,
                lambda: version.save(
                    "changes",
                    _with_old_and_new_labels(lineage_with_changes, before, version),
                ),
                lambda: _save_label_changes(version, before),
                lambda: _save_unused(version, deliveries),
            )
    auto_compact(folder)
    return RefreshResult(folder.latest(), changes)
