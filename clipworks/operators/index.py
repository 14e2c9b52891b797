"""Operators on the clip index, which has one row per video with its subset and ``action = [class, start, end]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.functions.boxes import is_whole_box
from clipworks.functions.ids import tensor_path
from clipworks.operators.joins import join_lookup
from clipworks.operators.manifest import (
    encode_labels,
    flatten_annotations,
    build_gloss_to_code,
    normalize_ids,
)
from clipworks.operators.numbering import key_block, number_rows

AGREEMENT_STATUSES = ("agree", "conflict", "unknown")


def unpack_action(index: DataFrame) -> DataFrame:
    """Add ``class_id``, ``start_frame`` and ``end_frame``; null where the ``action`` array is too short."""
    return index.selectExpr(
        "*",
        "get(action, 0) AS class_id",
        "get(action, 1) AS start_frame",
        "get(action, 2) AS end_frame",
    )


def build_clip_entries(index: DataFrame) -> DataFrame:
    """Unpack the index's ``action`` and add each clip's expected ``tensor_path``."""
    return unpack_action(index).withColumn("tensor_path", tensor_path())


def filter_instances_with_boxes(annotations: DataFrame) -> DataFrame:
    """Return the instances with a non-null ``video_id`` and ``bbox``. The box length is not validated."""
    instances = flatten_annotations(annotations).filter(
        "video_id IS NOT NULL AND bbox IS NOT NULL"
    )
    return instances.select("entry_no", "pos", "video_id", "bbox")


def attach_boxes(entries: DataFrame, annotations: DataFrame) -> DataFrame:
    """Inner-join index entries to their annotated boxes, one row per pair. Videos without a box are dropped."""
    return filter_instances_with_boxes(annotations).join(entries, "video_id")


def get_latest_boxes(
    annotations: DataFrame, videos: DataFrame | None = None
) -> DataFrame:
    """Return each video's last complete box in annotation order, since later annotations correct earlier ones.

    Passing ``videos`` lets Spark filter out all other videos before aggregating.
    """
    complete_boxes = filter_instances_with_boxes(annotations).filter(
        is_whole_box("bbox")
    )
    boxes = complete_boxes.groupBy("video_id").agg(
        F.expr("max_by(bbox, struct(entry_no, pos)) AS bbox")
    )
    return (
        boxes
        if videos is None
        else boxes.join(videos.select("video_id"), "video_id", "left_semi")
    )


def apply_box_corrections(
    boxes: DataFrame, instances: DataFrame, files: DataFrame
) -> DataFrame:
    """Upsert ``instances`` of delivered ``files`` into ``get_latest_boxes``, ordered by ``sent_at`` and ``file_no``."""
    timestamped = join_lookup(
        instances.filter(is_whole_box("bbox")),
        files.select("file_no", "sent_at"),
        "file_no",
    )
    corrections = timestamped.selectExpr(
        "video_id", "bbox", "struct(sent_at, file_no, entry_pos, pos) AS place"
    )
    candidates = corrections.filter("video_id IS NOT NULL").unionByName(
        boxes, allowMissingColumns=True
    )
    return candidates.groupBy("video_id").agg(
        F.expr("max(struct(place, bbox)).bbox AS bbox")
    )


def filter_stored_entries(entries: DataFrame, clips: DataFrame) -> DataFrame:
    """Keep the rows whose ``tensor_path`` is in the clip table, and set their ``file_exists`` flag."""
    paths = clips.selectExpr("path AS tensor_path")
    return entries.join(paths, "tensor_path", "left_semi").withColumn(
        "file_exists", F.lit(True)
    )


def reconcile_store(index: DataFrame, clips: DataFrame) -> DataFrame:
    """Assign every expected or stored path a ``state`` of present, missing or stale, without reading pixel data."""
    expected = index.filter("subset IS NOT NULL").select(
        tensor_path().alias("path"), "video_id", "subset"
    )
    return expected.join(
        clips.selectExpr("path", "true AS stored"), "path", "full"
    ).selectExpr(
        "path",
        "video_id",
        "subset",
        "CASE WHEN video_id IS NULL THEN 'stale' WHEN stored THEN 'present' ELSE 'missing' END AS state",
    )


def reconcile_labels(
    index: DataFrame, annotations: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compare class and split between the index and the annotations, for every video in either.

    ``codes`` and ``splits`` list the distinct values across a video's instances, matched on padded ids.
    A state is 'agree' if the list contains only the index's value, 'unknown' if either side has no
    value, and 'conflict' otherwise.
    """
    instances = normalize_ids(
        flatten_annotations(annotations).filter("video_id IS NOT NULL")
    )
    encoded = encode_labels(instances, build_gloss_to_code(vocabulary), "code")
    distinct_aggs = (
        F.sort_array(F.collect_set(name)).alias(f"{name}s")
        for name in ("code", "split")
    )
    entries = unpack_action(index).selectExpr(
        "video_id", "true AS indexed", "class_id", "subset"
    )
    joined = entries.join(
        encoded.groupBy("video_id").agg(
            F.count("*").alias("n_instances"), *distinct_aggs
        ),
        "video_id",
        "full",
    )
    state_template = "IF({0} IS NULL OR size({1}) = 0, 'unknown', IF({1} = array({0}), 'agree', 'conflict'))"
    return (
        joined.fillna({"indexed": False, "n_instances": 0})
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("codes", "splits")}
        )
        .withColumn("label_state", F.expr(state_template.format("class_id", "codes")))
        .withColumn("split_state", F.expr(state_template.format("subset", "splits")))
    )


def get_latest_index_entries(entries: DataFrame) -> DataFrame:
    """Return the latest delivered entry for each video, ordered by ``sent_at`` and then ``file_no``."""
    latest_entry = F.expr(
        "max_by(struct(subset, action, file_no, pos), struct(sent_at, file_no)) AS newest"
    )
    return entries.groupBy("video_id").agg(latest_entry).select("video_id", "newest.*")


def upsert_entries(index: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``get_latest_index_entries`` into the index, recording each row's source ``file_no`` and ``change``.

    Existing videos keep their ``row_no``. New videos are appended deterministically, in file order.
    """
    incoming = updates.selectExpr(
        "video_id", "file_no", "struct(subset, action) AS offered"
    )
    existing = (
        index.drop("file_no")
        .join(incoming, "video_id", "left")
        .selectExpr(
            "video_id",
            "IF(offered IS NULL, subset, offered.subset) AS subset",
            "IF(offered IS NULL, action, offered.action) AS action",
            "row_no",
            "file_no",
            "IF(offered IS NULL OR offered <=> struct(subset, action), 'unchanged', 'updated') AS change",
        )
    )
    row_no = index.selectExpr("coalesce(max(row_no) + 1, 0)").scalar() + F.col("row_no")
    new_entries = updates.join(index, "video_id", "left_anti")
    block = F.struct("file_no", key_block("pos").alias("part"))
    inserted = number_rows(new_entries, "row_no", ["pos"], block=block).drop("pos")
    return existing.unionByName(
        inserted.withColumns({"row_no": row_no, "change": F.lit("inserted")})
    )
