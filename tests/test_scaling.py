"""Tests that physical plans scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from clipworks.operators import attempts, bloom, clips, index, manifest
from clipworks.operators.joins import attach_media
from clipworks.plans import clip_dataset
from clipworks.plans.intake import import_collection
from clipworks.queries import manifests
from clipworks.queries.inputs import load_clip_table
from clipworks.sinks.files import copy_videos
from clipworks.sources.media import select_clip_columns, select_video_columns
from clipworks.sources.tables import TableCollection
from clipworks.workspace import materialize
from tests.support import assert_same_rows, get_executed_plan, settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize(
    "join",
    [
        manifest.exclude_videos,
        manifest.keep_videos,
        lambda df, video_ids_df: manifest.flag_videos(df, video_ids_df, "listed"),
        lambda df, _: manifest.with_first_gloss(df),
    ],
    ids=["exclude", "keep", "flag", "first gloss"],
)
def test_hot_video_id_triggers_skew_join(spark, join):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS row_no",
        "nullif(IF(id % 3 = 0, 'hot', string(id)), '1') AS video_id",
        "'val' AS split",
        "md5(string(id)) AS gloss",
    )
    video_ids_df = spark.range(0, 60_000, 7).selectExpr("string(id) AS video_id")
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(join(skewed_df, video_ids_df))


def measure_shuffle_bytes(df, column):
    """Run the query and return the size in bytes of each shuffle that includes ``column``."""

    def visit(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        ):
            yield node.metrics().apply("dataSize").value()
        children = [node.children().apply(n) for n in range(node.children().size())]
        for child in (
            [node.plan()] if class_name.endswith("QueryStageExec") else children
        ):
            yield from visit(child)

    df.collect()
    return list(visit(df._jdf.queryExecution().executedPlan().executedPlan()))


@pytest.mark.parametrize(("limit", "n_shuffles"), [(1 << 20, 0), (0, 1)])
def test_media_are_shuffled_only_if_requests_are_too_large_to_broadcast(
    spark, awkward_dir, limit, n_shuffles
):
    tables = TableCollection(spark, awkward_dir)
    requests_df = clips.build_clip_requests(
        tables["clip_index"], index.get_latest_boxes(tables["annotations"])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        videos_df = materialize(tables["videos"].repartition(4))
        joined_df = attach_media(
            requests_df, videos_df, "video_id", broadcast_limit=limit
        )
        plan = get_executed_plan(joined_df)
    assert joined_df.count() == tables["videos"].count() - 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(video_id", plan)) == 2 * n_shuffles
    )
    assert len(measure_shuffle_bytes(joined_df, "content")) == n_shuffles
    assert "Sort" not in plan and "BuildLeft" not in plan


def test_shuffle_bytes_are_proportional_to_requested_videos(spark):
    videos_df = materialize(
        spark.range(30_000).selectExpr(
            "string(id) video_id", "binary(repeat(uuid(), 9)) content"
        )
    )
    requests_df = spark.range(0, 60_000, 10).selectExpr("string(id) AS video_id")
    joined_df = attach_media(requests_df, videos_df, "video_id", broadcast_limit=0)
    full_shuffle_df = videos_df.repartition("video_id")
    assert (
        0.1
        <= sum(measure_shuffle_bytes(joined_df, "content"))
        / sum(measure_shuffle_bytes(full_shuffle_df, "content"))
        < 0.11
    )
    assert_same_rows(joined_df, videos_df.join(requests_df, "video_id"))


@pytest.mark.parametrize(
    ("max_bytes", "most_by_chance"), [(bloom.MAX_BYTES, 0.01), (8192, 0.3), (0, 0.6)]
)
def test_undersized_bloom_filter_has_more_false_positives_but_no_false_negatives(
    spark, max_bytes, most_by_chance
):
    keys_df = spark.range(0, 100_000, 5).selectExpr("int(id) AS id")
    filtered_df = bloom.apply_bloom_filter(
        spark.range(100_000), keys_df, "id", 20_000, max_bytes
    )
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 5 = 0)", "count_if(id % 5 > 0)"
    ).first()
    assert (
        n_true_positives == 20_000
        and most_by_chance / 10 < n_false_positives / 80_000 < most_by_chance
    )


def assert_join_avoids_media_shuffle(requests_df, media_df, join_key):
    joined_df = attach_media(requests_df, media_df, join_key, broadcast_limit=0)
    plan = get_executed_plan(joined_df)
    assert (
        measure_shuffle_bytes(joined_df, media_df.columns[-1]) == []
        and "Bucketed: true" in plan
        and "Sort" not in plan
    )
    assert_same_rows(joined_df, materialize(media_df).join(requests_df, join_key))
    assert joined_df.count() > 10


def test_bucketed_videos_join_without_shuffle(spark, awkward_dir, tmp_path):
    tables = TableCollection(spark, awkward_dir)
    copy_videos(tables["videos"], f"{tmp_path}/videos").collect()
    (tmp_path / "labels.json").write_text("[]")
    paths = {"annotations": f"{tmp_path}/labels.json"}
    output = f"{tmp_path}/it's 100% odd"
    imported = import_collection(
        spark, paths, f"{tmp_path}/videos", output, n_buckets=5
    )
    videos_df = TableCollection(spark, imported.folder)["videos"]
    assert len(videos_df.inputFiles()) == 5 and spark.catalog.listTables() == []
    assert_same_rows(
        select_video_columns(videos_df), select_video_columns(tables["videos"])
    )
    assert_join_avoids_media_shuffle(
        tables["clip_index"], select_video_columns(videos_df), "video_id"
    )


def test_bucketed_clips_join_without_shuffle(spark, awkward_dir, output):
    tables = TableCollection(spark, awkward_dir)
    inputs = tables["clip_index"], tables["annotations"], tables["videos"]
    unbucketed, bucketed = (
        clip_dataset.prepare_clips(*inputs, output, n_buckets=n) for n in (0, 3)
    )
    assert_same_rows(bucketed.table("clips"), unbucketed.table("clips"))
    assert bucketed.report == unbucketed.report
    requests_df = index.build_clip_entries(tables["clip_index"]).selectExpr(
        "tensor_path AS path", "class_id"
    )
    assert_join_avoids_media_shuffle(
        requests_df, select_clip_columns(load_clip_table(tables, output)), "path"
    )


def test_first_failures_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        attempts.get_first_failures(
            TableCollection(spark, awkward_dir)["transcode_log"]
        )
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_reconcile_clip_store_reads_only_path_column(spark, awkward_dir):
    assert "ReadSchema: struct<path:string>" in get_executed_plan(
        manifests.reconcile_clip_store(spark, awkward_dir)
    )


def test_single_epoch_numbering_is_distributed_across_partitions(spark, sample_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        batches_df = manifests.shuffle_training_batches(spark, sample_dir, epochs=1)
        partition_counts = (
            batches_df.groupBy(F.spark_partition_id())
            .agg(F.count_distinct("position").alias("n"))
            .collect()
        )
    assert (
        max(row.n for row in partition_counts)
        < sum(row.n for row in partition_counts) / 4
    )
