"""Check that compaction keeps appended tables fast to read without losing or duplicating rows."""

import os
import shutil
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clipworks import storage
from clipworks.sinks import versions
from clipworks.sinks.buckets import BucketSpec
from clipworks.sinks.compaction import compact, auto_compact
from clipworks.sinks.versions import OutputFolder
from clipworks.streaming.tables import ForeachBatchTable
from tests.support import assert_same_rows, get_executed_plan, to_local_path


@pytest.fixture
def folder(spark, output):
    return OutputFolder(spark, output)


def commit_rows(folder, keys, data=b""):
    """Append rows as a new version, using PyArrow to avoid the overhead of a Spark job."""
    with folder.new_version(adds="rows") as version:
        version.schemas["rows"], version.partitions["rows"] = (
            "key BIGINT, data BINARY, part STRING",
            ["part"],
        )
        version.report["last_key"] = keys[-1]
        (
            partition_dir := to_local_path(
                version.path(f"rows/part={'ab'[keys[0] % 2]}")
            )
        ).mkdir(parents=True)
        pq.write_table(
            pa.table({"key": keys, "data": [data] * len(keys)}),
            partition_dir / "rows.parquet",
        )


def test_many_commits_use_single_scan_and_compact_to_few_files(folder):
    for key in range(1000):
        commit_rows(folder, [key])
    assert (
        folder.table("rows")._jdf.queryExecution().sparkPlan().collectLeaves().size()
        == 1
    )
    assert compact(folder).report == {"last_key": 999}
    df = folder.table("rows")
    assert get_executed_plan(df).count("FileScan") == 1 and len(df.inputFiles()) == 2
    assert_same_rows(df, [(key, b"", "ab"[key % 2]) for key in range(1000)])
    assert compact(folder) is None


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(folder):
    for key in range(5):
        commit_rows(folder, [key])
    with mock.patch.object(storage, "write_bytes", side_effect=InterruptedError):
        pytest.raises(InterruptedError, compact, folder)
    assert list(to_local_path(f"{folder.folder}/v000006/rows").glob("*/*.parquet"))
    assert_same_rows(folder.table("rows").select("key"), zip(range(5)))
    commit_rows(folder, [5])
    compact(folder)
    commit_rows(folder, [6])
    assert_same_rows(folder.table("rows").select("key"), zip(range(7)))


def test_auto_compact_merges_similar_sized_files_and_skips_large_files(folder):
    commit_rows(folder, [0], os.urandom(5 << 20))
    commit_rows(folder, [1], os.urandom(2 << 20))
    for key in range(2, 12):
        commit_rows(folder, [key])
        auto_compact(folder, file_bytes=16 << 20, fan_in=3)
        assert len(folder.latest().extents("rows")) <= 4
    assert [extent.number for extent in folder.latest().earlier[:2]] == [1, 2]
    assert [
        extent.number for extent in compact(folder, file_bytes=16 << 20).earlier
    ] == [1]
    assert_same_rows(folder.table("rows").select("key"), zip(range(12)))


def test_retracted_rows_are_filtered_without_shuffle_and_purged_by_compaction(
    spark, folder, monkeypatch
):
    def replace_rows(retracted_range, added_range, data):
        with folder.new_version(adds="rows") as version:
            df = spark.range(*added_range).selectExpr(
                "id AS key", f"binary('{data}') AS data", "'a' AS part"
            )
            version.save("rows", df, partition_by=["part"])
            version.save("notes", df.select("data").limit(1))
            version.retract(spark.range(*retracted_range).toDF("key"))

    commit_rows(folder, [0, 1, 2, 3], b"first")
    replace_rows((1, 4), (2, 4), "second")
    replace_rows((3, 4), (3, 5), "third")
    expected = [(0, b"first"), (2, b"second"), (3, b"third"), (4, b"third")]
    assert_same_rows(folder.table("rows").drop("part"), expected)
    assert "Exchange hashpartitioning" not in get_executed_plan(folder.table("rows"))

    monkeypatch.setattr(versions, "_FEW_RETRACTIONS_BYTES", 10)
    auto_compact(folder)
    latest = folder.latest()
    assert (latest.number, latest.earlier, latest.retractions) == (4, [], None)
    assert_same_rows(latest.table("rows").drop("part"), expected)
    assert_same_rows(latest.table("notes"), [(b"third",)])


def test_bucketed_table_is_compacted_per_bucket_without_shuffle(spark, folder):
    bucket_spec = BucketSpec("key", 3)
    sc = spark.sparkContext
    for start in (0, 15, 30):
        df = spark.range(start, start + 20).selectExpr(
            "id AS key", f"binary('{start}') AS data", "'a' AS part"
        )
        with folder.new_version(adds="rows") as version:
            version.save(
                "rows", bucket_spec.deal(df), partition_by=["part"], buckets=bucket_spec
            )
            version.retract(df.select("key"))
    sc.setLocalProperty("spark.jobGroup.id", "compacting")
    compacted_df = compact(folder).table("rows")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        compacted_df, [(key, b"%d" % min(key - key % 15, 30), "a") for key in range(50)]
    )
    assert len(compacted_df.inputFiles()) == 3 and "Exchange" not in get_executed_plan(
        compacted_df.groupBy("key").count()
    )
    tracker = sc.statusTracker()
    assert {
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("compacting")
    } == {1}
    with pytest.raises(ValueError, match="has the buckets"), folder.new_version(
        adds="rows"
    ) as version:
        version.save("rows", df, partition_by=["part"])


def test_tables_are_complete_without_obsolete_directories(spark, folder, tmp_path):
    assert list(folder.unneeded()) == []
    commit_rows(folder, [0, 2], os.urandom(1 << 20))
    commit_rows(folder, [1])
    with folder.new_version(adds="rows") as version:
        df = spark.sql("SELECT 3L AS key, binary('') AS data, 'a' AS part")
        version.save("rows", df, partition_by=["part"])
        version.save("notes", df.select("key"))
        version.retract(spark.sql("SELECT 2L AS key"))
    compact(folder, file_bytes=1 << 20)
    to_local_path(f"{folder.folder}/v000005/unfinished").mkdir(parents=True)
    obsolete_paths = [to_local_path(path) for path in folder.unneeded()]
    assert obsolete_paths == [
        to_local_path(folder.folder) / name for name in ("v000002", "v000003/rows")
    ]

    def ignore_obsolete(parent, names):
        return [
            name
            for name in names
            if to_local_path(f"{parent}/{name}") in obsolete_paths
        ]

    pruned_folder = OutputFolder(
        spark,
        str(
            shutil.copytree(
                to_local_path(folder.folder), tmp_path / "rest", ignore=ignore_obsolete
            )
        ),
    )
    assert_same_rows(pruned_folder.table("rows").select("key"), zip([0, 1, 3]))
    assert_same_rows(pruned_folder.table("notes"), [(3,)])
    assert list(pruned_folder.unneeded()) == []


def test_streaming_output_is_auto_compacted(spark, tmp_path, folder):
    (input_dir := tmp_path / "arrivals").mkdir()
    for start, end in ((0, 8), (8, 10)):
        for key in range(start, end):
            pq.write_table(
                pa.table({"key": [key], "part": ["a"]}), input_dir / f"{key}.parquet"
            )
        reader = spark.readStream.schema("key bigint, part string").option(
            "maxFilesPerTrigger", 1
        )
        df = ForeachBatchTable(
            reader.parquet(str(input_dir)), lambda x: x, folder.folder, "rows", ["part"]
        ).catch_up()
        assert_same_rows(df.select("key"), zip(range(end)))
    assert len(df.inputFiles()) == 3
