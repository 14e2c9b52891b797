"""Tests that jobs produce the same results when tasks fail and are retried after doing all their work, including file writes."""

import pytest
from pyspark import TaskContext

from clipworks.plans import video_dataset
from clipworks.queries import clips, videos
from clipworks.sinks.files import StagedVideos
from clipworks.sinks.versions import OutputFolder
from clipworks.sources.tables import TableCollection
from tests.support import assert_same_rows


def purge(spark, data_dir, output):
    tables = TableCollection(spark, data_dir)
    staged_videos = StagedVideos(tables["videos"])
    return video_dataset.purge_failed_outputs(
        staged_videos, tables["transcode_log"], output
    ).table("purged")


def fail_first_task_attempts(monkeypatch, spark):
    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if (
                task_context.attemptNumber() == 0
                and task_context.partitionId() % 3 == 0
            ):
                raise ConnectionError("This loss of a task is made up for the test.")

        return original_map_in_arrow(df, run_then_fail, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize(
    "query",
    [
        videos.clean_videos,
        videos.export_dataset,
        purge,
        clips.prepare_clips,
    ],
)
def test_task_retries_produce_same_results_reports_and_files(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    def run_query(output_dir):
        rows = query(spark, awkward_dir, str(output_dir)).toArrow()
        version = OutputFolder(spark, str(output_dir)).latest()
        files = {
            file.relative_to(output_dir): file.read_bytes()
            for file in output_dir.rglob("*.mp4")
        }
        return rows, version and version.report, files

    expected_rows, *expected_output = run_query(tmp_path / "undisturbed")
    fail_first_task_attempts(monkeypatch, spark)
    actual_rows, *actual_output = run_query(tmp_path / "retried")
    assert_same_rows(actual_rows, expected_rows)
    assert actual_output == expected_output
