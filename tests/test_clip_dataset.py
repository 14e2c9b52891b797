import numpy as np
import pytest
from pyspark.sql import functions as F
from clipworks.operators.clips import ClipFormat
from clipworks.operators.index import build_clip_entries
from clipworks.plans import clip_dataset
from clipworks.queries import clips
from clipworks.sinks.versions import OutputFolder, Version
from clipworks.sources.media import decode_clip
from clipworks.sources.tables import TableCollection
from tests import naive
from tests.made_up import timestamp_at
from tests.support import assert_same_rows, read_csv_rows, read_rows, write_rows


def expected_outcomes(data_dir):
    return [
        (
            entry["video_id"],
            entry["subset"],
            status,
            n_kept,
            None if clip is None else naive.checksum(clip),
        )
        for entry, status, n_kept, clip in naive.clips(data_dir)
    ]


def test_prepared_clips_load_as_normalized_float32(spark, data_dir, output):
    expected = naive.clips(data_dir)
    assert_same_rows(
        clips.prepare_clips(spark, data_dir, output), expected_outcomes(data_dir)
    )

    version = OutputFolder(spark, output).latest()
    assert version.report["n_without_file"] == len(
        read_rows(data_dir, "clip_index")
    ) - len(expected)
    train_rows = (
        spark.read.parquet(version.path("clips/status=ok/part=train"))
        .toArrow()
        .to_pylist()
    )
    expected_clips = {
        e["video_id"]: clip
        for e, status, _, clip in expected
        if status == "ok" and e["subset"] == "train"
    }
    assert sorted(row["video_id"] for row in train_rows) == sorted(expected_clips)
    for row in train_rows:
        np.testing.assert_array_equal(
            decode_clip(row),
            expected_clips[row["video_id"]].astype(np.float32) / 255,
            strict=True,
        )


def test_custom_format_clips_pass_validation(spark, awkward_dir, output):
    tables = TableCollection(spark, awkward_dir)
    clip_format = ClipFormat(n_frames=40, size=6, margin_percent=0)
    with pytest.raises(FileNotFoundError):
        clips.check_clips(spark, awkward_dir, clips_dir=output)
    clip_dataset.prepare_clips(
        tables["clip_index"],
        tables["annotations"],
        tables["videos"],
        output,
        clip_format,
    )
    validation_df = clips.check_clips(
        spark, awkward_dir, clips_dir=output, n_frames=40, size=6
    )
    assert {row.verdict for row in validation_df.collect()} == {"ok"}


def test_resume_processes_each_video_exactly_once(
    spark, awkward_dir, output, monkeypatch
):
    tables = TableCollection(spark, awkward_dir)
    original_save = Version.save
    in_first_batch = F.col("video_id") < "00010"

    def run(*batches):
        return clip_dataset.prepare_remaining_clips(
            tables["clip_index"], tables["annotations"], batches, output
        )

    def fail_before_second_commit(version, *args, **kwargs):
        original_save(version, *args, **kwargs)
        if version.number == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "save", fail_before_second_commit)
        run(
            tables["videos"].filter(in_first_batch),
            tables["videos"].filter(~in_first_batch),
        )
    run(
        tables["videos"].withColumn(
            "content", F.when(in_first_batch, F.lit(b"")).otherwise(F.col("content"))
        )
    )
    assert run(tables["videos"]) == []

    outcomes = expected_outcomes(awkward_dir)
    expected = [
        (v, subset, status, checksum, 1 + (v >= "00010"))
        for v, subset, status, _, checksum in outcomes
    ]
    assert_same_rows(
        clips.resume_clip_preparation(spark, awkward_dir, output), expected
    )
    written_df = (
        clip_dataset.read_published_clips(spark, output)
        .filter("data IS NOT NULL")
        .select("video_id")
    )
    assert_same_rows(written_df, [row[:1] for row in expected if row[2] == "ok"])


def test_downstream_jobs_read_clips_from_all_runs(spark, awkward_dir, output):
    tables = TableCollection(spark, awkward_dir)
    first_batch_df = tables["videos"].filter("video_id < '00005'")
    clip_dataset.prepare_clips(
        tables["clip_index"], tables["annotations"], first_batch_df, output
    )
    expected = {
        naive.get_clip_path(entry)
        for entry, status, _, _ in naive.clips(awkward_dir)
        if status == "ok"
    } - {None}
    for _ in range(2):
        assert {
            row.run
            for row in clips.resume_clip_preparation(
                spark, awkward_dir, output
            ).collect()
        } == {1, 2}
        assert_same_rows(
            clips.check_clips(spark, awkward_dir, clips_dir=output).select("path"),
            zip(expected),
        )


def test_resume_without_videos_returns_no_rows(spark, empty_dir, output):
    assert clips.resume_clip_preparation(spark, empty_dir, output).isEmpty()


def test_batches_respect_byte_limit_and_contain_each_row_once(spark, tmp_path):
    rng = np.random.default_rng(0)
    table_dir = tmp_path / "videos.parquet"
    rows = [(str(n), timestamp_at(n), rng.bytes(10_000)) for n in range(50)]
    for n, file_rows in enumerate([*zip(rows[:40]), rows[40:]]):
        write_rows(table_dir / f"part {n}.parquet", "videos", file_rows)
    batches = [
        batch_df.collect()
        for batch_df in TableCollection(spark, str(tmp_path)).instalments(
            "videos", 25_000
        )
    ]
    assert [len(batch) for batch in batches] == [2] * 25
    assert sorted(int(row.video_id) for batch in batches for row in batch) == list(
        range(50)
    )


def test_index_to_dataset_ignores_previous_output(
    spark, sample_dir, awkward_dir, empty_dir, output
):
    for data_dir in (sample_dir, awkward_dir, empty_dir):
        valid_entries = [
            e
            for e, status, _, _ in naive.clips(data_dir)
            if status == "ok" and e["subset"] in naive.SUBSETS
        ]
        classes = naive.find_common_classes(valid_entries)
        expected = [
            (
                entry["video_id"],
                entry["subset"],
                old_class_id,
                classes.index(old_class_id),
                naive.get_clip_path(entry),
            )
            for entry in valid_entries
            if (old_class_id := naive.parse_action(entry)[0]) in classes
        ]
        assert_same_rows(clips.index_to_dataset(spark, data_dir, output), expected)
        version = OutputFolder(spark, output).latest()
        assert version.report["n_common_classes"] == len(classes)
        assert version.report["n_val"] == len(
            read_csv_rows(version.path("final_manifests/part=val"))
        )


def test_final_manifests_are_in_index_order(spark, awkward_dir, output):
    clips.finalize_splits(spark, awkward_dir, output)
    version = OutputFolder(spark, output).latest()
    cleaned, final = (
        read_csv_rows(version.path(f"{stage}_manifests/part=train"))
        for stage in ("cleaned", "final")
    )
    assert [row["class_id"] for row in cleaned] == ["2", "10", *["5000"] * 11, "9", "9"]
    assert [row["class_id"] for row in final] == ["0", "2", *["3"] * 11, "1", "1"]
    assert final[1] == {
        "video_id": "00003",
        "subset": "train",
        "action": "[10, 1, 45]",
        "class_id": "2",
        "start_frame": "1",
        "end_frame": "45",
        "bbox": "[0, 1, 20, 11]",
        "tensor_path": "clips/train/00003.pt",
        "file_exists": "True",
    }


def test_frame_differences(spark, data_dir):
    expected = [
        (path, t, np.abs(clip[t] - clip[t - 1]).mean(), (clip == clip[0]).all())
        for path, clip in naive.sound_clips(data_dir).items()
        for t in range(1, len(clip))
    ]
    assert_same_rows(clips.frame_differences(spark, data_dir), expected)
