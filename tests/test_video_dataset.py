import re
from unittest import mock

import pytest
import yaml

from clipworks.kernels.containers import EncodingError, RawVideo
from clipworks.operators import videos as operators
from clipworks.plans import video_dataset
from clipworks.queries import clips, videos
from clipworks.queries.sql import load_statements
from clipworks.sinks.files import StagedVideos, copy_videos
from clipworks.sinks.versions import OutputFolder
from clipworks.sources.media import scan_folder
from clipworks.sources.tables import TableCollection
from tests import naive
from tests.made_up import timestamp_at, make_instance, make_noise_frames, encode_video
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    to_local_path,
    read_rows,
    run_sql,
    read_text_lines,
    write_collection,
)


def parse_box(text):
    parts = (text or "").strip("[]").split(",")
    if len(parts) == 4 and all(
        re.fullmatch(r" *[+-]?[0-9]+ *", p) and -(2**31) <= int(p) < 2**31
        for p in parts
    ):
        return [int(part) for part in parts]
    return None


def expected_crop(data_dir, video_id, box):
    """Return (error, None) on failure, or (None, grayscale crop) on success."""
    if error := naive.verdict(naive.videos(data_dir), video_id):
        return error, None
    if not naive.is_complete_bbox(box):
        return "Bbox parsing error", None
    video, (x1, y1, x2, y2) = naive.videos(data_dir)[video_id], box
    if not (0 <= x1 < x2 <= video.width and 0 <= y1 < y2 <= video.height):
        return "Crop failed", None
    return None, naive.to_grayscale(video.frames[:, y1:y2, x1:x2])


def expected_outcomes(data_dir):
    rows, last_crops = [], {}
    for row in sorted(
        read_rows(data_dir, "manifest_rows"), key=lambda row: row["row_no"]
    ):
        video_id = naive.pad_video_id(row["video_id"])
        error, gray_crop = expected_crop(data_dir, video_id, parse_box(row["bbox"]))
        crop_stats = (
            [None] * 4 if error else [*gray_crop.shape, naive.checksum(gray_crop)]
        )
        rows.append((row["row_no"], video_id, error is None, error, *crop_stats))
        if not error:
            last_crops[video_id] = gray_crop
    return rows, last_crops


def read_video_files(folder):
    return {
        file.name.removesuffix(".mp4"): file.read_bytes()
        for file in to_local_path(folder).glob("*")
    }


def assert_contains_crops(folder, crops):
    written_videos = read_video_files(folder)
    assert written_videos.keys() == crops.keys()
    for video_id, content in written_videos.items():
        assert (naive.decode(content).frames == crops[video_id][..., None]).all()


def test_verify_media_matches_reference(spark, data_dir, output):
    videos_by_id = naive.videos(data_dir)
    expected = []
    for video_id in {
        naive.pad_video_id(row["video_id"])
        for row in read_rows(data_dir, "manifest_rows")
    } - {None}:
        error = naive.verdict(videos_by_id, video_id)
        video = videos_by_id.get(video_id)
        expected.append(
            (
                video_id,
                error is None,
                error,
                video and video.fps,
                video and video.declared,
            )
        )
    assert_same_rows(videos.verify_media(spark, data_dir, output), expected)
    n_valid = sum(row[1] for row in expected)
    assert OutputFolder(spark, output).latest().report == {
        "n_valid": n_valid,
        "n_invalid": len(expected) - n_valid,
    }


def test_expand_boxes_computes_crop_windows(spark, data_dir):
    expected = []
    for item in naive.read_instances(data_dir):
        if naive.is_complete_bbox(item["bbox"]) and (
            video := naive.videos(data_dir).get(item["video_id"])
        ):
            x1, y1, x2, y2 = naive.get_crop_window(item["bbox"], video)
            expected.append(
                (
                    item["entry_no"],
                    item["pos"],
                    item["video_id"],
                    x1,
                    y1,
                    x2,
                    y2,
                    x2 <= x1 or y2 <= y1,
                )
            )
    assert_same_rows(videos.expand_boxes(spark, data_dir), expected)


def test_clean_videos_writes_crops_failures_and_manifest(spark, data_dir, output):
    expected, last_crops = expected_outcomes(data_dir)
    assert_same_rows(videos.clean_videos(spark, data_dir, output), expected)

    version = OutputFolder(spark, output).latest()
    assert_contains_crops(version.path("processed_videos"), last_crops)
    failed_rows = [
        {"video_id": row[1] or "", "error": row[3]} for row in expected if not row[2]
    ]
    assert read_csv_rows(version.path("failures")) == failed_rows
    retained_row_nos = [row[0] for row in expected if row[1] in last_crops]
    assert [
        int(row["row_no"]) for row in read_csv_rows(version.path("manifest"))
    ] == retained_row_nos
    assert version.report == {
        "n_total": len(expected),
        "n_succeeded": len(expected) - len(failed_rows),
        "n_failed": len(failed_rows),
        "success_pct": pytest.approx(100 - 100 * len(failed_rows) / len(expected)),
        "n_removed": len(expected) - len(retained_row_nos),
    }


def test_clean_videos_handles_thousands_of_boxes_per_video_without_failures(
    spark, tmp_path, output
):
    boxes = [
        [x1, y1, x2, y2]
        for x1 in range(10)
        for y1 in range(5)
        for x2 in range(11, 21)
        for y2 in range(7, 13)
    ]
    data_dir = write_collection(
        tmp_path,
        videos=[("00001", timestamp_at(0), encode_video(make_noise_frames(40)))],
        manifest_rows=[
            (n, "1", str(box), "train", "a", None)
            for n, box in enumerate(boxes + boxes[:77])
        ],
    )
    expected, last_crops = expected_outcomes(data_dir)
    assert_same_rows(videos.clean_videos(spark, data_dir, output), expected)
    version = OutputFolder(spark, output).latest()
    assert_contains_crops(version.path("processed_videos"), last_crops)
    assert not to_local_path(version.path("failures")).exists()


def test_batch_boxes_distributes_skewed_video_across_partitions(spark, awkward_dir):
    boxes_df = spark.range(500).selectExpr(
        "id AS row_no", "'00001' AS video_id", "array(0, 0, 1, int(id)) AS box"
    )
    batches_df = operators.batch_boxes_by_video(
        boxes_df, TableCollection(spark, awkward_dir)["videos"], size=20
    )
    rows = (
        batches_df.selectExpr(
            "bundle", "boxes.last_row", "spark_partition_id() AS task"
        )
        .orderBy("bundle")
        .collect()
    )
    assert (
        sorted(n for row in rows for n in row.last_row) == list(range(500))
        and rows[0].last_row[0] == 499
    )
    assert (
        len({row.task for row in rows}) > 2
        and max(len(row.last_row) for row in rows) < 40
    )


def test_videos_not_in_manifest_are_never_opened(spark, tmp_path):
    (tmp_path / "00001.mp4").write_bytes(encode_video(make_noise_frames(3)))
    locations = [("00001", f"{tmp_path}/00001.mp4"), ("00002", "unknown:/store")]
    files_df = spark.createDataFrame(locations, "video_id string, location string")
    manifest_df = spark.sql("SELECT 0L AS row_no, '1' AS video_id, '0,0,2,2' AS bbox")
    assert video_dataset.verify_media(manifest_df, files_df).report["n_valid"] == 1
    assert video_dataset.clean_videos(manifest_df, files_df).report["n_succeeded"] == 1


def test_codec_errors_are_reported_and_write_no_video_file(
    spark, tmp_path, output, monkeypatch
):
    # The MP4 file is synthetic and the encoder failure is mocked.
    def map_with_failing_encoder(df, func, *schema, **options):
        def failing_func(record):
            with mock.patch.object(
                RawVideo, "encode_gray", side_effect=EncodingError("Encoding failed")
            ):
                return list(func(record))

        return map_records(
            df,
            lambda x: failing_func(x) if x["video_id"] == "00001" else func(x),
            *schema,
            **options,
        )

    map_records = operators.map_records
    monkeypatch.setattr(operators, "map_records", map_with_failing_encoder)
    contents = [encode_video(make_noise_frames(3))] * 2 + [
        b"\0\0\0\x0cftypisom\0\0\0\x08moov"
    ]
    data_dir = write_collection(
        tmp_path,
        videos=[
            (f"0000{n}", timestamp_at(0), content) for n, content in enumerate(contents)
        ],
        manifest_rows=[(n, str(n), "0,0,2,2", "train", "a", None) for n in range(3)],
        annotations=[(0, "a", [make_instance("00002", [0, 0, 2, 2])])],
        clip_index=[("00002", "train", [0, 0, 9], 0)],
    )
    errors = [
        row.error
        for row in videos.clean_videos(spark, data_dir, output)
        .orderBy("row_no")
        .collect()
    ]
    assert errors == [None, "Encoding failed", "Codec not installed"]
    version = OutputFolder(spark, output).latest()
    assert (
        list(read_video_files(version.path("processed_videos"))) == ["00000"]
        and version.report["n_removed"] == 2
    )

    for _ in range(2):
        assert clips.resume_clip_preparation(
            spark, data_dir, f"{tmp_path}/clips"
        ).isEmpty()
        assert OutputFolder(spark, f"{tmp_path}/clips").latest().report["no_codec"] == 1


def test_export_dataset_writes_videos_labels_and_descriptor_on_every_run(
    spark, data_dir, output
):
    content_by_id = {
        row["video_id"]: row["content"] for row in read_rows(data_dir, "videos")
    }
    class_names = [
        row["gloss"]
        for row in sorted(
            read_rows(data_dir, "vocabulary"), key=lambda row: row["line_no"]
        )
    ]
    expected = (
        run_sql(load_statements()["export_dataset"], data_dir)
        .sort_by("row_no")
        .to_pylist()
    )
    for _ in range(2):
        videos.export_dataset(spark, data_dir, output)
        version = OutputFolder(spark, output).latest()
        for split in ("train", "test"):
            rows = [row for row in expected if row["split"] == split]
            label_lines = [row["line"] for row in rows if row["line"]]
            expected_videos = {
                row["video_id"]: content_by_id[row["video_id"]] for row in rows
            }
            assert (
                read_video_files(version.path(f"data/videos/{split}"))
                == expected_videos
            )
            assert (
                read_text_lines(version.path(f"data/labels/split={split}"))
                == label_lines
            )
            n_manifest = sum(
                row["split"] == split for row in read_rows(data_dir, "manifest_rows")
            )
            counts = {
                "copied": len(rows),
                "missing": n_manifest - len(rows),
                "unlabelled": len(rows) - len(label_lines),
            }
            assert version.report[split] == counts
        descriptor = yaml.safe_load(
            to_local_path(version.path("data/dataset.yaml")).read_text()
        )
        folders = {
            "path": "data",
            "train": "data/videos/train",
            "test": "data/videos/test",
        }
        assert descriptor == {**folders, "nc": len(class_names), "names": class_names}


def expected_stages(data_dir):
    manifest = run_sql(load_statements()["build_manifest"], data_dir).to_pylist()
    manifest.sort(key=lambda row: (row["entry_no"], row["pos"]))
    crop_results = [
        (row["video_id"], expected_crop(data_dir, row["video_id"], row["bbox"])[1])
        for row in manifest
    ]
    crops = {
        video_id: gray_crop
        for video_id, gray_crop in crop_results
        if gray_crop is not None
    }
    counts, exports = [], {}
    for split in ("train", "test"):
        split_rows = [row for row in manifest if row["split"] == split]
        cleaned_ids = [
            row["video_id"] for row in split_rows if row["video_id"] in crops
        ]
        labels = {row["video_id"]: row["gloss_encode"] for row in reversed(split_rows)}
        label_lines = [
            f"{video_id}.mp4 {labels[video_id]}"
            for video_id in cleaned_ids
            if labels[video_id] is not None
        ]
        n_instances = sum(
            item["split"] == split for item in naive.read_instances(data_dir)
        )
        counts.append(
            (
                split,
                n_instances,
                len(split_rows),
                len(cleaned_ids),
                len(set(cleaned_ids)),
                len(label_lines),
            )
        )
        exports[split] = label_lines, {
            video_id: crops[video_id] for video_id in cleaned_ids
        }
    return counts, exports


def assert_exported(spark, output, exports):
    export_version = OutputFolder(
        spark, OutputFolder(spark, output).latest().path("exported")
    ).latest()
    for split, (label_lines, crops) in exports.items():
        assert (
            read_text_lines(export_version.path(f"data/labels/split={split}"))
            == label_lines
        )
        assert_contains_crops(export_version.path(f"data/videos/{split}"), crops)


@pytest.mark.parametrize("collection", ["sample_dir", "empty_dir"])
def test_annotations_to_dataset(spark, request, collection, output):
    data_dir = request.getfixturevalue(collection)
    counts, exports = expected_stages(data_dir)
    assert_same_rows(videos.annotations_to_dataset(spark, data_dir, output), counts)
    assert_exported(spark, output, exports)


def test_annotations_to_dataset_skips_completed_stages_on_resume(
    spark, awkward_dir, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(video_dataset, "write_descriptor", raise_interrupted)
        videos.annotations_to_dataset(spark, awkward_dir, output)
    assert OutputFolder(spark, output).latest() is None

    monkeypatch.setattr(video_dataset, "build_manifest", raise_interrupted)
    monkeypatch.setattr(video_dataset, "clean_videos", raise_interrupted)
    counts, exports = expected_stages(awkward_dir)
    assert_same_rows(videos.annotations_to_dataset(spark, awkward_dir, output), counts)
    assert_exported(spark, output, exports)


def test_restart_with_different_input_matches_fresh_run(
    spark, awkward_dir, empty_dir, output
):
    interrupt_export = mock.patch.object(
        video_dataset, "export_dataset", side_effect=InterruptedError
    )
    with interrupt_export, pytest.raises(InterruptedError):
        videos.annotations_to_dataset(spark, empty_dir, output)
    counts, exports = expected_stages(awkward_dir)
    assert_same_rows(videos.annotations_to_dataset(spark, awkward_dir, output), counts)
    assert_exported(spark, output, exports)


def test_scan_media_includes_empty_hidden_and_nested_files(
    spark, awkward_dir, tmp_path
):
    files = {
        "00005.mp4": b"12345",
        "a/empty.mp4": b"",
        "a/b/_x.y.mp4": b"1",
        "a/notes.txt": b"not a video",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    expected = [
        ("00005", "00005.mp4", 5, 19),
        ("empty", "empty.mp4", 0, 1),
        ("_x.y", "_x.y.mp4", 1, 0),
    ]
    assert_same_rows(videos.scan_media(spark, awkward_dir, str(tmp_path)), expected)


def test_clean_videos_gives_same_outcomes_for_folder_and_table_sources(
    spark, awkward_dir, output
):
    tables = TableCollection(spark, awkward_dir)
    copy_videos(tables["videos"], output).collect()
    version = video_dataset.clean_videos(
        tables["manifest_rows"], scan_folder(spark, output)
    )
    assert_same_rows(version.table("outcomes"), expected_outcomes(awkward_dir)[0])


def test_purge_deletes_only_staged_files_whose_latest_attempt_failed(spark, tmp_path):
    log_rows = [
        (1, 1, "recovered", False, None, timestamp_at(1)),
        (2, 1, "recovered", True, None, timestamp_at(1)),
        (4, 1, "relapsed", True, None, None),
        (3, 1, "relapsed", None, None, timestamp_at(0)),
        *(
            (5 + n, 1, video_id, False, None, timestamp_at(0))
            for n, video_id in enumerate(["../up", "foreign", "stuck", None])
        ),
    ]
    staged_ids = ["recovered", "relapsed", "../up", "stuck", "untried"]
    data_dir = write_collection(
        tmp_path,
        transcode_log=log_rows * 2,
        videos=[(v, timestamp_at(0), b"") for v in staged_ids],
    )
    tables = TableCollection(spark, data_dir)
    staged_videos = StagedVideos(tables["videos"])
    staging_dir = to_local_path(staged_videos.folder)
    (staging_dir / "foreign.mp4").write_bytes(b"put here by someone else")
    (staging_dir / "stuck.mp4").unlink()
    (staging_dir / "stuck.mp4").mkdir()

    version = video_dataset.purge_failed_outputs(staged_videos, tables["transcode_log"])
    expected = [
        ("relapsed", 3, True),
        ("../up", 5, True),
        ("foreign", 6, False),
        ("stuck", 7, False),
    ]
    assert_same_rows(version.table("purged").drop("delete_error"), expected)
    assert version.report == {"n_deleted": 2, "n_undeletable": 1}
    assert {file.stem for file in staging_dir.iterdir()} == {
        "recovered",
        "foreign",
        "stuck",
        "untried",
    }
