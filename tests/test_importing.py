import json
import os

from clipworks.queries import clips, intake, manifests, videos
from clipworks.sinks.versions import OutputFolder
from clipworks.sources.text import read_csv
from tests.made_up import make_instance, make_noise_frames, encode_video
from tests.support import assert_same_rows


def test_imported_collection_is_readable_by_downstream_jobs(spark, tmp_path, output):
    files = {
        "labels/b 2.json": json.dumps(
            [
                {
                    "gloss": "river",
                    "instances": [make_instance("00042", [1, 1, 9, 9], "test")],
                }
            ]
        ),
        "labels/a.json": json.dumps(
            [
                {
                    "gloss": "no",
                    "instances": [
                        make_instance(42, [0, 0, 0, 0]),
                        make_instance("7", None),
                    ],
                }
            ]
        ),
        "labels/c.json": "[",
        "index/2.json": json.dumps({"00042": {"subset": "test", "action": [3, 1, 9]}}),
        "index/1.json": json.dumps({"00042": {"subset": "val", "action": [3, 1, 2]}}),
        "missing.txt": "7\n",
        "classes.txt": "3\triver\n4\tno\nno code\n",
        "videos/old/00042.mp4": b"an older take, made up for the test",
        "videos/00042.mp4": encode_video(make_noise_frames(6)),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    os.utime(tmp_path / "videos/old/00042.mp4", (0, 0))

    paths = (
        str(tmp_path / name)
        for name in ("videos", "labels", "index", "missing.txt", "classes.txt")
    )
    counts = dict(intake.import_collection(spark, *paths, output).collect())
    expected_row_counts = dict(
        annotations=2,
        clip_index=1,
        inbox_files=7,
        manifest_rows=3,
        videos=1,
        vocabulary=2,
    )
    assert counts == expected_row_counts | dict(
        broken_files=1, malformed_lines=1, shadowed_videos=1
    )
    collection_dir = OutputFolder(spark, output).latest().folder
    manifest_df = (
        manifests.build_manifest(spark, collection_dir)
        .orderBy("entry_no")
        .select("video_id", "gloss_encode")
    )
    assert manifest_df.collect() == [("00042", 4), ("00042", 3)]
    assert_same_rows(
        clips.prepare_clips(spark, collection_dir).drop("checksum"),
        [("00042", "test", "ok", 4)],
    )
    outcomes = videos.clean_videos(spark, collection_dir).orderBy("row_no").collect()
    assert [row.error for row in outcomes] == ["Crop failed", "File not found", None]


def test_csv_rows_are_numbered_across_files_in_filename_order(spark, tmp_path):
    for n in range(12):
        (tmp_path / f"{n:02d}.csv").write_text(
            "video_id\n" + "".join(f"{n:02d}{m:03d}\n" for m in range(n * 7 % 12))
        )
    rows = read_csv(spark, str(tmp_path), "video_id string", numbered=True).collect()
    assert len({row.row_no for row in rows}) == 66
    assert sorted(rows) == sorted(rows, key=lambda row: row.video_id)
