"""Test that incremental refreshes detect, read and reprocess only changed input. All file corruption is synthetic."""

import json
import os
from collections import Counter
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clipworks.operators.clips import ClipFormat, as_clip_table
from clipworks.operators.index import build_clip_entries, get_latest_boxes
from clipworks.plans import refresh
from clipworks.queries import clips
from clipworks.queries.sql import load_statements
from clipworks.sinks.compaction import compact
from clipworks.sinks.versions import OutputFolder, fingerprint
from clipworks.sources.ledger import (
    fetch_content,
    build_file_inventory,
    with_content_address,
)
from clipworks.sources.media import scan_folder
from clipworks.sources.tables import TableCollection
from tests import naive
from tests.made_up import (
    timestamp_at,
    make_edge_case_tables,
    make_instance,
    make_noise_frames,
    encode_video,
)
from tests.support import (
    ARROW_SCHEMAS,
    assert_same_rows,
    read_csv_rows,
    to_local_path,
    read_rows,
    run_sql,
    write_collection,
    write_rows,
)
from tests.test_scaling import assert_join_avoids_media_shuffle


def take(seed):
    return encode_video(make_noise_frames(9, seed=100 + seed))


def apply_deliveries(data_dir, folder):
    """Write a copy of the collection with its deliveries applied; return it and each video's source file number."""
    sent_at = {
        file["file_no"]: file["sent_at"] for file in read_rows(data_dir, "inbox_files")
    }
    instances = run_sql(
        load_statements()["read_annotation_files"], data_dir
    ).to_pylist()
    instances.sort(
        key=lambda x: (sent_at[x["file_no"]], x["file_no"], x["entry_pos"], x["pos"])
    )
    annotations = [*read_rows(data_dir, "annotations"), (2**62, None, instances)]

    sort_keys = {
        entry["video_id"]: (0, entry["row_no"])
        for entry in read_rows(data_dir, "clip_index")
    }
    merged = {
        x["video_id"]: x
        for x in run_sql(
            load_statements()["merge_index_deliveries"], data_dir
        ).to_pylist()
    }
    for record in run_sql(load_statements()["read_index_files"], data_dir).to_pylist():
        if merged[record["video_id"]]["file_no"] == record["file_no"]:
            sort_keys.setdefault(
                record["video_id"], (1, record["file_no"], record["pos"])
            )
    index = [
        merged[video_id] | {"row_no": n}
        for n, video_id in enumerate(sorted(sort_keys, key=sort_keys.get))
    ]

    videos = read_rows(data_dir, "videos")
    videos += [
        x | {"video_id": x["file_name"][:-4]}
        for x in read_rows(data_dir, "inbox_videos")
        if is_video(x)
    ]
    latest = {
        x["video_id"]: x
        for x in sorted(videos, key=lambda x: (x["modified_at"], x.get("file_no", 0)))
    }
    applied_dir = write_collection(
        folder, annotations=annotations, clip_index=index, videos=latest.values()
    )
    return applied_dir, {video_id: x.get("file_no") for video_id, x in latest.items()}


def is_video(delivery):
    return delivery["file_name"].endswith(".mp4")


def get_successful_entries(data_dir):
    return [
        e
        for e, status, _, _ in naive.clips(data_dir)
        if status == "ok" and e["subset"] in naive.SUBSETS
    ]


def get_retained_classes(data_dir):
    return naive.find_common_classes(get_successful_entries(data_dir))


def expected_outcomes_and_labels(data_dir):
    boxes = naive.get_latest_bboxes(data_dir)
    ok_entries = get_successful_entries(data_dir)
    classes = get_retained_classes(data_dir)
    outcomes = {
        e["video_id"]: (
            (e["subset"], e["action"], boxes.get(e["video_id"])),
            status,
            n and naive.checksum(clip),
        )
        for e, status, n, clip in naive.clips(data_dir)
    }
    return outcomes, {
        e["video_id"]: classes.index(class_id)
        for e in ok_entries
        if (class_id := naive.parse_action(e)[0]) in classes
    }


def expected_changes(data_dir, applied_dir, file_nos):
    (old, labels_before), (new, labels_after), rows = (
        expected_outcomes_and_labels(data_dir),
        expected_outcomes_and_labels(applied_dir),
        [],
    )
    for v, (request, *outcome) in new.items():
        change = (
            "replaced"
            if file_nos[v]
            else "unchanged" if v in old and old[v][0] == request else "corrected"
        )
        labels = labels_before.get(v), labels_after.get(v)
        rows.append(
            (
                v,
                request[0],
                file_nos[v],
                change if v in old else "new",
                *outcome,
                *labels,
            )
        )
    return rows


def assert_same_dataset(spark, output, expected_output):
    actual, expected = (
        OutputFolder(spark, folder).latest() for folder in (output, expected_output)
    )
    columns = (
        "video_id",
        "subset",
        "action",
        "bbox",
        "tensor_path",
        "status",
        "part",
        "shape",
        F.md5("data"),
    )
    assert_same_rows(
        actual.table("clips").select(*columns), expected.table("clips").select(*columns)
    )
    assert_same_rows(actual.table("class_mapping"), expected.table("class_mapping"))
    for name in (
        f"{stage}_manifests/part={subset}"
        for stage in ("cleaned", "final")
        for subset in naive.SUBSETS
    ):
        assert (
            read_csv_rows(actual.path(name)) == read_csv_rows(expected.path(name)) != []
        )


def corrupt_video_contents(file, keep):
    """Rewrite the file with one row per row group and corrupt the content of every video not in ``keep``."""
    table = pq.read_table(file)
    pq.write_table(table, file, row_group_size=1, use_dictionary=False)
    footer = pq.read_metadata(file)
    with open(file, "r+b") as parquet:
        for n, video_id in enumerate(table["video_id"].to_pylist()):
            if video_id not in keep:
                parquet.seek(footer.row_group(n).column(2).data_page_offset)
                parquet.write(
                    b"\xff" * footer.row_group(n).column(2).total_compressed_size
                )


@pytest.fixture
def delivered_dir(tmp_path):
    tables = make_edge_case_tables()
    entries = [
        ("00004", "train", 10),
        ("fresh", "val", 9),
        ("_unlisted", "test", 9),
        ("00006", "train", 5000),
    ]
    index = {
        video_id: {"subset": subset, "action": [class_id, 0, 45]}
        for video_id, subset, class_id in entries
    }
    boxes = [
        [{"instances": [make_instance("00009", box)]}]
        for box in ([1, 1, 9, 9], [2, 2, 8, 8], [1, 2])
    ]
    tables["inbox_files"] += [(9000, "index", timestamp_at(5), json.dumps(index))]
    tables["inbox_files"] += [
        (9001 + n, "annotations", timestamp_at(-9 * (n % 2)), json.dumps(x))
        for n, x in enumerate(boxes)
    ]
    delivered = [
        ("00000.mp4", 0),
        ("00003.mp4", 20),
        ("00007.mp4", 900),
        ("00007.mp4", 900),
        ("00007.mp4", 800),
    ]
    delivered += [
        ("5.mp4", 900),
        ("00005.MP4", 900),
        ("00005.mp4.part", 900),
        ("fresh.mp4", 0),
        ("stray.mp4", 0),
    ]
    tables["inbox_videos"] = [
        (n, name, timestamp_at(minutes), take(n))
        for n, (name, minutes) in enumerate(delivered, start=1)
    ]
    tables["inbox_videos"] += [(50, "exact.mp4", timestamp_at(900), b"")]
    return write_collection(
        tmp_path / "collection",
        **{x: rows for x, rows in tables.items() if "weights" not in x},
    )


def test_sample_refresh_matches_reference_implementation(
    spark, sample_dir, tmp_path, output
):
    clips.index_to_dataset(spark, sample_dir, output)
    expected = expected_changes(sample_dir, *apply_deliveries(sample_dir, tmp_path))
    assert_same_rows(clips.refresh_dataset(spark, sample_dir, output), expected)


def test_refresh_reads_only_changed_videos_and_matches_full_rebuild(
    spark, delivered_dir, tmp_path, output
):
    applied_dir, file_nos = apply_deliveries(delivered_dir, tmp_path / "applied")
    expected = expected_changes(delivered_dir, applied_dir, file_nos)
    initial_count = clips.index_to_dataset(spark, delivered_dir, output).count()
    corrupt_video_contents(
        f"{delivered_dir}/videos.parquet",
        {row[0] for row in expected if row[3] != "unchanged"},
    )

    with mock.patch.object(refresh, "_save_unused", side_effect=InterruptedError):
        pytest.raises(
            InterruptedError, clips.refresh_dataset, spark, delivered_dir, output
        )
    current = OutputFolder(spark, output).latest()
    assert (current.number, current.table("final").count()) == (1, initial_count)

    assert_same_rows(clips.refresh_dataset(spark, delivered_dir, output), expected)
    clips.index_to_dataset(spark, applied_dir, f"{tmp_path}/fresh")
    assert_same_dataset(spark, output, f"{tmp_path}/fresh")
    current = OutputFolder(spark, output).latest()
    change_counts = Counter(row[3] for row in expected)
    assert len(change_counts) == 4 and change_counts.items() <= current.report.items()
    assert current.report["n_with_file"] == len(expected) - change_counts["unchanged"]
    old, new = (
        {c: label for label, c in enumerate(get_retained_classes(x))}
        for x in (delivered_dir, applied_dir)
    )
    relabelled = [
        (c, old.get(c), new.get(c)) for c in old | new if old.get(c) != new.get(c)
    ]
    assert_same_rows(current.table("relabelled_classes"), relabelled)
    assert current.report["n_relabelled_classes"] == len(relabelled) > 0
    reasons = {"superseded": (2, 3, 5), "not_indexed": (6, 10), "misnamed": (7, 8)}
    unused = current.table("unused_deliveries").drop("file_name")
    assert_same_rows(
        unused, [(file_no, reason) for reason in reasons for file_no in reasons[reason]]
    )

    written_paths = set(to_local_path(output).rglob("*"))
    unchanged = [(*row[:3], "unchanged", *row[4:6], row[7], row[7]) for row in expected]
    assert_same_rows(clips.refresh_dataset(spark, delivered_dir, output), unchanged)
    assert set(to_local_path(output).rglob("*")) == written_paths


def test_bucketed_clips_join_without_shuffle_after_refresh_and_compaction(
    spark, delivered_dir, tmp_path, output
):
    applied_dir, _ = apply_deliveries(delivered_dir, tmp_path / "applied")
    expected = [
        (e["video_id"], n and naive.checksum(clip))
        for e, _, n, clip in naive.clips(applied_dir)
    ]
    clips.index_to_dataset(spark, delivered_dir, output, n_buckets=3)
    clips.refresh_dataset(spark, delivered_dir, output)
    folder = OutputFolder(spark, output)
    for version, n_extents in ((folder.latest(), 2), (compact(folder), 1)):
        assert len(version.extents("clips")) == n_extents
        assert_same_rows(
            version.table("clips").select("video_id", "checksum"), expected
        )
        requests = build_clip_entries(version.table("ledger")).selectExpr(
            "tensor_path AS path", "class_id"
        )
        assert_join_avoids_media_shuffle(
            requests, as_clip_table(version.table("clips")), "path"
        )


def test_folder_refresh_detects_changes_by_path_size_and_mtime(spark, tmp_path, output):
    def write_video_file(video_id, content, time=0):
        (folder / f"{video_id}.mp4").write_bytes(content)
        os.utime(folder / f"{video_id}.mp4", (time, time))

    def run_refresh(size=4):
        inputs = (
            tables["clip_index"],
            get_latest_boxes(tables["annotations"]),
            scan_folder(spark, str(folder)),
        )
        refreshed = refresh.refresh_dataset(*inputs, output, ClipFormat(size=size))
        outcomes = refreshed.changes.select("video_id", "checksum")
        assert_same_rows(
            OutputFolder(spark, output).table("clips").select(outcomes.columns),
            outcomes,
        )
        return dict(refreshed.changes.select("video_id", "change").collect())

    (folder := tmp_path / "videos").mkdir()
    index = [
        (video_id, naive.SUBSETS[n % 3], [1, 0, 9], n)
        for n, video_id in enumerate("abcd")
    ]
    boxes = [(0, "any", [make_instance(video_id, [0, 0, 9, 9]) for video_id in "abcd"])]
    tables = TableCollection(
        spark, write_collection(tmp_path, clip_index=index, annotations=boxes)
    )
    for video_id in "abcd":
        write_video_file(video_id, take(0))
    assert run_refresh() == dict.fromkeys("abcd", "new")
    write_video_file("a", take(1), time=9)
    write_video_file("b", take(2) + b"longer")
    (folder / "d.mp4").unlink()
    assert run_refresh() == {"a": "replaced", "b": "replaced", "c": "unchanged"}
    assert OutputFolder(spark, output).latest().report["removed"] == 1
    assert run_refresh(size=6) == dict.fromkeys("abc", "new")


def test_resume_skips_processed_videos_and_is_idempotent(spark, delivered_dir, output):
    videos = read_rows(delivered_dir, "videos")
    file = f"{delivered_dir}/videos.parquet"
    expected = [
        (e["video_id"], n and naive.checksum(clip))
        for e, _, n, clip in naive.clips(delivered_dir)
    ]
    write_rows(file, "videos", videos[::2])
    clips.resume_clip_preparation(spark, delivered_dir, output)
    write_rows(file, "videos", videos)
    corrupt_video_contents(file, {video["video_id"] for video in videos[1::2]})
    for _ in range(2):
        outcomes = clips.resume_clip_preparation(spark, delivered_dir, output)
        assert_same_rows(outcomes.select("video_id", "checksum"), expected)
        assert OutputFolder(spark, output).latest().number == 2


def test_large_file_is_split_on_row_group_boundaries_and_fetched_by_address(
    spark, tmp_path
):
    rows = [
        {
            "video_id": str(n),
            "modified_at": timestamp_at(n),
            "content": os.urandom(1000),
        }
        for n in range(400)
    ]
    table = pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS["videos"]))
    (folder := tmp_path / "odd name%20").mkdir()
    pq.write_table(table, folder / "videos.parquet", row_group_size=50)
    tables = TableCollection(spark, str(folder))
    batches = [
        sorted(row.address.row for row in batch.collect())
        for batch in tables.instalments("videos", 170_000)
    ]
    assert batches == [
        [*range(start, min(start + 150, 400))] for start in (0, 150, 300)
    ]
    fetched = fetch_content(
        with_content_address(tables["videos"]).filter("video_id % 37 < 3")
    ).select("video_id", "content")
    assert_same_rows(
        fetched,
        [
            (row["video_id"], row["content"])
            for row in rows
            if int(row["video_id"]) % 37 < 3
        ],
    )


def test_video_fingerprint_detects_changes_without_reading_content(
    spark, delivered_dir
):
    def compute_fingerprint(transform=lambda videos: videos):
        return fingerprint(
            build_file_inventory(
                transform(TableCollection(spark, delivered_dir)["videos"])
            )
        )

    file = f"{delivered_dir}/videos.parquet"
    fingerprints = [
        compute_fingerprint(),
        compute_fingerprint(lambda videos: videos.filter("video_id != '00001'")),
    ]
    fingerprints += [
        compute_fingerprint(
            lambda videos: videos.withColumn("content", F.substring("content", 1, n))
        )
        for n in (20, 21)
    ]
    fingerprints.append(
        compute_fingerprint(lambda videos: videos.union(videos.limit(1)))
    )
    assert compute_fingerprint(lambda videos: videos.repartition(3)) == fingerprints[0]
    corrupt_video_contents(file, keep=())
    fingerprints.append(compute_fingerprint())
    os.utime(file, (0, 0))
    assert len({*fingerprints, compute_fingerprint()}) == 7


def test_fingerprint_distinguishes_nulls_and_array_boundaries(spark):
    arrays = ["3, NULL, 1", "3, 1", "NULL, 3, 1", "3, 1, NULL", ""]
    pairs = [f"array({values}), array()" for values in arrays] + [
        "array(3), array(1)",
        "NULL, array()",
        "array(), NULL",
    ]
    tables = [
        spark.sql(
            f"SELECT struct({pair})::struct<a: array<int>, b: array<int>> AS pair"
        )
        for pair in pairs
    ]
    tables += [
        spark.sql(f"SELECT {x}")
        for x in ("1 a, int(NULL) b", "int(NULL) a, 1 b", "map(1, int(NULL)) m")
    ]
    assert len(set(fingerprint(*tables).split())) == len(tables)
