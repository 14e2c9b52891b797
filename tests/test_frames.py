import pytest

from clipworks.queries import frames
from clipworks.sinks.versions import OutputFolder
from tests import naive
from tests.support import assert_same_rows, read_rows


def readable(data_dir):
    videos = naive.videos(data_dir).items()
    return [
        (video_id, t, frame)
        for video_id, video in videos
        if video
        for t, frame in enumerate(video.frames)
    ]


def expected_trimmed_frames(data_dir):
    videos = naive.videos(data_dir)
    entries = [
        entry
        for entry in read_rows(data_dir, "clip_index")
        if entry["video_id"] in videos
    ]
    return {
        entry["video_id"]: naive.get_trimmed_frame_indices(
            videos[entry["video_id"]], entry
        )
        for entry in entries
    }


def test_decoding_stores_all_frames_and_reports_videos_without_frames(
    spark, data_dir, output
):
    expected = readable(data_dir)
    assert_same_rows(
        frames.decode_frames(spark, data_dir, output),
        [
            (video_id, t, *frame.shape[:2], naive.checksum(frame))
            for video_id, t, frame in expected
        ],
    )
    version = OutputFolder(spark, output).latest()
    stored_df = (
        version.table("frames")
        .filter("status = 'ok'")
        .select("video_id", "t", "channels", "pixels")
    )
    assert_same_rows(
        stored_df,
        [(video_id, t, 3, frame.tobytes()) for video_id, t, frame in expected],
    )
    assert version.report["no_frames"] == len(
        set(naive.videos(data_dir)) - {row[0] for row in expected}
    )


def test_trimming(spark, data_dir):
    def classify_length(n):
        return (
            "rejected"
            if n == 0
            else "padded" if n < 32 else "exact" if n == 32 else "thinned"
        )

    expected = [
        (
            video_id,
            len(indices),
            min(indices, default=None),
            max(indices, default=None),
            classify_length(len(indices)),
        )
        for video_id, indices in expected_trimmed_frames(data_dir).items()
    ]
    assert_same_rows(frames.trim_videos(spark, data_dir), expected)


def test_sampling(spark, data_dir):
    expected = [
        (
            video_id,
            slot,
            t,
            slot >= len(indices),
            naive.checksum(naive.videos(data_dir)[video_id].frames[t]),
        )
        for video_id, indices in expected_trimmed_frames(data_dir).items()
        for slot, t in enumerate(naive.sample_frame_indices(indices))
    ]
    assert_same_rows(frames.sample_frames(spark, data_dir), expected)


def test_cropping_reports_rejected_videos(spark, data_dir, output):
    bboxes = naive.get_latest_bboxes(data_dir)
    expected = []
    for video_id, t, frame in readable(data_dir):
        if video_id in bboxes:
            x1, y1, x2, y2 = naive.get_crop_window(
                bboxes[video_id], naive.videos(data_dir)[video_id]
            )
            if x1 < x2 and y1 < y2:
                expected.append(
                    (video_id, t, y2 - y1, x2 - x1, naive.checksum(frame[y1:y2, x1:x2]))
                )
    assert_same_rows(frames.crop_frames(spark, data_dir, output), expected)
    report = OutputFolder(spark, output).latest().report
    rejected_ids = set(naive.videos(data_dir)) - {row[0] for row in expected}
    assert report["no_box"] > 0
    assert report["no_box"] + report["empty_crop"] + report["no_frames"] == len(
        rejected_ids
    )


def test_grayscale_and_resize(spark, data_dir):
    gray_frames = [
        (video_id, t, naive.to_grayscale(frame))
        for video_id, t, frame in readable(data_dir)
    ]
    assert_same_rows(
        frames.resize_gray_frames(spark, data_dir),
        [
            (video_id, t, naive.checksum(gray), naive.checksum(naive.resize(gray)))
            for video_id, t, gray in gray_frames
        ],
    )


@pytest.mark.parametrize(
    "query", [frames.decode_frames, frames.trim_videos, frames.crop_frames]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
