import struct
import zlib

import numpy as np
import pytest

from clipworks.operators.sheets import get_sheet_path
from clipworks.queries import clips
from clipworks.sinks.versions import OutputFolder
from tests import naive
from tests.support import assert_same_rows, to_local_path, read_rows


def read_png(path):
    content, chunks = path.read_bytes(), {}
    assert content[:8] == bytes([137, 80, 78, 71, 13, 10, 26, 10])
    content = content[8:]
    while content:
        end = 8 + int.from_bytes(content[:4])
        assert zlib.crc32(content[4:end]) == int.from_bytes(content[end : end + 4])
        chunks[content[4:8]], content = content[8:end], content[end + 4 :]
    width, height, *format_fields = struct.unpack(">II5B", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, 1 + width
    )
    assert (list(chunks), format_fields, scanlines[:, 0].any()) == (
        [b"IHDR", b"IDAT", b"IEND"],
        [8, 0, 0, 0, 0],
        False,
    )
    return scanlines[:, 1:]


def reference_contact_sheet(gray_frames):
    n_frames, height, width = gray_frames.shape
    sheet = np.zeros((-(-n_frames // 8) * height, 8 * width), int)
    for t, frame in enumerate(gray_frames):
        sheet[t // 8 * height :, t % 8 * width :][:height, :width] = frame
    return sheet


def read_contact_sheets(spark, output):
    folder = to_local_path(OutputFolder(spark, output).latest().path("sheets"))
    return {
        str(file.relative_to(folder)): read_png(file).tolist()
        for file in folder.rglob("*")
        if file.is_file()
    }


@pytest.mark.parametrize("collection", ["sample_dir", "awkward_dir", "empty_dir"])
def test_renders_valid_clips_and_reports_invalid_clips(
    spark, request, collection, output
):
    data_dir = request.getfixturevalue(collection)
    valid_clips = naive.sound_clips(data_dir)
    paths = [row["path"] for row in read_rows(data_dir, "stored_clips")]
    sheets = {
        path: reference_contact_sheet(
            (510 * np.clip(clip.astype(float), 0, 1) + 1) // 2
        )
        for path, clip in valid_clips.items()
    }
    invalid_rows = [
        (path, False, None, None, None, None)
        for path in paths
        if path not in valid_clips
    ]
    rendered_rows = [
        (
            p,
            True,
            *x.shape,
            ((valid_clips[p] < 0) | (valid_clips[p] > 1)).sum(),
            naive.checksum(x),
        )
        for p, x in sheets.items()
    ]
    assert_same_rows(
        clips.render_clip_sheets(spark, data_dir, output), rendered_rows + invalid_rows
    )
    assert read_contact_sheets(spark, output) == {
        get_sheet_path(path): sheet.tolist() for path, sheet in sheets.items()
    }
    assert OutputFolder(spark, output).latest().report == {
        "n_rendered": len(rendered_rows),
        "n_unsound": len(invalid_rows),
    }


def test_rendering_prepared_clips_restores_grayscale_values(
    spark, awkward_dir, tmp_path, output
):
    clips.prepare_clips(spark, awkward_dir, f"{tmp_path}/clips")
    clips.render_clip_sheets(spark, awkward_dir, output, f"{tmp_path}/clips")
    gray_clips = {
        naive.get_clip_path(e): clip
        for e, status, _, clip in naive.clips(awkward_dir)
        if status == "ok"
    }
    sheets = read_contact_sheets(spark, output)
    assert sheets == {
        get_sheet_path(path): reference_contact_sheet(clip).tolist()
        for path, clip in gray_clips.items()
        if path
    }
    assert "clips/val/00001.pt.png" in sheets


def test_unsafe_paths_map_to_unique_files_inside_output_dir(tmp_path):
    paths = [
        "",
        "/",
        "a",
        "a.png/b",
        "a/b",
        "a%2Fb",
        "a//b",
        "/a/b",
        "../a",
        "..",
        "./a",
        "\0",
        "é" * 99,
        "é" * 98,
    ]
    for path in paths:
        assert tmp_path in (file := (tmp_path / get_sheet_path(path)).resolve()).parents
        file.parent.mkdir(parents=True, exist_ok=True)
        file.touch(exist_ok=False)
