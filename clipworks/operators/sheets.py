"""Contact sheets: all frames of a clip tiled into one image, to visually check trimming, cropping and sampling."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame

from clipworks import storage
from clipworks.arrow import Record, map_records, repartition_small_scan
from clipworks.kernels.pixels import checksums
from clipworks.sources.media import select_clip_columns, decode_clip

FRAMES_PER_ROW = 8

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_MAX_NAME_LENGTH = 200
_MAX_PATH_LENGTH = 800


def get_sheet_path(path: str) -> str:
    """Return the relative path of a clip's contact sheet: ``clips/train/7.pt`` gives ``clips/train/7.pt.png``.

    Special characters are escaped to prevent path traversal and name collisions. Overlong paths are hashed.
    """
    *folders, name = (quote(part, safe="") for part in path.split("/"))
    parts = [*(folder.replace(".", "%2E") or "%" for folder in folders), name]
    if (
        max(map(len, parts)) > _MAX_NAME_LENGTH
        or len("/".join(parts)) > _MAX_PATH_LENGTH
    ):
        parts = ["%long", hashlib.sha256(path.encode()).hexdigest()]
    return "/".join(parts) + ".png"


def tile_frames(clip: np.ndarray, per_row: int) -> np.ndarray:
    """Tile frames row by row as 8-bit grayscale, clamped without contrast stretching. Unused cells are black."""
    gray = np.floor(255 * clip.clip(0, 1).astype(np.float64) + 0.5).astype(np.uint8)
    cells = np.pad(gray, [(0, -len(clip) % per_row), (0, 0), (0, 0)]).reshape(
        -1, per_row, *clip.shape[1:]
    )
    return cells.swapaxes(1, 2).reshape(-1, per_row * clip.shape[2])


def _encode_png(gray: np.ndarray) -> Iterator[bytes]:
    header = struct.pack(">IIB4x", gray.shape[1], gray.shape[0], 8)
    unfiltered_lines = np.pad(gray, [(0, 0), (1, 0)])
    yield _PNG_SIGNATURE
    for tag, data in (
        (b"IHDR", header),
        (b"IDAT", zlib.compress(unfiltered_lines.tobytes(), 1)),
        (b"IEND", b""),
    ):
        yield struct.pack(">I", len(data)) + tag + data + struct.pack(
            ">I", zlib.crc32(tag + data)
        )


def render_sheets(
    clips: DataFrame, folder: str, per_row: int = FRAMES_PER_ROW
) -> DataFrame:
    """Write a PNG for each valid clip. The task that reads the clip writes it when the result is evaluated.

    Returns one row per clip with a ``rendered`` flag and, if rendered, the sheet's ``location``, dimensions and
    ``checksum``, and the number of values outside [0, 1].
    """
    folder = storage.qualify_path(clips.sparkSession, folder)

    def render_sheet(record: Record) -> Iterator[Record]:
        if (clip := decode_clip(record)) is None or record["path"] is None:
            yield {"rendered": False}
            return
        sheet = tile_frames(clip, per_row)
        location = f"{folder}/{get_sheet_path(record['path'])}"
        storage.write_bytes(location, _encode_png(sheet))
        stats = {
            "n_clamped": np.count_nonzero((clip < 0) | (clip > 1)),
            "checksum": checksums(sheet[None])[0],
        }
        yield {
            "rendered": True,
            "height": sheet.shape[0],
            "width": sheet.shape[1],
            "location": location,
            **stats,
        }

    schema = "rendered boolean, height int, width int, n_clamped bigint, checksum bigint, location string"
    return map_records(
        repartition_small_scan(select_clip_columns(clips)),
        render_sheet,
        schema,
        carry=["path"],
    )
