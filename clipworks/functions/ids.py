"""Column expressions for video IDs and the file names and paths derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_WIDTH = 5
VIDEO_SUFFIX = ".mp4"


def pad_id(video_id: Column | str = "video_id", width: int = ID_WIDTH) -> Column:
    """Restore leading zeros dropped by a spreadsheet or schema inference. Longer IDs are not truncated."""
    return F.lpad(video_id, F.greatest(F.length(video_id), F.lit(width)), "0")


def video_file_name(video_id: Column | str = "video_id") -> Column:
    return F.concat(video_id, F.lit(VIDEO_SUFFIX))


def tensor_path(
    subset: Column | str = "subset",
    video_id: Column | str = "video_id",
    root: str = "clips",
) -> Column:
    """Return the path that keys a video's clip in a clip table, or null if ``subset`` is null."""
    return F.concat(F.lit(f"{root}/"), subset, F.lit("/"), video_id, F.lit(".pt"))
