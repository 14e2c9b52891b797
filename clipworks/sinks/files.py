"""Writers that save videos as individual files directly from executor tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from clipworks import storage
from clipworks.arrow import Record, map_records
from clipworks.functions.ids import VIDEO_SUFFIX
from clipworks.kernels.containers import Content
from clipworks.sources.media import read_video, select_video_columns
from clipworks.workspace import new_temp_path, materialize


def write_video(output_dir: str, video_id: str, content: Content) -> str:
    """Write ``<output_dir>/<video_id>.mp4`` and return its path."""
    path = storage.join_path(output_dir, video_id + VIDEO_SUFFIX)
    storage.write_bytes(path, storage.iter_chunks(content))
    return path


def copy_videos(
    videos: DataFrame, output_dir: str, folder_per: str | None = None
) -> DataFrame:
    """Copy each video, byte for byte, into ``output_dir`` or a subdirectory named by the ``folder_per`` column.

    Returns a video table of the copies. Files are copied each time it is evaluated, so materialize it once.
    """
    output_dir = storage.qualify_path(videos.sparkSession, output_dir)

    def copy_video(record: Record) -> Iterator[Record]:
        if (content := read_video(record)) is None:
            raise FileNotFoundError(
                f"Video {record['video_id']} is listed but has no content."
            )
        target_dir = (
            storage.join_path(output_dir, str(record[folder_per]))
            if folder_per
            else output_dir
        )
        yield {
            "location": write_video(target_dir, record["video_id"], content),
            "length": len(content),
        }

    return map_records(
        videos,
        copy_video,
        "location string, length bigint",
        carry=["video_id", *filter(None, [folder_per])],
    )


class StagedVideos:
    """Videos copied to a new staging directory, from which they can later be deleted.

    Only files written by this instance are ever deleted.
    """

    def __init__(self, videos: DataFrame):
        self.folder = new_temp_path(videos.sparkSession, "staged")
        self._written = materialize(
            copy_videos(select_video_columns(videos), self.folder).drop("length")
        )

    def withdraw(self, to_delete_df: DataFrame) -> DataFrame:
        """Delete the staged files of the given videos, adding ``deleted`` and ``delete_error`` columns.

        Files are deleted when the result is evaluated. A staged file that is already missing counts as
        deleted, so a retried task reports the deletions made by its failed attempt.
        """

        def delete_video(record: Record) -> Iterator[Record]:
            if record["location"] is None:
                yield {"deleted": False}
                return
            fs, path = storage.resolve(record["location"])
            try:
                fs.delete_file(path)
            except OSError as error:
                if storage.exists(record["location"]):
                    yield {"deleted": False, "delete_error": str(error)}
                    return
            yield {"deleted": True}

        to_delete_df, n_partitions = (
            to_delete_df.drop("location"),
            to_delete_df.sparkSession.sparkContext.defaultParallelism,
        )
        targets_df = to_delete_df.join(self._written, "video_id", "left").repartition(
            n_partitions
        )
        return map_records(
            targets_df,
            delete_video,
            "deleted boolean, delete_error string",
            carry=to_delete_df.columns,
        )


def _quote_yaml_string(text: str | None) -> str:
    """Quote a YAML string so that values such as ``no`` or ``007`` stay strings. Python's escapes are valid YAML."""
    return (
        "null"
        if text is None
        else '"' + text.encode("unicode_escape").decode().replace('"', '\\"') + '"'
    )


def write_descriptor(
    vocabulary_df: DataFrame, path: str, root: str, splits: Sequence[str]
) -> None:
    """Write the YAML dataset descriptor that lists the split paths and class names for training.

    ``names`` contains the gloss of every vocabulary line, in order. The values are streamed to the file.
    """

    def iter_lines() -> Iterator[str]:
        yield f"path: {_quote_yaml_string(root)}"
        yield from (
            f"{split}: {_quote_yaml_string(f'{root}/videos/{split}')}"
            for split in splits
        )
        yield "names: ["
        n_classes = 0
        for n_classes, row in enumerate(
            vocabulary_df.orderBy("line_no").select("gloss").toLocalIterator(), start=1
        ):
            yield f"  {_quote_yaml_string(row.gloss)},"
        yield "  ]"
        yield f"nc: {n_classes}"

    storage.write_bytes(path, (f"{line}\n".encode() for line in iter_lines()))
