"""The Parquet tables that make up a video collection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from clipworks import storage
from clipworks.sinks.buckets import read_media
from clipworks.sources.ledger import (
    AS_STORED_METADATA,
    with_content_address,
    open_parquet,
)

SCHEMAS = {
    "annotations": "entry_no bigint, gloss string, "
    "instances array<struct<video_id: string, bbox: array<int>, split: string>>",
    "clip_index": "video_id string, subset string, action array<int>, row_no bigint",
    "manifest_rows": "row_no bigint, video_id string, bbox string, split string, gloss string, url string",
    "vocabulary": "line_no bigint, code int, gloss string",
    "inbox_files": "file_no bigint, kind string, sent_at timestamp, body string",
    "videos": "video_id string, modified_at timestamp, content binary",
    "inbox_videos": "file_no bigint, file_name string, modified_at timestamp, content binary",
    "transcode_log": "attempt_id bigint, run_id bigint, video_id string, ok boolean, error string, "
    "finished_at timestamp",
    "stored_clips": "path string, shape array<int>, data binary",
    "frame_features": "video_id string, t int, features array<float>",
    "logit_log": "run_id bigint, epoch int, phase string, seq_no bigint, video_id string, label int, "
    "logits array<float>, logged_at timestamp",
    "hand_images": "image_id bigint, split string, pixels array<double>, label int",
    "model_weights": "name string, shape array<int>, weights array<double>",
    "backbone_weights": "name string, shape array<int>, weights array<double>",
}

# Input bytes per core per micro-batch. Limits shuffle size and the amount reprocessed after a restart.
_STREAM_BYTES_PER_CORE = 128 << 20


def _split_row_ranges(file_uri: str, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Split a file into row ranges at row group boundaries, subdividing only groups larger than ``max_bytes``."""
    footer = open_parquet(file_uri).metadata
    start = 0
    end = 0
    n_bytes = 0
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        size = sum(
            row_group.column(n).total_compressed_size
            for n in range(row_group.num_columns)
        )
        n_parts = min(math.ceil(size / max_bytes), row_group.num_rows)
        for part in range(n_parts):
            if n_bytes and n_bytes + size / n_parts > max_bytes:
                yield start, end
                start, n_bytes = end, 0
            end = end + (row_group.num_rows + part) // n_parts
            n_bytes = n_bytes + size / n_parts
    yield start, end


@dataclass(frozen=True)
class TableCollection:
    """A folder with one ``<name>.parquet`` file or directory for each table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        schema = SCHEMAS[name]
        if "binary" not in schema:
            return self.spark.read.schema(schema).parquet(path)
        df = read_media(self.spark, path, schema)
        return (
            df.withMetadata("content", AS_STORED_METADATA)
            if "content" in schema
            else df
        )

    def __contains__(self, name: str) -> bool:
        filesystem, path = storage.get_hadoop_path(
            self.spark, f"{self.folder}/{name}.parquet"
        )
        return filesystem.exists(path)

    def instalments(self, name: str, max_bytes: int) -> Iterator[DataFrame]:
        """Yield a video table as one or more addressed batches of at most ``max_bytes`` each.

        Batches are split at file boundaries, and within a file only if it exceeds ``max_bytes``. Spark sorts
        the file paths and streams them to the driver lazily.
        """
        files = (
            self[name]
            .select("_metadata.file_path", "_metadata.file_size")
            .distinct()
            .orderBy("file_path")
        )
        reader = self.spark.read.schema(SCHEMAS[name]).option("basePath", self.folder)
        batch_paths, n_bytes, location = [], 0, None
        for location, size in files.toLocalIterator():
            if size > max_bytes:
                df, ranges = with_content_address(
                    reader.parquet(unquote(location))
                ), _split_row_ranges(location, max_bytes)
                yield from (
                    df.filter(f"address.row >= {start} AND address.row < {end}")
                    for start, end in ranges
                )
                continue
            if n_bytes + size > max_bytes:
                yield with_content_address(reader.parquet(*batch_paths))
                batch_paths, n_bytes = [], 0
            batch_paths.append(unquote(location))
            n_bytes += size
        if batch_paths or location is None:
            yield with_content_address(
                reader.parquet(*batch_paths) if batch_paths else self[name]
            )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        batch_bytes = (
            _STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source rejects a path to a single file but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
