"""Change detection for videos, so that content is read only for the files that changed.

A file is considered unchanged if its path, size and modification time match. An *addressed* video table
replaces ``content`` with an ``address``: the Parquet file and row index where the content is stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipworks import storage
from clipworks.arrow import map_partitions
from clipworks.functions.ids import VIDEO_SUFFIX

# Marks a column as read unmodified from its source files. Derived columns do not inherit this metadata.
AS_STORED_METADATA = {"as_stored": True}

_READ_BATCH_ROWS = 16
_READ_AHEAD_BYTES = 4 << 20
_ORIGIN_COLUMNS = ("file_no", "location", "length")


def build_file_inventory(videos: DataFrame) -> DataFrame:
    """Replace ``content`` with its source file's path, size and modification time for change detection.

    Content not read directly from a collection's files is kept, since file metadata may not reflect its changes.
    """
    if (
        "content" not in videos.columns
        or videos.schema["content"].metadata != AS_STORED_METADATA
    ):
        return videos
    try:
        metadata = videos.metadataColumn("_metadata")
    except AnalysisException:
        return videos
    return videos.withColumn(
        "content",
        F.struct(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ),
    )


def get_file_fingerprints(videos: DataFrame) -> DataFrame:
    """Return each video's ``file_no`` (null unless delivered) and ``stamp``, a fingerprint of its mtime and origin.

    A video without a modification time has a null fingerprint and is always treated as changed.
    """
    mtime = (
        F.unix_micros("modified_at")
        if "modified_at" in videos.columns
        else F.lit(None).cast("bigint")
    )
    origin_columns = (name for name in _ORIGIN_COLUMNS if name in videos.columns)
    fingerprint = F.when(
        mtime.isNotNull(), F.to_json(F.struct(mtime.alias("time"), *origin_columns))
    )
    file_no = F.col("file_no") if "file_no" in videos.columns else F.lit(None)
    return videos.select(
        "video_id", file_no.cast("bigint").alias("file_no"), fingerprint.alias("stamp")
    )


def with_content_address(scan: DataFrame) -> DataFrame:
    """Replace the ``content`` of a Parquet scan with its ``address``, making the rows cheap to shuffle."""
    address = "struct(_metadata.file_path AS file, _metadata.file_block_start AS split, _metadata.row_index AS row)"
    return scan.withColumn("address", F.expr(address)).drop("content")


def with_delivered_video_id(deliveries: DataFrame) -> DataFrame:
    """Add ``video_id`` parsed from ``file_name``, or null if the name is not exactly ``<video_id>.mp4``."""
    stem = F.expr(f"left(file_name, length(file_name) - {len(VIDEO_SUFFIX)})")
    return deliveries.withColumn(
        "video_id", F.when(F.col("file_name").endswith(VIDEO_SUFFIX), stem)
    )


def get_latest_video_files(videos: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return an addressed video table with the latest file for each ID, even if that file is corrupt.

    Timestamp ties prefer a delivered file over the collection's file, then the higher ``file_no``.
    """
    delivered = with_delivered_video_id(with_content_address(deliveries)).filter(
        "video_id IS NOT NULL"
    )
    versions = (
        with_content_address(videos)
        .unionByName(delivered, allowMissingColumns=True)
        .groupBy("video_id")
    )
    return versions.agg(
        F.expr("max(struct(modified_at, file_no, address)) AS newest")
    ).select("video_id", "newest.*")


def open_parquet(file_uri: str) -> pq.ParquetFile:
    """Open the Parquet file referenced by an address, reading only its footer."""
    return pq.ParquetFile(
        storage.open_random_access(unquote(file_uri)),
        buffer_size=_READ_AHEAD_BYTES,
        pre_buffer=False,
    )


def _read_content_rows(
    file: pq.ParquetFile, row_indices: np.ndarray
) -> Iterator[pa.Array]:
    """Yield ``content`` at ascending ``row_indices``, reading only matching row groups up to their last match."""
    group_starts = np.array(
        [
            0,
            *accumulate(
                file.metadata.row_group(n).num_rows for n in range(file.num_row_groups)
            ),
        ]
    )
    row_groups = group_starts.searchsorted(row_indices, "right") - 1
    for row_group in np.unique(row_groups).tolist():
        offsets = row_indices[row_groups == row_group] - group_starts[row_group]
        for batch in file.iter_batches(
            _READ_BATCH_ROWS, [row_group], ["content"], use_threads=False
        ):
            in_batch, remaining = np.split(offsets, [offsets.searchsorted(len(batch))])
            if len(in_batch):
                yield batch["content"].take(in_batch).cast(pa.binary())
            if not len(offsets := remaining - len(batch)):
                break


def _fetch_content_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        row_indices = batch["address"].field("row").to_numpy()
        for file_uri, group in groupby(batch["address"].field("file").to_pylist()):
            for content in _read_content_rows(
                open_parquet(file_uri), row_indices[offset : offset + len(list(group))]
            ):
                yield batch.slice(offset, len(content)).drop_columns(
                    ["address"]
                ).append_column("content", content)
                offset += len(content)


def fetch_content(addressed: DataFrame) -> DataFrame:
    """Resolve each ``address`` to its ``content``. Only addresses are shuffled, by range to preserve read locality."""
    n_splits = addressed.agg(F.count_distinct("address.file", "address.split")).first()[
        0
    ]
    n_partitions = max(n_splits, addressed.sparkSession.sparkContext.defaultParallelism)
    schema = StructType(
        [field for field in addressed.schema if field.name != "address"]
    ).add("content", "binary")
    ordered = addressed.repartitionByRange(
        n_partitions, "address"
    ).sortWithinPartitions("address")
    return map_partitions(ordered, _fetch_content_batches, schema)
