"""Access to individual files on a local disk, HDFS or an object store.

Spark handles table I/O. This module covers files that Spark has no writer for, such as a single
video or summary file, and behaves the same on the driver and on executors.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import lru_cache
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

# Captures scheme, authority and path. Hadoop does not escape paths, so they cannot be parsed as URLs.
_URI_PATTERN = re.compile(r"(?:([a-z][a-z0-9]*):(?://([^/]*))?)?(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems that expose partially written files. Object stores expose a file only once it is complete.
_NON_ATOMIC_WRITE_FILESYSTEMS = {"local", "hdfs"}
_CHUNK_BYTES = 4 << 20


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for ``path``."""
    context = spark.sparkContext
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that tasks resolve the same file system as Spark."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory on any file system that Spark can read."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


@lru_cache(maxsize=32)
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to an Arrow file system and a path within it."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = _get_filesystem(scheme, authority or "")
    return filesystem, root.rstrip("/") + path


def join_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, escaping ``name`` to prevent path traversal from untrusted data."""
    escaped = name.replace("/", "%2F").replace("\0", "%00")
    return f"{folder}/{escaped if escaped.strip('.') else '%2E' * len(escaped)}"


def exists(uri: str) -> bool:
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


class DirectoryEntry(NamedTuple):
    """A file or subdirectory. Subdirectory names end in a slash. Size and mtime are None if not yet known."""

    name: str
    length: int | None = None
    modified_at: datetime | None = None


def list_directory(uri: str) -> Iterator[DirectoryEntry]:
    """Yield the direct children of a directory in arbitrary order, or nothing if it does not exist.

    Mounted directories of any size are streamed and yield names only. Arrow lists all others in a single call.
    """
    filesystem, path = resolve(uri)
    if filesystem.type_name != "local":
        for info in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            yield DirectoryEntry(
                info.base_name + "/" * (info.type == fs.FileType.Directory),
                info.size,
                info.mtime,
            )
    elif exists(uri):
        with os.scandir(path) as entries:
            yield from (
                DirectoryEntry(entry.name + "/" * entry.is_dir()) for entry in entries
            )


def get_table_file_stats(uri: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the data files under a directory, recursively."""
    filesystem, path = resolve(uri)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    sizes = [
        info.size
        for info in file_infos
        if info.is_file and not info.base_name.startswith((".", "_"))
    ]
    return len(sizes), sum(sizes)


def read_bytes(uri: str) -> bytes:
    filesystem, path = resolve(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def open_random_access(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve(uri)
    return filesystem.open_input_file(path)


class RandomAccessFile:
    """A file that supports ``len`` and slicing like ``bytes``, reading only the requested byte ranges."""

    def __init__(self, uri: str):
        self._file = open_random_access(uri)
        self._size = self._file.size()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(self._size)
        return self._file.read_at(stop - start, start) if start < stop else b""


def iter_chunks(content: bytes | RandomAccessFile, start: int = 0) -> Iterator[bytes]:
    """Yield ``content`` in chunks of bounded size, beginning at offset ``start``."""
    return (
        content[offset : offset + _CHUNK_BYTES]
        for offset in range(start, len(content), _CHUNK_BYTES)
    )


def write_bytes(uri: str, content: bytes | Iterable[bytes]) -> None:
    """Write a file atomically so that task retries are safe."""
    filesystem, path = resolve(uri)
    write_path = path
    if filesystem.type_name in _NON_ATOMIC_WRITE_FILESYSTEMS:
        folder = posixpath.dirname(path)
        filesystem.create_dir(folder)
        write_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.writelines([content] if isinstance(content, bytes) else content)
    if write_path != path:
        filesystem.move(write_path, path)
