"""Recursive file listing that runs in parallel, even for a single flat directory.

Object stores and HDFS provide sorted, paginated listings from any start key. Each task lists a bounded number
of names from its key range and uses them to split the remainder into ranges for the next round.
Mounted directories are unordered, so one task streams the names and many tasks then fetch sizes and mtimes.

No files are opened. Spark's ``binaryFile`` source is not used because it skips empty files, which audits need.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from http import HTTPStatus
from importlib.util import find_spec
from itertools import accumulate, islice, pairwise, takewhile
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clipworks import storage
from clipworks.arrow import Record, map_records, create_small_dataframe
from clipworks.sinks.parquet import write_parquet
from clipworks.storage import DirectoryEntry
from clipworks.workspace import Scratch, materialize

# Yields a directory's entries that sort after a given name, in order, fetching pages lazily.
Lister = Callable[[str, str], Iterator[DirectoryEntry]]

NAMES_PER_TASK = 20_000
WEBHDFS_ADDRESS_KEY = "spark.clipworks.webhdfs.address"

_TIMEOUT_SECONDS = 120
# Each row is either a file or, if ``name`` is null, a pending key range.
_LISTING_SCHEMA = "folder string, after string, upto string, name string, length bigint, modified_at timestamp"
_FILE_SCHEMA = "file_name string, length bigint, modified_at timestamp, location string"


def _parse_bucket_and_prefix(folder: str) -> tuple[str, str]:
    bucket, _, prefix = f"{folder.partition('://')[2].rstrip('/')}/".partition("/")
    return bucket, prefix


def list_s3(folder: str, after: str) -> Iterator[DirectoryEntry]:
    """List a directory on S3. Requires the optional ``boto3`` package."""
    import boto3

    bucket, prefix = _parse_bucket_and_prefix(folder)
    paginator = boto3.client("s3").get_paginator("list_objects_v2")
    for page in paginator.paginate(
        Bucket=bucket, Prefix=prefix, Delimiter="/", StartAfter=prefix + after
    ):
        files = [
            DirectoryEntry(x["Key"][len(prefix) :], x["Size"], x["LastModified"])
            for x in page.get("Contents", [])
        ]
        folders = [
            DirectoryEntry(x["Prefix"][len(prefix) :])
            for x in page.get("CommonPrefixes", [])
        ]
        yield from sorted(entry for entry in files + folders if entry.name > after)


def list_gcs(folder: str, after: str) -> Iterator[DirectoryEntry]:
    """List a directory on Google Cloud Storage. Requires the optional ``google-cloud-storage`` package."""
    from google.cloud.storage import Client

    bucket, prefix = _parse_bucket_and_prefix(folder)
    for page in (
        Client()
        .list_blobs(bucket, prefix=prefix, delimiter="/", start_offset=prefix + after)
        .pages
    ):
        files = [
            DirectoryEntry(blob.name[len(prefix) :], blob.size, blob.updated)
            for blob in page
        ]
        folders = [DirectoryEntry(name[len(prefix) :]) for name in page.prefixes]
        yield from sorted(entry for entry in files + folders if entry.name > after)


@dataclass(frozen=True)
class WebHdfsLister:
    """Lister for HDFS without Kerberos. ``address`` is the NameNode URL, such as ``http://namenode:9870``."""

    address: str
    user: str

    def _ask(self, path: str, **query: str) -> dict:
        url = f"{self.address}/webhdfs/v1/{quote(path)}?{urlencode(query | {'user.name': self.user})}"
        try:
            with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
                return json.load(response)
        except HTTPError as error:
            if (
                error.code != HTTPStatus.NOT_FOUND
                or b"FileNotFoundException" not in error.read()
            ):
                raise
            return {}

    def _is_folder(self, path: str) -> bool:
        return (
            self._ask(path, op="GETFILESTATUS").get("FileStatus", {}).get("type")
            == "DIRECTORY"
        )

    def _statuses(self, path: str, after: str) -> Iterator[dict]:
        while page := self._ask(path, op="LISTSTATUS_BATCH", startAfter=after).get(
            "DirectoryListing"
        ):
            yield from (
                statuses := page["partialListing"]["FileStatuses"]["FileStatus"]
            )
            if not page["remainingEntries"]:
                return
            after = statuses[-1]["pathSuffix"]

    def __call__(self, folder: str, after: str) -> Iterator[DirectoryEntry]:
        """Yield sorted entries, buffering directories: HDFS lists ``a`` before ``a.mp4``, but ``a/`` sorts after it."""
        _, path = _parse_bucket_and_prefix(folder)
        prefixes = (
            after[:n]
            for n in range(1, len(after.rstrip("/")) + 1)
            if after[:n] + "/" > after
        )
        pending_dirs = [
            DirectoryEntry(f"{name}/")
            for name in prefixes
            if name not in (".", "..") and self._is_folder(path + name)
        ]
        for status in self._statuses(path, after):
            name = status["pathSuffix"]
            while pending_dirs and pending_dirs[-1].name < name:
                yield pending_dirs.pop()
            if status["type"] == "DIRECTORY":
                pending_dirs.append(DirectoryEntry(f"{name}/"))
            else:
                yield DirectoryEntry(
                    name,
                    status["length"],
                    datetime.fromtimestamp(status["modificationTime"] / 1000, UTC),
                )
        yield from reversed(pending_dirs)


def _is_installed(module: str) -> bool:
    return all(map(find_spec, accumulate(module.split("."), "{}.{}".format)))


def choose_lister(spark: SparkSession, folder: str) -> Lister | None:
    """Return the lister for a fully qualified ``folder``, if its package is installed or its address is configured."""
    scheme = folder.partition(":")[0]
    if scheme in ("s3", "s3a", "s3n") and _is_installed("boto3"):
        return list_s3
    if scheme == "gs" and _is_installed("google.cloud.storage"):
        return list_gcs
    if scheme == "hdfs" and (address := spark.conf.get(WEBHDFS_ADDRESS_KEY, None)):
        return WebHdfsLister(address, spark.sparkContext.sparkUser())
    return None


def split_remaining_range(
    listed_names: list[str], upper_bound: str | None
) -> list[tuple[str, str | None]]:
    """Split the keys from the last listed name to ``upper_bound`` into (exclusive start, inclusive end) ranges.

    Split points are the later siblings of that name's ancestors in the name trie, down to where the listed names
    diverge, using only their characters. Poor split points cost an extra round but never skip a name.
    """
    last = listed_names[-1]
    alphabet = set("".join(listed_names)) - {"/"}
    depths = range(
        min(len(os.path.commonprefix([listed_names[0], last])) + 1, len(last))
    )
    split_points = {
        last[:depth] + char
        for depth in depths
        for char in alphabet
        if char > last[depth]
    }
    return list(
        pairwise(
            [
                last,
                *sorted(
                    point
                    for point in split_points
                    if upper_bound is None or point < upper_bound
                ),
                upper_bound,
            ]
        )
    )


def _list_range(
    lister: Lister | None, limit: int, suffix: str, task: Record
) -> Iterator[Record]:
    folder, upper_bound = task["folder"], task["upto"]
    if lister is None:
        entries = storage.list_directory(folder)
    else:
        in_range = takewhile(
            lambda entry: upper_bound is None or entry.name <= upper_bound,
            lister(folder, task["after"] or ""),
        )
        if len(entries := list(islice(in_range, limit))) == limit:
            remaining_ranges = split_remaining_range(
                [entry.name for entry in entries], upper_bound
            )
            yield from (
                {"folder": folder, "after": after, "upto": end}
                for after, end in remaining_ranges
            )
    for entry in entries:
        if entry.name.endswith("/"):
            yield {"folder": f"{folder}/{entry.name[:-1]}"}
        elif entry.name.endswith(suffix):
            yield {"folder": folder, **entry._asdict()}


def _stat_file(file: Record) -> Iterator[Record]:
    """Add the file's location and, if missing, its size and mtime. Skip the file if the lookup finds it deleted."""
    location = f"{file['folder']}/{file['name']}"
    if file["length"] is None:
        filesystem, path = storage.resolve(location)
        info = filesystem.get_file_info(path)
        file |= {"length": info.size, "modified_at": info.mtime}
    if file["length"] is not None:
        yield file | {"file_name": file["name"], "location": location}


def list_files(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    lister: Lister | None = None,
    names_per_task: int = NAMES_PER_TASK,
) -> DataFrame:
    """Return a materialized table of ``file_name, length, modified_at, location`` for files ending in ``suffix``.

    Lists by key range if ``lister`` is given or ``choose_lister`` finds one.
    For other remote stores, Arrow lists each directory in a single call.
    """
    folder = storage.qualify_path(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    lister = lister or choose_lister(spark, folder)
    pending = create_small_dataframe(spark, [{"folder": folder}], _LISTING_SCHEMA)
    n_pending = 1
    round_results = []
    n_files = 0
    with Scratch() as scratch:
        while n_pending:
            partitioned, observation = (
                pending.repartition(min(n_pending, 4 * parallelism))
                if n_pending > 1
                else pending
            ), Observation()
            listing = map_records(
                partitioned,
                partial(_list_range, lister, names_per_task, suffix),
                _LISTING_SCHEMA,
            )
            observed = listing.observe(
                observation, F.count("*").alias("rows"), F.count("name").alias("files")
            )
            round_results.append(write_parquet(observed, scratch.folder(spark)))
            pending, n_pending = (
                round_results[-1].filter("name IS NULL"),
                observation.get["rows"] - observation.get["files"],
            )
            n_files += observation.get["files"]
        files = reduce(DataFrame.union, round_results).filter("name IS NOT NULL")
        partitioned = files.repartition(
            max(parallelism, n_files // names_per_task), "folder", "name"
        )
        return materialize(map_records(partitioned, _stat_file, _FILE_SCHEMA))
