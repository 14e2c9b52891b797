"""Versioned output directories, where a rerun supersedes the previous result without overwriting it.

Each job run writes to a new numbered subdirectory and commits by writing ``summary.json`` there.
Readers use the highest version that has a summary. They therefore see the previous result until the new
one is complete, an interrupted run is never mistaken for a committed one, and stale files cannot leak into
a result. A version may also *append* to a table. Its summary then lists the earlier versions whose rows are
still live, and it may *delete* some of those rows by key using tombstones. Appends preserve bucketing. Old
versions are left to the owner's retention policy; ``OutputFolder.unneeded`` lists what can be deleted.

Only one job may write to a directory at a time.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clipworks import storage
from clipworks.functions.digests import row_hash
from clipworks.sinks.buckets import (
    BucketSpec,
    read_bucketed,
    read_media,
    write_bucketed,
)
from clipworks.sinks.parquet import write_parquet
from clipworks.workspace import new_temp_path

logger = logging.getLogger(__name__)

_SUMMARY_FILE = "summary.json"
_INPUTS_FILE = "inputs.txt"
_TOMBSTONES_TABLE = "retracted"
_FEW_RETRACTIONS_BYTES = 64 << 20


def tally(column: str, values: Iterable[str]) -> dict[str, Column]:
    """Build metrics for ``Version.save`` that count the rows with each of ``values`` in ``column``."""
    return {value: F.count_if(F.col(column) == value) for value in values}


def fingerprint(*tables: DataFrame) -> str:
    """Return a fingerprint of the values in ``tables`` that is independent of row order and partitioning."""
    checksum = F.expr("concat_ws(':', count(*), sum(CAST(digest AS DECIMAL(20))))")
    digest_dfs = (
        df.select(row_hash(df).alias("digest")).agg(F.lit(i), checksum)
        for i, df in enumerate(tables)
    )
    return " ".join(
        row[1] for row in sorted(reduce(DataFrame.union, digest_dfs).collect())
    )


class Extent(NamedTuple):
    """File count and total size of a table's data in version ``number``."""

    number: int
    n_files: int
    n_bytes: int


class Tombstones(NamedTuple):
    """A tombstone table in version ``number``, mapping each ``key`` to the version ``before`` which its rows are deleted."""

    number: int
    key: str
    n_bytes: int

    @property
    def are_few(self) -> bool:
        return self.n_bytes <= _FEW_RETRACTIONS_BYTES


@dataclass
class Version:
    """The output of one run: named tables, other files and a metrics report.

    A compaction version rewrites only the append table (``adds``) and delegates everything else to version ``stands_for``.
    """

    spark: SparkSession = field(repr=False)
    folder: str
    number: int
    report: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict, repr=False)
    partitions: dict[str, list[str]] = field(default_factory=dict, repr=False)
    buckets: dict[str, BucketSpec] = field(default_factory=dict, repr=False)
    adds: str | None = None
    earlier: list[Extent] = field(default_factory=list, repr=False)
    retractions: Tombstones | None = None
    stands_for: int | None = None

    def _sibling(self, number: int) -> str:
        return f"{self.folder.rpartition('/')[0]}/v{number:06d}"

    def path(self, name: str) -> str:
        return f"{self._sibling(self.stands_for) if self.stands_for and name != self.adds else self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table as of this version, including rows from earlier versions if it is the append table."""
        if name == self.adds and self.earlier:
            return self.read(
                name, [*(extent.number for extent in self.earlier), self.number]
            )
        if "BINARY" in self.schemas[name]:
            return read_media(self.spark, self.path(name), self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def _scan(self, name: str, version_numbers: Iterable[int]) -> DataFrame:
        version_dirs = [self._sibling(number) for number in version_numbers]
        if name not in self.buckets:
            reader = self.spark.read.schema(self.schemas[name]).option(
                "ignoreInvalidPartitionPaths", True
            )
            return reader.parquet(
                *(f"{version_dir}/{name}" for version_dir in version_dirs)
            )
        pattern = f"{posixpath.dirname(self.folder)}/{{{','.join(map(posixpath.basename, version_dirs))}}}/{name}"
        return read_bucketed(
            self.spark,
            pattern,
            self.schemas[name],
            self.buckets[name],
            self.partitions[name],
        )

    def read(
        self, name: str, version_numbers: Iterable[int], *, numbered: bool = False
    ) -> DataFrame:
        """Read the given versions in one scan, excluding tombstoned rows. ``numbered`` adds a ``_version`` column."""
        version_col = F.regexp_extract(
            "_metadata.file_path", f".*/v([0-9]+)/{name}/", 1
        ).cast("int")
        df = self._scan(name, version_numbers).withColumn("_version", version_col)
        if self.retractions:
            tombstones_df = self._retracted().toDF("_key", "_before")
            is_deleted = F.expr(
                f"`{self.retractions.key}` = _key AND _version < _before"
            )
            df = df.join(
                (
                    F.broadcast(tombstones_df)
                    if self.retractions.are_few
                    else tombstones_df
                ),
                is_deleted,
                "left_anti",
            )
        return df if numbered else df.drop("_version")

    def extents(self, name: str) -> list[Extent]:
        """Return the extents that make up a table."""
        current_extent = Extent(
            self.number, *storage.get_table_file_stats(self.path(name))
        )
        return (
            [*self.earlier, current_extent] if name == self.adds else [current_extent]
        )

    def save(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Write a table and return the written rows, read back from storage.

        ``metrics`` are aggregates for the report, collected during the write. Appended rows must use
        the same bucketing as the existing table, if any.
        """
        if name == self.adds and self.earlier and buckets != self.buckets.get(name):
            raise ValueError(
                f"The table {name} has the buckets {self.buckets.get(name)}, not {buckets}."
            )
        if metrics:
            observation = Observation()
            df = df.observe(
                observation, *(metric.alias(key) for key, metric in metrics.items())
            )
        if buckets:
            stored_df = write_bucketed(df, self.path(name), buckets, partition_by)
            self.buckets[name] = buckets
        else:
            stored_df = write_parquet(df, self.path(name), partition_by)
        if metrics:
            self.report.update(observation.get)
        self.schemas[name], self.partitions[name] = (
            df.schema.toNullable().toDDL(),
            list(partition_by),
        )
        return stored_df

    def _retracted(self) -> DataFrame:
        return self.spark.read.parquet(
            f"{self._sibling(self.retractions.number)}/{_TOMBSTONES_TABLE}"
        )

    def retract(self, keys_df: DataFrame) -> None:
        """Tombstone rows of earlier versions whose key is in the single-column ``keys_df``. No files are rewritten."""
        (key,), tombstones_path = keys_df.columns, f"{self.folder}/{_TOMBSTONES_TABLE}"
        tombstones_df = keys_df.withColumn("before", F.lit(self.number))
        if self.retractions:
            tombstones_df = (
                tombstones_df.union(self._retracted())
                .groupBy(key)
                .agg(F.max("before").alias("before"))
            )
        n_bytes = (
            write_parquet(tombstones_df, tombstones_path)
            .agg(F.sum(F.octet_length(F.to_json(F.struct("*")))))
            .first()[0]
        )
        self.retractions = Tombstones(self.number, key, n_bytes) if n_bytes else None

    def stand_in_for(self, other: Version, retained_extents: list[Extent]) -> None:
        """Inherit everything that ``other`` published, keeping only ``retained_extents`` of the append table."""
        self.report, self.schemas, self.partitions = (
            dict(other.report),
            dict(other.schemas),
            dict(other.partitions),
        )
        self.stands_for, self.earlier = (
            other.stands_for or other.number,
            retained_extents,
        )
        self.retractions = other.retractions if retained_extents else None

    def stage(self, name: str, inputs: str, job: Callable[[str], Version]) -> Version:
        """Run ``job`` with subdirectory ``name`` as its output, unless it already completed there with the same ``inputs``.

        ``inputs`` is the cache key and must cover every dependency: a ``fingerprint``, settings, upstream stage directories.
        """
        result = OutputFolder(self.spark, self.path(name)).latest()
        if not (
            result
            and storage.exists(inputs_path := result.path(_INPUTS_FILE))
            and storage.read_bytes(inputs_path) == inputs.encode()
        ):
            result = job(self.path(name))
            storage.write_bytes(result.path(_INPUTS_FILE), inputs.encode())
        return result


class OutputFolder:
    """A job's versioned output directory. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            storage.qualify_path(spark, folder)
            if folder
            else new_temp_path(spark, "output")
        )

    def _numbers(self) -> list[int]:
        names = (entry.name for entry in storage.list_directory(self.folder))
        return sorted(
            int(name[1:-1]) for name in names if re.fullmatch(r"v[0-9]{6,}/", name)
        )

    def _version(self, number: int) -> Version:
        return Version(self.spark, f"{self.folder}/v{number:06d}", number)

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in reversed(self._numbers()):
            version = self._version(number)
            if storage.exists(version.path(_SUMMARY_FILE)):
                summary = json.loads(storage.read_bytes(version.path(_SUMMARY_FILE)))
                version.report, version.schemas = summary["report"], summary["tables"]
                if summary.get("adds") and "earlier" not in summary:
                    raise ValueError(
                        f"{version.folder} does not say which versions it adds to. Use a new folder."
                    )
                version.adds, version.stands_for = summary.get(
                    "adds"
                ) or None, summary.get("stands_for")
                version.partitions = summary.get("partitions", {})
                version.buckets = {
                    name: BucketSpec(*spec)
                    for name, spec in summary.get("buckets", {}).items()
                }
                version.earlier = [
                    Extent(*extent) for extent in summary.get("earlier", [])
                ]
                version.retractions = summary.get("retractions") and Tombstones(
                    *summary["retractions"]
                )
                yield version

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def table(self, name: str) -> DataFrame:
        """Read a table as of the latest committed version."""
        if (latest := self.latest()) is None or name not in latest.schemas:
            raise FileNotFoundError(f"No job has published {name} in {self.folder}.")
        return latest.table(name)

    def unneeded(self) -> Iterator[str]:
        """Yield directories that the latest version does not reference. The owner can delete them once no job reads them.

        These are entire earlier versions, or just the already compacted table data of versions that are otherwise still needed.
        """
        if (latest := self.latest()) is None:
            return
        data_versions = {extent.number for extent in latest.earlier}
        referenced_versions = {
            latest.stands_for,
            latest.retractions and latest.retractions.number,
        }
        for version in (
            self._version(n)
            for n in self._numbers()
            if n < latest.number and n not in data_versions
        ):
            if version.number not in referenced_versions:
                yield version.folder
            elif storage.exists(version.path(latest.adds)):
                yield version.path(latest.adds)

    @contextmanager
    def new_version(
        self, *, resume: bool = False, adds: str | None = None
    ) -> Iterator[Version]:
        """Yield an empty version and publish it if the block exits without an error.

        With ``resume``, reuse the last run's directory if that run did not finish. ``adds`` names
        a table to append to: its existing rows are kept alongside those that this version saves.
        """
        last_version = self._version(max(self._numbers(), default=0))
        is_incomplete = last_version.number > 0 and not storage.exists(
            last_version.path(_SUMMARY_FILE)
        )
        version = (
            last_version
            if resume and is_incomplete
            else self._version(last_version.number + 1)
        )
        version.adds = adds
        if adds and (latest := self.latest()) and adds in latest.schemas:
            version.earlier, version.retractions = (
                latest.extents(adds),
                latest.retractions,
            )
            version.buckets = {
                name: buckets
                for name, buckets in latest.buckets.items()
                if name == adds
            }
        yield version
        layout_fields = (
            "partitions",
            "buckets",
            "adds",
            "earlier",
            "retractions",
            "stands_for",
        )
        summary = {
            "report": version.report,
            "tables": version.schemas,
            **{attr: getattr(version, attr) for attr in layout_fields},
        }
        storage.write_bytes(
            f"{version.folder}/{_SUMMARY_FILE}", json.dumps(summary, indent=2).encode()
        )
        logger.info("Published %s: %s", version.folder, version.report)


def publish(
    df: DataFrame,
    output: str | None,
    name: str,
    statuses: Sequence[str] = (),
    **report_fields: Any,
) -> DataFrame:
    """Publish a version containing a single table, and return the table read back from storage.

    With ``statuses``, the table is partitioned by its ``status`` column, which separates rejected
    input from the results, and the report includes a row count for each status. Any
    ``report_fields`` are added to the report unchanged.
    """
    with OutputFolder(df.sparkSession, output).new_version() as version:
        version.report.update(report_fields)
        metrics = {"n_rows": F.count("*"), **tally("status", statuses)}
        return version.save(
            name, df, metrics, partition_by=["status"] if statuses else []
        )


def filter_ok(published_df: DataFrame) -> DataFrame:
    """Return the ``ok`` rows of a table published with statuses. The other partitions are pruned."""
    return published_df.filter("status = 'ok'").drop("status")
