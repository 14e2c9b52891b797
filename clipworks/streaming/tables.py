"""Tables maintained by Structured Streaming queries.

Each table stores its data and checkpoint in one output directory. Restarting on the same directory
after a stop or crash resumes from the checkpoint without losing or duplicating rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clipworks import storage
from clipworks.session import CONCURRENT_WRITER_SETTINGS, preferring
from clipworks.sinks.compaction import auto_compact
from clipworks.sinks.parquet import parquet_options
from clipworks.sinks.versions import OutputFolder
from clipworks.workspace import is_local

# State grows for as long as late data is accepted, so store it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingTable(ABC):
    """Base class that pairs a streaming DataFrame with its output directory."""

    def __init__(self, stream: DataFrame, output: str | None):
        self.stream = stream
        self.spark = stream.sparkSession
        self.folder = OutputFolder(self.spark, output).folder

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the rows committed so far."""

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.stream.schema)

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``.

        Streaming queries do not coalesce shuffle partitions, so local mode uses one partition per core
        instead of Spark's default of 200.
        """
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        settings = dict(_ROCKSDB_STATE_STORE_CONF)
        if is_local(self.spark):
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with preferring(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        with preferring(self.spark, CONCURRENT_WRITER_SETTINGS):
            self.start(availableNow=True).awaitTermination()
        return self.read()


class AppendTable(StreamingTable):
    """Appends each row exactly once. Spark's file sink commits all partitions of a micro-batch atomically."""

    def __init__(
        self, stream: DataFrame, output: str | None, partition_by: Sequence[str]
    ):
        super().__init__(stream, output)
        self.partition_by = partition_by

    def _writer(self) -> DataStreamWriter:
        options = {"path": f"{self.folder}/rows", **parquet_options(self.stream.schema)}
        return (
            self.stream.writeStream.format("parquet")
            .options(**options)
            .partitionBy(*self.partition_by)
        )

    def read(self) -> DataFrame:
        if not storage.exists(f"{self.folder}/rows"):
            return self._no_rows()
        return (
            self.spark.read.schema(self.stream.schema)
            .parquet(f"{self.folder}/rows")
            .select(self.stream.columns)
        )


class ForeachBatchTable(StreamingTable):
    """Applies the batch transformation ``compute`` to each micro-batch and appends the result exactly once.

    Each result is committed as an incremental version that records its batch ID, so replayed batches are skipped.
    Small versions are compacted as they accumulate.
    """

    def __init__(
        self,
        stream: DataFrame,
        compute: Callable[[DataFrame], DataFrame],
        output: str | None,
        name: str,
        partition_by: Sequence[str],
    ):
        super().__init__(stream, output)
        self.compute = compute
        self.name = name
        self.partition_by = partition_by
        self._versions = OutputFolder(self.spark, self.folder)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if (latest := self._versions.latest()) is None or latest.report.get(
            "batch_id"
        ) != batch_id:
            with self._versions.new_version(
                adds=self.name if batch_id else None
            ) as version:
                version.save(
                    self.name, self.compute(batch_df), partition_by=self.partition_by
                )
                version.report["batch_id"] = batch_id
        auto_compact(self._versions)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        return (
            self._versions.table(self.name)
            if self._versions.latest()
            else self.compute(self._no_rows())
        )


class UpsertTable(StreamingTable):
    """Maintains the latest row for each ``key`` using merge-on-read.

    Each micro-batch writes only its changed rows as a new version, and readers resolve each key to the
    latest version that contains it. Replaying a batch is idempotent because it rewrites the same rows.
    A full snapshot is written after ``compact_after`` versions to keep reads cheap.
    """

    def __init__(
        self,
        stream: DataFrame,
        output: str | None,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(stream, output)
        self.key, self.compact_after = key, compact_after
        self._versions = OutputFolder(self.spark, f"{self.folder}/rows")

    def _commit(self, df: DataFrame, batch_id: int, is_snapshot: bool) -> None:
        with self._versions.new_version(
            adds=None if is_snapshot else "rows"
        ) as version:
            version.save("rows", df)
            version.report["batch_id"] = batch_id

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self._commit(updates_df, batch_id, is_snapshot=False)
        if len(self._versions.latest().earlier) >= self.compact_after:
            self._commit(self.read(), batch_id, is_snapshot=True)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        latest = self._versions.latest()
        if not (latest and latest.earlier):
            return latest.table("rows") if latest else self._no_rows()
        history_df = latest.read(
            "rows", (extent.number for extent in latest.extents("rows")), numbered=True
        )
        latest_row = F.max_by(F.struct(self.stream.columns), "_version").alias("_row")
        return history_df.groupBy(*self.key).agg(latest_row).select("_row.*")
