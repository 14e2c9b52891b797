"""Materialize intermediate tables in shared storage and choose join strategies from their measured size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks import workspace
from clipworks.session import CONCURRENT_WRITER_SETTINGS, preferring

BROADCAST_LIMIT_BYTES = 32 << 20

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Packed rows can be megabytes each, so the writer must check its buffer sizes starting with the first row.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_cleanup_scope: ContextVar[ScratchSpace | None] = ContextVar("tidying", default=None)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    with preferring(
        df.sparkSession,
        _SHUFFLE_CLEANUP_CONF | (CONCURRENT_WRITER_SETTINGS if partition_by else {}),
    ):
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that survives executor loss, and release its shuffle files.

    The table is not deleted unless it is created inside a ``tidy`` block.
    """
    if scratch := _cleanup_scope.get():
        return scratch.store(df)
    return write_table(df, workspace.new_temp_path(df.sparkSession, "corpus"))


class ScratchSpace(workspace.Scratch):
    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize a temporary table that is only needed inside the ``with`` block."""
        return write_table(df, self.folder(df.sparkSession), partition_by)


@contextmanager
def tidy() -> Iterator[None]:
    """Delete the intermediate tables backing operator results on exit. Write those results inside the block."""
    with ScratchSpace() as scratch:
        token = _cleanup_scope.set(scratch)
        try:
            yield
        finally:
            _cleanup_scope.reset(token)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate tables."""
    path = (
        scratch.folder(spark)
        if (scratch := _cleanup_scope.get())
        else workspace.new_temp_path(spark, "corpus")
    )
    with tidy():
        return write_table(job(), path)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a join hint to the materialized, narrow side of a join based on its measured size.

    A table of up to ``max_bytes`` is broadcast to avoid shuffling the texts on the other side.
    A larger table uses a sort-merge join.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df.hint("merge")
