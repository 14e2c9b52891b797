"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clipworks import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a folder in its warehouse.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/clipworks"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return storage.qualify_path(
        spark, f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:16]}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, truncating its lineage."""
    spark = df.sparkSession
    temp_path = new_temp_path(spark, "table")
    df.write.parquet(temp_path)
    return spark.read.schema(df.schema).parquet(temp_path)


class Scratch:
    """Context manager that allocates temporary directories and deletes only those directories on exit."""

    def __enter__(self) -> Self:
        self._made = []
        return self

    def folder(self, spark: SparkSession) -> str:
        temp_path = new_temp_path(spark, "scratch")
        self._made.append(storage.get_hadoop_path(spark, temp_path))
        return temp_path

    def __exit__(self, *_) -> None:
        for fs, path in self._made:
            fs.delete(path, True)
