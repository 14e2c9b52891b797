"""Readers for the Parquet tables in a corpus directory and for tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clipworks import storage

# Spark does not create input splits smaller than this, so scanning a small table would leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it only if it is too small to use all cores."""
    documents = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        storage.get_total_bytes(spark, f"{data_dir}/documents.parquet")
        < n_cores * _MIN_SPLIT_BYTES
    )
    return documents.repartition(n_cores) if is_small else documents


def resolve_tokenizer_path(name_or_path: str) -> str:
    """Resolve a bare file name against the ``TOKENIZER_DIR`` environment variable. Paths are returned unchanged."""
    return (
        name_or_path
        if "/" in name_or_path
        else f"{os.environ['TOKENIZER_DIR']}/{name_or_path}"
    )


def read_tokenizer(name_or_path: str) -> str:
    """Read a tokenizer file as a JSON string. Executors receive it by broadcast and need no copy of the file."""
    return storage.read_bytes(resolve_tokenizer_path(name_or_path)).decode()
