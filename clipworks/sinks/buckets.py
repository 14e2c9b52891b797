"""Bucketed Parquet tables: media is hash-partitioned by key once, so later joins do not have to shuffle it.

Spark normally stores bucketing metadata in its catalog. Here it is stored in the table directory, and
a catalog entry is created only for as long as Spark needs one, so no metastore is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clipworks import storage
from clipworks.session import CONCURRENT_WRITER_SETTINGS, preferring
from clipworks.sinks.parquet import parquet_options

# By default, Spark uses a bucketed scan only when it feeds a join or an aggregation.
BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}

_BUCKET_SPEC_FILE = "_buckets.json"
_BUCKET_COUNT_KEY = "n_buckets"
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


class BucketSpec(NamedTuple):
    """Bucket key and count. Aim for a few hundred megabytes per bucket; a join runs one task per bucket."""

    key: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Call this while rows are still small: names or undecoded videos."""
        return df.repartition(self.count, self.key)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are kept."""
    table_name = f"clipworks_{uuid.uuid4().hex}"
    try:
        with preferring(
            spark, CONCURRENT_WRITER_SETTINGS | _PARTITION_DISCOVERY_SETTINGS
        ):
            yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, bucket_spec: BucketSpec, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table without a shuffle and read it back. ``df`` must be partitioned by ``bucket_spec.deal``."""
    spark = df.sparkSession
    path = storage.qualify_path(spark, path)
    writer = df.write.format("parquet").options(path=path, **parquet_options(df.schema))
    with _temporary_catalog_table(spark) as table_name:
        writer.bucketBy(bucket_spec.count, bucket_spec.key).saveAsTable(
            table_name, partitionBy=list(partition_by) or None
        )
    storage.write_bytes(
        f"{path}/{_BUCKET_SPEC_FILE}",
        json.dumps(bucket_spec._asdict() | {"folders": list(partition_by)}).encode(),
    )
    return read_media(spark, path, df.schema.toNullable().toDDL())


def read_bucketed(
    spark: SparkSession,
    pattern: str,
    schema: str,
    bucket_spec: BucketSpec,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read all tables matching the glob ``pattern`` in one scan. They must have been written with ``bucket_spec``."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    layout_clause = f"{partition_clause} CLUSTERED BY ({bucket_spec.key}) INTO {bucket_spec.count} BUCKETS"
    escaped_pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
    options = f"path '{escaped_pattern}', ignoreInvalidPartitionPaths true"
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {layout_clause} OPTIONS ({options})"
        )
        return spark.table(table_name).withMetadata(
            bucket_spec.key, {_BUCKET_COUNT_KEY: bucket_spec.count}
        )


def read_media(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, preserving its bucketing if it has any."""
    fs, spec_path = storage.get_hadoop_path(spark, f"{path}/{_BUCKET_SPEC_FILE}")
    if not fs.exists(spec_path):
        return spark.read.schema(schema).parquet(path)
    path = storage.qualify_path(spark, path)
    key, n_buckets, partition_by = json.loads(
        storage.read_bytes(f"{path}/{_BUCKET_SPEC_FILE}")
    ).values()
    return read_bucketed(spark, path, schema, BucketSpec(key, n_buckets), partition_by)


def get_bucket_count(df: DataFrame, key: str) -> int | None:
    """Return the bucket count of the source table of column ``key``, or None if it is not bucketed by that column."""
    return df.schema[key].metadata.get(_BUCKET_COUNT_KEY)
