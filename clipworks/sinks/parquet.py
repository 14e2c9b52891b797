"""Parquet writer with options tuned for tables that contain pixel data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from clipworks.session import CONCURRENT_WRITER_SETTINGS, preferring


def parquet_options(schema: StructType) -> dict[str, str]:
    """Return writer options for a schema with binary columns, or an empty dict if it has none.

    Small row groups with frequent size checks bound the memory usage of writers and vectorized
    readers. Dictionary encoding and column statistics would be wasted work on whole frames.
    """
    binary_columns = [
        field.name for field in schema if isinstance(field.dataType, BinaryType)
    ]
    if not binary_columns:
        return {}
    options = {
        "parquet.block.size": str(32 << 20),
        "parquet.page.size.row.check.min": "4",
    }
    for name in binary_columns:
        options[f"parquet.enable.dictionary#{name}"] = "false"
        options[f"parquet.column.statistics.enabled#{name}"] = "false"
    return options


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. If ``path`` already exists, raise an error without modifying it."""
    writer = df.write.options(**parquet_options(df.schema))
    with preferring(
        df.sparkSession, CONCURRENT_WRITER_SETTINGS if partition_by else {}
    ):
        writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
