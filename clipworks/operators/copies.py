"""Row deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clipworks.arrow import map_partitions


def deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` within each Arrow batch, without a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                list(key), use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].combine_chunks())

    return map_partitions(df, deduplicate_batches, df.schema)


def deduplicate(
    df: DataFrame, key: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Keep one row per ``key``.

    Spark deduplicates map-side before the shuffle in batch queries but not in streaming ones, where
    all duplicates of a hot key would land in one task. Streams are therefore deduplicated within
    each Arrow batch first. Streaming state is retained indefinitely unless a ``watermark`` of
    (event-time column, delay) is given.
    """
    if df.isStreaming:
        df = deduplicate_within_batches(df, key)
    if watermark:
        df = df.withWatermark(*watermark)
        key = [*key, watermark[0]]
    return df.dropDuplicates(list(key))
