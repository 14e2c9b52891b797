"""Join strategies for skewed keys and for rows with large media payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clipworks.arrow import repartition_small_scan, get_task_count
from clipworks.operators import bloom
from clipworks.sinks.buckets import get_bucket_count
from clipworks.workspace import materialize

# Requests up to this measured size are broadcast to avoid shuffling the media.
BROADCAST_LIMIT_BYTES = 256 << 20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with one row per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which is not the case
    for a table that was just aggregated on the key. Null-safe equality hashes differently from
    grouping, so it forces a separate shuffle of the narrow lookup table and enables the split.
    """
    key_aliases = {
        key: f"_{key}_in_table" for key in ([on] if isinstance(on, str) else on)
    }
    if not match_nulls:
        lookup = lookup.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in key_aliases)
        )
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def attach_media(
    requests: DataFrame, media: DataFrame, key: str, **options: int
) -> DataFrame:
    """Run ``join_media``, dropping unmatched requests before their size is measured. Use when many may lack media."""
    return join_media(
        requests.join(media.select(key), key, "left_semi"), media, key, **options
    )


def join_media(
    requests: DataFrame,
    media: DataFrame,
    key: str,
    *,
    tasks_per_core: int = 1,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    filter_bytes: int = bloom.MAX_BYTES,
) -> DataFrame:
    """Inner-join narrow ``requests`` to a scan of ``media``, which has one large row per key.

    The requests are materialized and measured. If they are small enough to broadcast, a large media
    scan is not shuffled. Neither is a table bucketed by the key: the requests are repartitioned to match
    its buckets. Otherwise the media is pre-filtered with a Bloom filter of at most ``filter_bytes``, and the
    remaining rows are shuffled once, still encoded and never sorted, into partitions no larger than their splits.
    """
    size_metrics = Observation()
    row_bytes = F.octet_length(F.to_json(F.struct(requests.columns)))
    materialized = materialize(
        requests.observe(
            size_metrics, F.sum(row_bytes).alias("bytes"), F.count("*").alias("rows")
        )
    )
    if (size_metrics.get["bytes"] or 0) <= broadcast_limit:
        return repartition_small_scan(media, tasks_per_core).join(
            F.broadcast(materialized), key
        )
    if not (n_partitions := get_bucket_count(media, key)):
        n_partitions = get_task_count(media, tasks_per_core)
        media = bloom.apply_bloom_filter(
            media, materialized, key, size_metrics.get["rows"], filter_bytes
        ).repartition(n_partitions, key)
    return media.join(
        materialized.repartition(n_partitions, key).hint("shuffle_hash"), key
    )
