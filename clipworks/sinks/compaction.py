"""Compaction of an append table's many small commits into a few large files.

The compacted rows are published as a new version, which lists the earlier versions that are still
live. Publishing is atomic and nothing is deleted, so an interruption never loses or duplicates rows.
Bucketed tables are compacted per bucket, which preserves their bucketing.
"""

from __future__ import annotations

import math
from collections import defaultdict

from clipworks.session import preferring
from clipworks.sinks.buckets import BUCKETED_SCAN_SETTINGS
from clipworks.sinks.versions import Extent, OutputFolder, Version

TARGET_FILE_BYTES = 128 << 20
FAN_IN = 8

_MIN_TIER_BYTES = 1 << 20


def _filter_small_extents(extents: list[Extent], file_bytes: int) -> list[Extent]:
    return [
        extent
        for extent in extents
        if extent.n_bytes < max(extent.n_files, 1) * file_bytes // 4
    ]


def _merge_extents(
    folder: OutputFolder,
    latest: Version,
    extents: list[Extent],
    to_merge: list[Extent],
    file_bytes: int,
) -> Version:
    """Rewrite the ``to_merge`` extents without a shuffle, dropping tombstoned rows."""
    df = latest.read(latest.adds, [extent.number for extent in to_merge])
    n_tasks = max(1, math.ceil(sum(extent.n_bytes for extent in to_merge) / file_bytes))
    bucket_spec = latest.buckets.get(latest.adds)
    partitioned_df = bucket_spec.deal(df) if bucket_spec else df.coalesce(n_tasks)
    with preferring(folder.spark, BUCKETED_SCAN_SETTINGS), folder.new_version(
        adds=latest.adds
    ) as version:
        version.stand_in_for(latest, sorted(set(extents) - set(to_merge)))
        version.save(
            latest.adds,
            partitioned_df,
            partition_by=latest.partitions[latest.adds],
            buckets=bucket_spec,
        )
    return version


def compact(
    folder: OutputFolder, file_bytes: int = TARGET_FILE_BYTES
) -> Version | None:
    """Merge all versions whose files average under a quarter of ``file_bytes``. Return None if fewer than two qualify."""
    latest = folder.latest()
    extents = latest.extents(latest.adds) if latest and latest.adds else []
    small_extents = _filter_small_extents(extents, file_bytes)
    return (
        _merge_extents(folder, latest, extents, small_extents, file_bytes)
        if len(small_extents) > 1
        else None
    )


def auto_compact(
    folder: OutputFolder, file_bytes: int = TARGET_FILE_BYTES, fan_in: int = FAN_IN
) -> None:
    """Run size-tiered compaction after a commit: merge small versions once ``fan_in`` of them are of similar size.

    Each row is therefore rewritten only a logarithmic number of times. Once the tombstones are too
    large to broadcast, the whole table is rewritten without the deleted rows.
    """
    while (latest := folder.latest()) and latest.adds:
        extents, tiers = latest.extents(latest.adds), defaultdict(list)
        for extent in _filter_small_extents(extents, file_bytes):
            tiers[
                math.ceil(math.log(max(extent.n_bytes / _MIN_TIER_BYTES, 1), fan_in))
            ].append(extent)
        to_merge = next((tier for tier in tiers.values() if len(tier) >= fan_in), None)
        if latest.retractions and not latest.retractions.are_few:
            to_merge = extents
        if not to_merge:
            return
        _merge_extents(folder, latest, extents, to_merge, file_bytes)
