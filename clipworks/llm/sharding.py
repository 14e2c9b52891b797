"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix.

In a uniformly random permutation, the row counts sent from each input partition to each shard follow
a multivariate hypergeometric distribution. Sampling that matrix first lets every partition assign its
own rows without a global sort. Rows are processed only by built-in Spark functions.

If there are too many partitions and shards for one matrix, it is sampled for *groups* of adjacent
shards. Each group is permuted as one large shard and then split into its shards, which preserves uniformity.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipworks import storage
from clipworks.functions.numbers import bisect
from clipworks.llm.scratch import ScratchSpace, store

# Shards are grouped until the broadcast matrix has at most this many entries, or one entry per partition.
MAX_MATRIX_ENTRIES = 1 << 22
# ``monotonically_increasing_id`` stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def draw_hypergeometric(
    rng: np.random.Generator, capacities: np.ndarray, n_samples: int
) -> np.ndarray:
    """Sample ``n_samples`` slots without replacement from the remaining ``capacities`` and return the count per shard.

    NumPy's sampler is limited to a billion slots. Sampling each slot independently gives a uniform subset
    of nearly the right size at any scale, and randomly adding or removing the difference keeps it uniform.
    """
    counts = rng.binomial(capacities, n_samples / max(capacities.sum(), 1))
    surplus = counts.sum() - n_samples
    pool = counts if surplus > 0 else capacities - counts
    corrections = rng.choice(pool.sum(), abs(surplus), replace=False)
    return counts - np.sign(surplus) * np.bincount(
        pool.cumsum().searchsorted(corrections, "right"), minlength=len(capacities)
    )


def communication_matrix(
    partition_sizes: Sequence[int], n_shards: int, seed: int, group_size: int = 1
) -> np.ndarray:
    """Sample the number of rows to send from each partition to each shard group.

    If the rows do not divide evenly, the first shards get one extra row each.
    """
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(partition_sizes), n_shards)
    first_shards = np.append(np.arange(0, n_shards, group_size), n_shards)
    capacities = np.diff(first_shards * base_size + first_shards.clip(max=remainder))
    matrix = np.zeros((len(partition_sizes), len(capacities)), np.int64)
    for partition, size in enumerate(partition_sizes):
        matrix[partition] = draw_hypergeometric(rng, capacities, size)
        capacities -= matrix[partition]
    return matrix


def _build_bounds_table(
    spark: SparkSession, partition_ids: Sequence[int], matrix: np.ndarray
) -> DataFrame:
    """Build a table with the cumulative row counts (``bounds``) that each ``source`` partition sends to the groups."""
    rows = (
        {"source": partition_id, "bounds": counts.cumsum().tolist()}
        for partition_id, counts in zip(partition_ids, matrix)
    )
    with ScratchSpace() as scratch:
        path = f"{scratch.folder(spark)}/matrix.json"
        storage.write_bytes(path, (f"{json.dumps(row)}\n".encode() for row in rows))
        return store(spark.read.json(path, "source bigint, bounds array<bigint>"))


def _split_groups_into_shards(
    df: DataFrame, n_rows: int, n_shards: int, group_size: int
) -> DataFrame:
    """Convert group-level ``shard`` and ``slot`` values to shard-level ones, using each row's global position."""
    base_size, remainder = divmod(n_rows, n_shards)
    first_shard = f"bigint(shard) * {group_size}"
    indexed = df.selectExpr(
        "row",
        f"{first_shard} * {base_size} + least({first_shard}, {remainder}) + slot AS place",
    )
    shard = f"IF(place < {remainder * (base_size + 1)}, place div {base_size + 1}, (place - {remainder}) div {max(base_size, 1)}) AS shard"
    slot = f"place - shard * {base_size} - least(shard, {remainder}) AS slot"
    return indexed.selectExpr("*", shard).selectExpr(
        "row.*", "int(shard) AS shard", slot
    )


def _permute_within_shards(
    df: DataFrame, buckets_per_shard: int, seed: int
) -> DataFrame:
    """Shuffle the rows and assign random slots. Each shard is split into hash buckets, with one task per bucket."""
    hashed = df.withColumn("draw", F.xxhash64(F.lit(seed), "tag"))
    bucketed = hashed.withColumn(
        "lane", F.shiftright("draw", 64 - buckets_per_shard.bit_length())
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    offsets = (
        bucketed.groupBy("shard", "lane")
        .count()
        .withColumn("start", running_count - F.col("count"))
        .drop("count")
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("draw", "tag"))
        - 1
    )
    return bucketed.join(F.broadcast(offsets), ["shard", "lane"]).withColumn(
        "slot", F.col("start") + index_in_bucket
    )


def shuffle_into_shards(df: DataFrame, n_shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` for a uniformly random order, split into shards whose sizes differ by at most one.

    Slots are consecutive from 0. Assignment ignores column values, so nulls, long texts and duplicate
    rows are treated like any other row and duplicates cannot cause skew. With fewer rows than shards,
    the last shards are empty. Existing ``shard`` and ``slot`` columns are replaced. The result is
    deterministic for a given seed and input partitioning; the first permutation is materialized, so
    task retries cannot change the assignment.
    """
    if not 1 <= n_shards < 1 << 31:
        raise ValueError("n_shards must be a positive 32-bit number.")
    spark = df.sparkSession
    wrapped = df.drop("shard", "slot").select(F.struct("*").alias("row"))
    permuted = store(
        wrapped.sortWithinPartitions(F.rand(seed)).withColumn(
            "tag", F.monotonically_increasing_id()
        )
    )
    permuted = permuted.withColumn("source", F.shiftright("tag", _POSITION_BITS))

    partition_sizes = dict(sorted(permuted.groupBy("source").count().collect()))
    group_size = -(
        -n_shards // max(MAX_MATRIX_ENTRIES // max(len(partition_sizes), 1), 1)
    )
    matrix = communication_matrix(
        list(partition_sizes.values()), n_shards, seed, group_size
    )
    n_groups = matrix.shape[1]
    bounds = _build_bounds_table(spark, list(partition_sizes), matrix)
    group = bisect(F.col("bounds"), F.col("tag") % (1 << _POSITION_BITS), n_groups)
    assigned = permuted.join(F.broadcast(bounds), "source").select(
        "row", "tag", group.alias("shard")
    )
    n_buckets = max(
        len(partition_sizes), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    shuffled = _permute_within_shards(assigned, n_buckets // n_groups + 1, seed)
    return _split_groups_into_shards(
        shuffled, sum(partition_sizes.values()), n_shards, group_size
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset with one ``shard=<n>`` directory per shard and each file sorted by slot."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
