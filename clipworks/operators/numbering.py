"""Assign sequential row numbers without sorting a whole split in a single task.

Rows are partitioned into blocks by key range and numbered within each block. Only the block totals,
one small row per thousands of input rows, are sorted together to compute each block's offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipworks.functions.numbers import bisect
from clipworks.workspace import materialize

_BLOCKS_PER_CORE = 16


def key_block(key: str, bits: int = 14) -> Column:
    """Bucket ``key`` into blocks of ``2 ** bits`` consecutive integers, which bounds block size if it is unique."""
    return F.shiftright(key, bits)


def _quantile_block(df: DataFrame, key: str) -> Column:
    """Bucket an integer ``key`` by quantile, giving blocks of similar size however dense or sparse the key is."""
    n_blocks = _BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    probabilities = F.expr(
        f"array({', '.join(f'{n / n_blocks}D' for n in range(1, n_blocks))})"
    )
    bounds = df.agg(F.percentile_approx(key, probabilities, 10 * n_blocks)).first()[
        0
    ] or [0]
    return bisect(
        F.expr(f"array({', '.join(f'{bound}L' for bound in bounds)})"),
        F.col(key),
        len(bounds),
    )


def number_rows(
    df: DataFrame,
    counters: str | Mapping[str, Column],
    order_by: Sequence[str],
    *,
    within: Sequence[str] = (),
    block: Column | None = None,
    group_size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number: the count of preceding rows in each row's group.

    ``counters`` is the output column name, or maps column names to conditions selecting the rows to count.
    ``order_by`` must be unique within a group, and the ``within`` columns must not be null.
    ``block`` must be non-decreasing in the sort order; by default an integer key is bucketed by quantile.
    ``group_size`` names an optional extra column for the group's total row count.

    ``df`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    counters = {counters: F.lit(True)} if isinstance(counters, str) else counters
    keys = ["_block", *within]
    bucketed = df.withColumn(
        "_block", _quantile_block(df, order_by[0]) if block is None else block
    )
    preceding_blocks = (
        Window.partitionBy(*within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_blocks = preceding_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    counts = {name: F.count_if(condition) for name, condition in counters.items()}
    totals = bucketed.groupBy(*keys).agg(
        F.count("*").alias("_size"), *(n.alias(name) for name, n in counts.items())
    )
    offsets = totals.select(
        *keys,
        *(
            F.sum(name).over(preceding_blocks).alias(f"_{name}_offset")
            for name in counters
        ),
        F.sum("_size").over(all_blocks).alias("_size"),
    )
    locally_numbered = bucketed.withColumns(
        {name: count.over(preceding_rows) for name, count in counts.items()}
    )
    output_cols = [
        F.expr(f"coalesce(_{name}_offset, 0) + {name} AS {name}") for name in counters
    ]
    if group_size:
        output_cols.append(F.col("_size").alias(group_size))
    return locally_numbered.join(offsets, keys).select(*df.columns, *output_cols)


def number_rows_by_key(df: DataFrame, output_column: str, key: str) -> DataFrame:
    """Number rows from 0 by a unique ``key`` of any type. The input is range-partitioned and materialized once."""
    partitioned = materialize(
        df.repartitionByRange(key).withColumn("_range", F.spark_partition_id())
    )
    return number_rows(partitioned, output_column, [key], block=F.col("_range")).drop(
        "_range"
    )


def number_rows_randomly(
    df: DataFrame, output_column: str, within: str, seed: int = 0
) -> DataFrame:
    """Number the videos in each group from 0, ordered by a hash of the seed, group and video id.

    The order is therefore deterministic across task retries, and independent of the input's
    partitioning and the number of tasks.
    """
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), within, "video_id"))
    n_blocks = _BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    block = key_block("_draw", bits=64 - n_blocks.bit_length())
    return number_rows(
        hashed, output_column, ["_draw", "video_id"], within=[within], block=block
    ).drop("_draw")
