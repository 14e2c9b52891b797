"""Column expression helpers for operators that use only Spark's built-in array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_STRIDE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. A plain alias could be inlined and recomputed per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of non-negative numbers. Element i combines the first i values; element 0 is 0.

    Appending to an array copies it, so the values are scanned in blocks and the block totals are
    then scanned separately. This avoids quadratic runtime on a text with a million matches.
    """

    def scan(items: Column) -> Column:
        initial = F.array(F.lit(0)).cast("array<bigint>")
        return F.aggregate(
            items,
            initial,
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_STRIDE))
        return F.transform(
            block_starts, lambda start: scan(F.slice(items, start, _SCAN_STRIDE))
        )

    def apply_block_offsets(blocks: Column) -> Column:
        offsets = F.slice(
            scan(F.transform(blocks, lambda block: F.element_at(block, -1))),
            1,
            F.size(blocks),
        )
        return F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.transform(
                F.slice(block, 1, _SCAN_STRIDE), lambda x: combine(offset, x)
            ),
        )

    return F.flatten(let(let(values, scan_blocks), apply_block_offsets))


def row_identity() -> Column:
    """Return a composite key that distinguishes documents with duplicate or null ids and sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
