"""Column expressions for numeric values and arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def all_finite(values: Column | str) -> Column:
    """Return true for a non-empty array with no null, NaN or infinite elements; otherwise false or null.

    Spark orders NaN above infinity, and ``array_contains`` returns null if it finds no match in an array with a null.
    Relying on both avoids a higher-order function, which would exclude the filter from whole-stage codegen.
    """
    return (F.array_max(values) < math.inf) & ~F.array_contains(
        values, F.lit(-math.inf).cast("float")
    )


def is_finite_vector(values: Column | str, length: int) -> Column:
    """Check that the array has exactly ``length`` elements, all finite. Never returns null."""
    return F.coalesce(
        (F.array_size(values) == length) & all_finite(values), F.lit(False)
    )


def bisect(bounds: Column, value: Column, n_bounds: int) -> Column:
    """Count the ``bounds`` that are less than or equal to ``value``, using binary search.

    ``bounds`` must be sorted in ascending order and have at most ``n_bounds`` elements.
    """

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(bounds, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(n_bounds.bit_length()))]),
        F.lit(0),
        advance,
    )


def argmax(values: Column | str) -> Column:
    """Return the 0-based index of the maximum value. Ties resolve to the lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
