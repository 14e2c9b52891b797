"""Strict parsing of string columns. Invalid values become null instead of failing the task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"
SPACED_INTEGER = r" *+[+-]?[0-9]++ *+"

# Possessive quantifiers prevent backtracking and stack overflows on very long lines.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'


def lines(text: Column | str) -> Column:
    """Split on line feeds, removing one trailing carriage return from each line."""
    return F.split(text, r"\r?\n|\r\z")


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def to_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer. Decimals such as ``3.0`` are rejected."""
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("int"))


def to_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, rejecting the other boolean strings that Spark accepts."""
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def null_if_any_null(values: Column) -> Column:
    """Return the array unchanged, or null if any element is null."""
    return F.when(F.forall(values, lambda value: value.isNotNull()), values)


def split_ints(text: Column) -> Column:
    """Strip any enclosing square brackets, split on commas and cast the elements to integers."""
    return F.split(F.btrim(text, F.lit("[]")), ",").try_cast("array<int>")


def to_int_list(text: Column) -> Column:
    """Parse a list literal such as ``[1, 2, 3]``. Return null if any element is invalid."""
    text = F.trim(text)
    return F.when(
        text.rlike(rf"\A\[{SPACED_INTEGER}(?:,{SPACED_INTEGER})*+\]\z"),
        null_if_any_null(split_ints(text)),
    ).when(text.rlike(r"\A\[ *+\]\z"), F.array().cast("array<int>"))


def is_csv_record(line: Column, n_fields: int) -> Column:
    """Check that a line has exactly ``n_fields`` CSV fields and no unterminated quoted field."""
    return line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{n_fields - 1}}}\z")
