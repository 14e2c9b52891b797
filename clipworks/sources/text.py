"""Order-preserving readers for text files such as CSV manifests and logs, for many small or a few large files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from clipworks.operators.joins import join_lookup
from clipworks.operators.numbering import number_rows_by_key
from clipworks.sources.ranges import (
    CSV,
    RANGE_BYTES,
    Syntax,
    cut_files,
    read_csv_records,
)
from clipworks.workspace import materialize

# Doubled quotes are the only escape sequence, so backslashes and NUL are treated as literal text.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_DIALECT = {"header": True, "lineSep": "\n", **CSV_QUOTING}

# A Unicode noncharacter. Used as ``nullValue`` so that an unquoted empty field is null and "" is an empty string.
_SENTINEL_CHAR = chr(0xFFFF)
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
# Extensions of compressed files that Spark decompresses on read. These cannot be read from an arbitrary offset.
_COMPRESSED_SUFFIX_PATTERN = "[.](bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


@dataclass(frozen=True)
class TextFiles:
    """The files at a path as input splits (``units``) of ``origin, length, sent_at``, each readable by one task.

    A split is either a whole file or one of ``n_parts`` byte ranges with a ``start`` and an ``end``. If the splits
    are numbered, ``file_no`` is their position when ordered by path and start offset.
    """

    units: DataFrame
    n_parts: int
    range_bytes: int

    @staticmethod
    def _is_large(path_column: str, length_column: str, range_bytes: int) -> str:
        return f"({length_column} > {range_bytes} AND NOT {path_column} RLIKE '{_COMPRESSED_SUFFIX_PATTERN}')"

    @classmethod
    def survey(
        cls,
        spark: SparkSession,
        path: str,
        syntax: Syntax | None,
        range_bytes: int,
        numbered: bool = True,
        **options,
    ) -> TextFiles:
        """List the files at ``path`` and, if ``syntax`` is given, split those larger than ``range_bytes``."""
        listing = spark.read.load(path, "binaryFile", **options)
        splits = listing.selectExpr(
            "_metadata.file_path AS origin", "length", "modificationTime AS sent_at"
        )
        is_large = cls._is_large("origin", "length", range_bytes)
        n_parts = 0
        if syntax and (
            n_ranges := splits.filter(is_large)
            .agg(F.sum(F.ceil(F.col("length") / range_bytes)))
            .first()[0]
        ):
            parts = materialize(
                cut_files(splits.filter(is_large), syntax, range_bytes, n_ranges)
            )
            splits = parts.unionByName(
                splits.filter(f"NOT {is_large}"), allowMissingColumns=True
            )
            n_parts = parts.count()
        if numbered or n_parts:
            sort_key = F.struct("origin", "start") if n_parts else F.col("origin")
            splits = number_rows_by_key(
                splits.withColumn("_place", sort_key), "file_no", "_place"
            ).drop("_place")
        return cls(splits, n_parts, range_bytes)

    @property
    def parts(self) -> DataFrame:
        return self.units.filter("start IS NOT NULL")

    def whole(self, scan: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns`` from only the unsplit files in ``scan``. If numbered, join ``file_no`` and ``sent_at``."""
        if self.n_parts:
            scan = scan.filter(
                "NOT "
                + self._is_large(
                    "_metadata.file_path", "_metadata.file_size", self.range_bytes
                )
            )
        if "file_no" not in self.units.columns:
            return scan.selectExpr(*columns)
        df = scan.selectExpr(*columns, "_metadata.file_path AS origin")
        return join_lookup(
            df, self.units.select("origin", "file_no", "sent_at"), "origin"
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    empty_as_null: bool = False,
    numbered: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read CSV files with a header using an explicit schema, parsing array columns such as ``[1, 2, 3]``.

    IDs keep their leading zeros, and values such as ``null`` or ``NA`` remain strings. Quoted fields may span
    lines. Files larger than ``range_bytes`` are split at record boundaries and read in parallel. If ``numbered``,
    adds a ``row_no`` that increases, with gaps, across the files in name order without sorting the rows.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    array_columns = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in array_columns else f.dataType)
            for f in schema
        ]
    )
    options = {
        **CSV_QUOTING,
        "nullValue": "" if empty_as_null else _SENTINEL_CHAR,
        "mode": "FAILFAST",
    }
    files = TextFiles.survey(
        spark, path, CSV, range_bytes, numbered, recursiveFileLookup=True
    )
    scan = spark.read.options(**CSV_DIALECT | options).csv(
        path, csv_schema, multiLine=True, recursiveFileLookup=True
    )
    row_index = (
        f"monotonically_increasing_id() % {1 << _ROW_BITS}" if numbered else "0L"
    )
    df = files.whole(scan, "struct(*) AS fields", f"{row_index} AS _row")
    if files.n_parts:
        parsed = F.from_csv("record", csv_schema.toDDL(), options)
        records = read_csv_records(files.parts, files.n_parts).withColumn(
            "fields", F.explode(F.array(parsed))
        )
        df = df.unionByName(records, allowMissingColumns=True)
    df = df.selectExpr(
        *[f"shiftleft(file_no, {_ROW_BITS}) + _row AS row_no"] * numbered, "fields.*"
    )
    return df.withColumns(
        {name: F.from_json(name, schema[name].dataType) for name in array_columns}
    )
