"""Parsers for delivered text files, given as rows of ``file_no, kind, sent_at, body``.

Each parser selects the files of its own kind and also supports streaming input. A file is split into
records in place, and the records are then repartitioned so that a huge file is not parsed by a single task.

Parsers that can reject input return it alongside the valid rows, with ``quarantined`` set to true and the
rejected text in ``raw``. Both can therefore be stored in one pass and one commit; use ``get_accepted_rows``
and ``get_quarantined_rows`` to separate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.functions import text
from clipworks.functions.ids import pad_id
from clipworks.operators.joins import join_lookup
from clipworks.sources.ranges import JSON, RANGE_BYTES, read_parts
from clipworks.sources.text import CSV_QUOTING, TextFiles

MANIFEST_FIELDS = (
    "video_id",
    "subset",
    "action",
    "class_id",
    "start_frame",
    "end_frame",
    "bbox",
    "tensor_path",
    "file_exists",
)

_INSTANCE_SCHEMA = "video_id string, bbox array<int>, split string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Top-level schema and enclosing brackets for each kind of JSON file.
_TOP_LEVEL_JSON_TYPES = {
    "annotations": ("array<string>", "[]"),
    "index": ("map<string, string>", "{}"),
}

# Deduplicate keys within a file, keeping the first position and the last value. Sorting the
# members by key makes duplicates adjacent, so the ends of each run give both in O(n log n).
_MEMBERS_BY_KEY_SQL = """
    sort_array(transform(map_entries(document), (m, place) -> struct(m.key AS key, place, m.value AS value)))
"""
_DISTINCT_MEMBERS_SQL = """
    sort_array(zip_with(
        filter(members, (m, i) -> NOT m.key <=> get(members, i - 1).key),
        filter(members, (m, i) -> NOT m.key <=> get(members, i + 1).key),
        (earliest, latest) -> struct(earliest.place AS place, earliest.key AS key, latest.value AS value)))
"""


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("NOT quarantined").drop("quarantined", "raw")


def get_quarantined_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows as ``file_no``, ``line_no`` (for line-level validation) and ``raw``."""
    return parsed_df.filter("quarantined").select(
        [c for c in ("file_no", "line_no", "raw") if c in parsed_df.columns]
    )


def _repartition_records(records_df: DataFrame, *position_cols: str) -> DataFrame:
    """Repartition by blocks of consecutive records, which keeps a small file in one partition."""
    return records_df.repartition(
        "file_no", *(F.shiftright(position_col, 8) for position_col in position_cols)
    )


def _parse_json_documents(files_df: DataFrame, kind: str) -> DataFrame:
    """Parse the top level of each file into ``document``, which is null unless the file is complete.

    Spark's parser stops after the first value and returns partial results for malformed input. Parsing
    ``[<body>, <empty>]`` and requiring both elements rejects truncated files as well as trailing garbage.
    Nested values remain strings and are parsed individually, so a type mismatch affects only that value.
    """
    schema, empty_json = _TOP_LEVEL_JSON_TYPES[kind]
    pair = F.from_json(
        F.concat(F.lit("["), "body", F.lit(f",{empty_json}]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    pairs_df = files_df.filter(F.col("kind") == kind).withColumn("pair", pair)
    return pairs_df.selectExpr(
        "file_no", "sent_at", "body", "IF(size(pair) = 2, pair[0], NULL) AS document"
    )


def _to_standalone_documents(parts_df: DataFrame, n_parts: int, kind: str) -> DataFrame:
    """Read the parts of split JSON files and add brackets to make each a standalone document.

    If any part of a file then fails to parse, all of its parts are left unmodified so that each is quarantined.
    """
    open_bracket, close_bracket = _TOP_LEVEL_JSON_TYPES[kind][1]
    wrapped_body_sql = f"concat(IF(start = 0, body, '{open_bracket}' || substr(body, 2)), IF(end = length, '', '{close_bracket}'))"
    bodies_df = read_parts(parts_df, n_parts).withColumn("kind", F.lit(kind))
    documents_df = _parse_json_documents(
        bodies_df.filter("end - start < length").withColumn(
            "body", F.expr(wrapped_body_sql)
        ),
        kind,
    )
    failed_parts_df = (
        documents_df.groupBy("file_no")
        .agg(F.expr("max(size(document)) AS n"))
        .filter("(n > 0) IS NOT TRUE")
    )
    malformed_files_df = (
        parts_df.join(failed_parts_df, "file_no", "left_semi")
        .selectExpr("origin", "true AS is_broken")
        .distinct()
    )
    flagged_df = read_parts(
        join_lookup(parts_df, malformed_files_df, "origin", "left"), n_parts
    )
    return flagged_df.withColumn(
        "body", F.expr(f"IF(is_broken, body, {wrapped_body_sql})")
    )


def read_deliveries(
    spark: SparkSession, path: str, kind: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read a file or a directory of files as parser input, with each file's path in ``origin``.

    A JSON file larger than ``range_bytes`` is split at top-level record boundaries and read in parallel.
    Its parts become consecutively numbered rows, which preserves the order of the file's records.
    """
    files = TextFiles.survey(
        spark, path, JSON if kind in _TOP_LEVEL_JSON_TYPES else None, range_bytes
    )
    df = files.whole(spark.read.text(path, wholetext=True), "value AS body")
    if files.n_parts:
        df = df.unionByName(
            _to_standalone_documents(files.parts, files.n_parts, kind),
            allowMissingColumns=True,
        )
    return df.select("file_no", F.lit(kind).alias("kind"), "sent_at", "body", "origin")


def _explode_top_level(
    documents_df: DataFrame, array_expr: str, position_col: str
) -> DataFrame:
    """Explode ``array_expr`` into one row per non-null ``item``, plus a quarantined row per malformed file."""
    return (
        documents_df.selectExpr(
            "*", "document IS NULL AS broken", "IF(document IS NULL, body, NULL) AS raw"
        )
        .selectExpr(
            "file_no",
            "sent_at",
            "broken",
            "raw",
            f"posexplode_outer({array_expr}) AS ({position_col}, item)",
        )
        .filter("broken OR item IS NOT NULL")
        .selectExpr(
            "file_no",
            "sent_at",
            position_col,
            "item",
            "item IS NULL AS quarantined",
            "raw",
        )
    )


def _fields(json_col: str, schema: str) -> Column:
    """Expand a JSON object into columns. Using a generator stops downstream filters from reparsing the JSON."""
    return F.inline(F.array(F.from_json(json_col, schema)))


def _parse_entries(files_df: DataFrame) -> DataFrame:
    entries_df = _explode_top_level(
        _parse_json_documents(files_df, "annotations"), "document", "entry_pos"
    )
    fields = _fields("item", "gloss string, instances array<string>")
    return entries_df.select("file_no", "entry_pos", fields, "quarantined", "raw")


def parse_annotation_entries(files_df: DataFrame) -> DataFrame:
    """Parse nested annotation files into one row per entry, with its 0-based ``entry_pos``, ``gloss`` and ``instances``."""
    parsed_instances = F.transform(
        "instances", lambda item: F.from_json(item, _INSTANCE_SCHEMA)
    )
    instances = F.transform(
        parsed_instances,
        lambda item: item.withField("bbox", text.null_if_any_null(item["bbox"])),
    )
    return _repartition_records(_parse_entries(files_df), "entry_pos").withColumn(
        "instances", instances
    )


def parse_annotation_instances(files_df: DataFrame) -> DataFrame:
    """Parse nested annotation files into one row per instance; ``pos`` is its 0-based position within its entry."""
    items_df = _parse_entries(files_df).select(
        "*", F.posexplode_outer("instances").alias("pos", "item")
    )
    return (
        _repartition_records(
            items_df.filter("quarantined OR item IS NOT NULL"), "entry_pos", "pos"
        )
        .select(
            "file_no",
            "entry_pos",
            "pos",
            "gloss",
            _fields("item", _INSTANCE_SCHEMA),
            "quarantined",
            "raw",
        )
        .withColumn("bbox", text.null_if_any_null(F.col("bbox")))
    )


def parse_index_entries(files_df: DataFrame) -> DataFrame:
    """Parse ID-keyed index files into one row per file and distinct video ID.

    ``pos`` is the ID's 0-based position among the file's distinct IDs.
    """
    documents_df = _parse_json_documents(files_df, "index")
    members_df = _explode_top_level(
        documents_df.withColumn("members", F.expr(_MEMBERS_BY_KEY_SQL)),
        _DISTINCT_MEMBERS_SQL,
        "pos",
    )
    video_id = F.col("item.key").alias("video_id")
    fields = _fields("item.value", "subset string, action array<int>")
    return (
        _repartition_records(members_df, "pos")
        .select("file_no", "sent_at", video_id, "pos", fields, "quarantined", "raw")
        .withColumn("action", text.null_if_any_null(F.col("action")))
    )


def _split_lines(files_df: DataFrame, kind: str) -> DataFrame:
    """Split files of the given kind into non-empty lines. Empty lines still count toward ``line_no``."""
    return (
        files_df.filter(F.col("kind") == kind)
        .select(
            "file_no",
            "sent_at",
            F.posexplode(text.lines("body")).alias("line_no", "line"),
        )
        .filter("line != ''")
    )


def parse_exclusion_lines(files_df: DataFrame) -> DataFrame:
    """Parse missing-video lists into one padded ``video_id`` per non-blank line."""
    lines_df = (
        _split_lines(files_df, "missing")
        .withColumn("line", text.strip("line"))
        .filter("line != ''")
    )
    return lines_df.select("file_no", "sent_at", pad_id("line").alias("video_id"))


def parse_vocabulary_lines(files_df: DataFrame) -> DataFrame:
    """Parse class lists into one row per non-empty line; ``ok`` is true if it matches ``<digits><tab><gloss>``."""
    return (
        _split_lines(files_df, "vocabulary")
        .withColumn("ok", F.col("line").rlike(r"\A[0-9]{1,9}\t[^\t]++\z"))
        .selectExpr(
            "file_no",
            "line_no",
            "ok",
            r"IF(ok, try_cast(substring_index(line, '\t', 1) AS INT), NULL) AS code",
            r"IF(ok, substring_index(line, '\t', -1), NULL) AS gloss",
        )
    )


def parse_manifest_lines(files_df: DataFrame) -> DataFrame:
    """Parse CSV clip manifests into one typed row per line, skipping the header.

    Lines with the wrong number of fields or an unclosed quote are quarantined. A field that is empty
    or cannot be cast becomes null without affecting the rest of the line.
    """
    line, is_valid = F.col("line"), F.col("ok")
    string_schema = ", ".join(f"{name} string" for name in MANIFEST_FIELDS)
    records_df = (
        _repartition_records(
            _split_lines(files_df, "manifest").filter("line_no > 0"), "line_no"
        )
        .withColumn("ok", text.is_csv_record(line, len(MANIFEST_FIELDS)))
        .withColumn(
            "record", F.when(is_valid, F.from_csv(line, string_schema, CSV_QUOTING))
        )
        .selectExpr(
            "file_no",
            "line_no",
            "ok",
            "record.*",
            "NOT ok AS quarantined",
            "IF(ok, NULL, line) AS raw",
        )
    )
    converters = {
        "video_id": pad_id,
        "action": text.to_int_list,
        "class_id": text.to_int,
        "start_frame": text.to_int,
        "end_frame": text.to_int,
        "bbox": text.to_int_list,
        "file_exists": text.to_flag,
    }
    return records_df.withColumns(
        {name: convert(F.col(name)) for name, convert in converters.items()}
    )
