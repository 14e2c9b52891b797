"""Build and clean manifests: tables with one row per video reference, ordered by ``row_no``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.functions.boxes import parse_box
from clipworks.functions.ids import pad_id, video_file_name
from clipworks.operators.joins import join_lookup
from clipworks.operators.numbering import number_rows

EXPORTED_SPLITS = ("train", "test")


def flatten_annotations(annotations: DataFrame) -> DataFrame:
    """Explode to one row per instance, with its entry's gloss. ``entry_no, pos`` gives the annotation order."""
    return (
        annotations.selectExpr(
            "entry_no", "gloss", "posexplode(instances) AS (pos, instance)"
        )
        .filter("instance IS NOT NULL")
        .selectExpr("entry_no", "pos", "instance.*", "gloss")
    )


def normalize_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("video_id", pad_id())


def filter_splits(
    rows: DataFrame, splits: Sequence[str], column: str = "split"
) -> DataFrame:
    return rows.filter(F.col(column).isin(*splits))


def parse_boxes(manifest: DataFrame) -> DataFrame:
    """Parse the ``bbox`` string into corner coordinates, width and height. ``ok`` is false if parsing fails."""
    return manifest.withColumn("box", parse_box(F.col("bbox"))).selectExpr(
        "row_no",
        "video_id",
        "box IS NOT NULL AS ok",
        "box[0] AS x1",
        "box[1] AS y1",
        "box[2] AS x2",
        "box[3] AS y2",
        "bigint(box[2]) - box[0] AS width",
        "bigint(box[3]) - box[1] AS height",
    )


def summarize_exclusions(exclusions: DataFrame) -> DataFrame:
    """Return the line count, distinct file count and earliest ``sent_at`` for each excluded video id."""
    return exclusions.groupBy("video_id").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("file_no").alias("n_files"),
        F.min("sent_at").alias("first_sent_at"),
    )


def exclude_videos(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the rows whose ``video_id`` is in ``exclusions``. Rows with a null id are kept."""
    return join_lookup(
        rows, exclusions.select("video_id").distinct(), "video_id", "left_anti"
    )


def keep_videos(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep the rows whose ``video_id`` is in ``wanted``. Duplicate ids in ``wanted`` have no effect."""
    return join_lookup(
        rows, wanted.select("video_id").distinct(), "video_id", "left_semi"
    )


def flag_videos(rows: DataFrame, video_ids: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's ``video_id`` is in ``video_ids``."""
    flags = video_ids.select("video_id").distinct().withColumn(flag_column, F.lit(True))
    return join_lookup(rows, flags, "video_id", "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def build_gloss_to_code(vocabulary: DataFrame) -> DataFrame:
    """Build a ``gloss`` to ``code`` lookup from a class list that may contain duplicates of both.

    A duplicate code keeps its first position in the list and its last gloss. If several codes
    then share a gloss, the one with the highest position is used. Lines with a null are ignored.
    """
    return (
        vocabulary.filter("code IS NOT NULL AND gloss IS NOT NULL")
        .groupBy("code")
        .agg(F.expr("max_by(gloss, line_no) AS gloss"), F.expr("min(line_no) AS place"))
        .groupBy("gloss")
        .agg(F.expr("max_by(code, place) AS code"))
    )


def build_code_to_gloss(vocabulary: DataFrame) -> DataFrame:
    """Build a ``code`` to ``gloss`` lookup from the last line for each code. Lines with a null are ignored."""
    valid_lines = vocabulary.filter("code IS NOT NULL AND gloss IS NOT NULL")
    return valid_lines.groupBy("code").agg(F.expr("max_by(gloss, line_no) AS gloss"))


def encode_labels(
    rows: DataFrame, gloss_to_code: DataFrame, output_column: str = "gloss_encode"
) -> DataFrame:
    """Add each row's code from a ``build_gloss_to_code`` lookup; null for an unknown gloss."""
    return join_lookup(
        rows, gloss_to_code.withColumnRenamed("code", output_column), "gloss", "left"
    )


def with_first_gloss(manifest: DataFrame) -> DataFrame:
    """Add ``first_gloss``: the gloss, even if null, of the video's first row in the same split.

    The lookup contains only videos with multiple rows, which keeps that side of the join small.
    """
    keys = ["video_id", "split"]
    lookup = manifest.groupBy(keys).agg(
        F.expr("min_by(gloss, row_no) AS _first"), F.expr("count(*) > 1 AS _repeated")
    )
    joined = join_lookup(
        manifest, lookup.filter("_repeated"), keys, "left", match_nulls=True
    )
    return joined.select(
        *manifest.columns, F.expr("IF(_repeated, _first, gloss) AS first_gloss")
    )


def with_first_code(manifest: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``gloss`` with the ``code`` of the first gloss, so that each video has one label per split."""
    relabelled = (
        with_first_gloss(manifest)
        .drop("gloss")
        .withColumnRenamed("first_gloss", "gloss")
    )
    return encode_labels(relabelled, build_gloss_to_code(vocabulary), "code").drop(
        "gloss"
    )


def with_label_lines(encoded: DataFrame) -> DataFrame:
    """Add each row's ``line`` for its split's label file and its one-based ``line_no``.

    Both are null for rows without a ``code``, which leave no gaps in the numbering.
    """
    has_code = F.col("code").isNotNull()
    numbered = number_rows(encoded, {"line_no": has_code}, ["row_no"], within=["split"])
    return numbered.select(
        *encoded.columns,
        F.concat(video_file_name(), F.lit(" "), F.col("code").cast("string")).alias(
            "line"
        ),
        F.when(has_code, F.col("line_no") + 1).alias("line_no"),
    )
