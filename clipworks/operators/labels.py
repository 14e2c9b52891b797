"""Label alignment.

A classifier needs contiguous, zero-based labels that are consistent across subsets. Raw class ids
are sparse and unevenly distributed, so only the classes present in all subsets are kept and reindexed.
Inputs are DataFrames with ``class_id`` and ``subset`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipworks.operators.joins import join_lookup
from clipworks.operators.manifest import filter_splits
from clipworks.operators.numbering import key_block, number_rows

SUBSETS = ("train", "val", "test")


class LabelError(ValueError):
    """Raised when labels are invalid for training."""


@dataclass(frozen=True)
class Labels:
    """Aligned ``rows`` (``row_no, video_id, subset, class_id, tensor_path``) and their class ``mapping``."""

    rows: DataFrame
    mapping: DataFrame


def _count_per_subset(prefix: str = "n", condition: str = "true") -> list[Column]:
    return [
        F.expr(f"count_if(subset = '{subset}' AND {condition}) AS {prefix}_{subset}")
        for subset in SUBSETS
    ]


def _in_all_subsets(prefix: str = "n") -> Column:
    return F.expr(" AND ".join(f"{prefix}_{subset} > 0" for subset in SUBSETS))


def _aggregate_per_class(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per class with ``n_train``, ``n_val``, ``n_test`` and any additional aggregates."""
    return (
        df.filter("class_id IS NOT NULL")
        .groupBy("class_id")
        .agg(*aggregates, *_count_per_subset())
    )


def _renumber_classes(classes: DataFrame, **conditions: Column) -> DataFrame:
    """For each named condition, add a zero-based index over the matching classes; null for the others."""
    numbered = number_rows(
        classes, conditions, ["class_id"], block=key_block("class_id", bits=12)
    )
    return numbered.withColumns(
        {
            name: F.when(cond, F.col(name).cast("int"))
            for name, cond in conditions.items()
        }
    )


def class_mapping(df: DataFrame) -> DataFrame:
    """Return each class's row count per subset, whether it is ``common`` to all subsets, and its ``new_label``."""
    classes = _aggregate_per_class(df, F.expr("count(*) AS n_videos")).withColumn(
        "common", _in_all_subsets()
    )
    return _renumber_classes(classes, new_label=F.col("common"))


def apply_mapping(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Filter to common classes in the three subsets and relabel ``class_id``, keeping the original as ``old_class``."""
    labels = mapping.filter("common").select("class_id", "new_label")
    relabelled = join_lookup(filter_splits(df, SUBSETS, "subset"), labels, "class_id")
    return relabelled.withColumnRenamed("class_id", "old_class").withColumnRenamed(
        "new_label", "class_id"
    )


def _remap_column(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    joined = join_lookup(df, lookup.toDF(column, "_translated"), column, "left")
    return joined.withColumn(column, F.col("_translated")).drop("_translated")


def to_labels(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Map the class ids in ``column`` to the labels of a model trained with ``mapping``; null if unmapped."""
    return _remap_column(
        df, column, mapping.filter("common").select("class_id", "new_label")
    )


def to_classes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Map the model labels in ``column``, such as predictions, back to the original class ids."""
    return _remap_column(
        df, column, mapping.filter("common").select("new_label", "class_id")
    )


def check_labels(stages: Mapping[str, DataFrame], *, strict: bool = False) -> DataFrame:
    """Run four label checks on each named DataFrame. A check passes if ``observed`` is 0.

    Train labels must start at 0, end at the class count minus one, and match the label sets of val
    and test. With ``strict``, a failed check raises ``LabelError``.
    """
    results = None
    for stage, df in stages.items():
        observed = _aggregate_per_class(df).selectExpr(
            "bigint(min(class_id) FILTER (WHERE n_train > 0)) AS starts_at_zero",
            "max(class_id) FILTER (WHERE n_train > 0) - count_if(n_train > 0) + 1 AS ends_at_count",
            "count_if((n_train > 0) != (n_val > 0)) AS same_as_val",
            "count_if((n_train > 0) != (n_test > 0)) AS same_as_test",
        )
        checks = observed.withColumn("stage", F.lit(stage)).unpivot(
            "stage", None, "check_name", "observed"
        )
        results = checks if results is None else results.unionByName(checks)
    results = results.selectExpr("*", "observed <=> 0 AS passed")
    if strict and (failed := results.filter("NOT passed").collect()):
        raise LabelError(
            "; ".join(
                f"{row.stage} labels fail {row.check_name} ({row.observed})"
                for row in failed
            )
        )
    return results


def validate_label_alignment(df: DataFrame) -> None:
    """Raise ``LabelError`` unless labels are contiguous from 0 and equal across subsets, or ``df`` is empty."""
    try:
        check_labels({"aligned": df}, strict=True)
    except LabelError:
        if not df.isEmpty():
            raise


def compute_class_coverage(df: DataFrame) -> DataFrame:
    """Return the sorted class ids of each subset, and their intersection under the ``common`` scope.

    The lists are collected from one row per class, so their size is bounded by the vocabulary, not the row count.
    """
    scopes = {subset: F.col(f"n_{subset}") > 0 for subset in SUBSETS} | {
        "common": _in_all_subsets()
    }
    class_lists = _aggregate_per_class(df).agg(
        *(
            F.sort_array(F.collect_list(F.when(cond, F.col("class_id")))).alias(scope)
            for scope, cond in scopes.items()
        )
    )
    return class_lists.unpivot([], None, "scope", "classes").selectExpr(
        "scope", "bigint(size(classes)) AS n_classes", "classes"
    )


def summarize_alignment(videos: DataFrame) -> DataFrame:
    """Return each subset's video, manifest row and class counts and its label range after alignment.

    ``videos`` has one row per video, with its manifest row count in ``n_rows``. Aligned labels
    are contiguous, so their range can be derived from the class count in a single pass.
    """
    row_counts = [
        F.expr(f"sum(n_rows) FILTER (WHERE subset = '{s}') AS rows_{s}")
        for s in SUBSETS
    ]
    summaries = [
        f"""struct('{subset}' AS subset,
                   coalesce(sum(n_{subset}), 0) AS n_videos,
                   coalesce(sum(rows_{subset}), 0) AS n_rows,
                   count(*) AS n_classes,
                   IF(count(*) > 0, 0, NULL) AS min_label,
                   IF(count(*) > 0, int(count(*) - 1), NULL) AS max_label)"""
        for subset in SUBSETS
    ]
    common_classes = _aggregate_per_class(videos, *row_counts).filter(_in_all_subsets())
    return common_classes.selectExpr(
        f"array({', '.join(summaries)}) AS subsets"
    ).selectExpr("inline(subsets)")


def compute_label_shift(df: DataFrame) -> DataFrame:
    """Report how removing the ``excluded`` rows changes each aligned class's label: same, moved or dropped."""
    classes = _aggregate_per_class(
        df, *_count_per_subset("left", "NOT excluded")
    ).filter(_in_all_subsets())
    n_removed_sql = " + ".join(f"n_{subset} - left_{subset}" for subset in SUBSETS)
    return _renumber_classes(
        classes, label_before=F.lit(True), label_after=_in_all_subsets("left")
    ).selectExpr(
        "class_id",
        "label_before",
        "label_after",
        f"{n_removed_sql} AS n_removed",
        """CASE WHEN label_after IS NULL THEN 'dropped'
                WHEN label_after = label_before THEN 'same'
                ELSE 'moved' END AS change""",
    )
