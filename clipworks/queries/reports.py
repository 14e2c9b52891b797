"""Reports on dataset balance and processing outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipworks.operators import attempts, statistics
from clipworks.operators.clips import FRAMES_PER_CLIP
from clipworks.operators.copies import deduplicate
from clipworks.operators.index import unpack_action
from clipworks.operators.manifest import normalize_ids
from clipworks.sources.deliveries import parse_exclusion_lines
from clipworks.sources.tables import TableCollection


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos in each subset."""
    return statistics.count_videos_per_split(
        TableCollection(spark, data_dir)["clip_index"]
    )


def class_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos in each class."""
    return statistics.count_videos_per_class(
        unpack_action(TableCollection(spark, data_dir)["clip_index"])
    )


def top_classes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank the ``k`` most frequent classes."""
    return statistics.get_top_classes(class_frequencies(spark, data_dir), k)


def class_size_histogram(
    spark: SparkSession, data_dir: str, bins: int = 15
) -> DataFrame:
    """Compute an equal-width histogram of class sizes to show class imbalance."""
    return statistics.class_size_histogram(class_frequencies(spark, data_dir), bins)


def class_size_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute a smoothed density estimate of class sizes."""
    return statistics.class_size_density(class_frequencies(spark, data_dir), points)


def profile_columns(
    spark: SparkSession, data_dir: str, table: str = "manifest_rows"
) -> DataFrame:
    """Report each column's data type and non-null count."""
    return statistics.profile_columns(TableCollection(spark, data_dir)[table])


def approx_split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of videos and glosses for each split of the manifest."""
    return statistics.approx_split_coverage(
        normalize_ids(TableCollection(spark, data_dir)["manifest_rows"])
    )


def approx_clip_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of annotated clip length per subset, to assess how well 32-frame clips fit the data."""
    entries_df = unpack_action(TableCollection(spark, data_dir)["clip_index"])
    return statistics.approx_length_quantiles(entries_df, short_below=FRAMES_PER_CLIP)


def approx_frequent_glosses(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent glosses (heavy hitters) in the manifest, with approximate counts."""
    return statistics.approx_frequent_glosses(
        TableCollection(spark, data_dir)["manifest_rows"], share
    )


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attempts, successes, failures and success percentage of each processing run."""
    attempts_df = TableCollection(spark, data_dir)["transcode_log"]
    return attempts.summarize_outcomes(
        deduplicate(attempts_df, attempts.ATTEMPT_KEY), "run_id"
    )


def first_failures(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the first ``k`` failures of each processing run."""
    return attempts.get_first_failures(
        TableCollection(spark, data_dir)["transcode_log"], k
    )


def attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many manifest rows each cleaning stage removes."""
    tables = TableCollection(spark, data_dir)
    manifest_df = normalize_ids(tables["manifest_rows"])
    return attempts.compute_attrition(
        manifest_df,
        parse_exclusion_lines(tables["inbox_files"]),
        tables["transcode_log"],
    )


def gloss_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, failed and unattempted videos per gloss to show how failures affect class balance."""
    tables = TableCollection(spark, data_dir)
    return attempts.compute_gloss_attrition(
        normalize_ids(tables["manifest_rows"]), tables["transcode_log"]
    )
