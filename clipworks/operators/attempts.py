"""Analysis of the processing attempt log and the dataset attrition caused by failures.

The log may contain duplicate rows, identified by ``attempt_id``. A null ``ok`` counts as a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipworks.operators.joins import join_lookup
from clipworks.operators.manifest import EXPORTED_SPLITS, flag_videos

ATTEMPT_KEY = ("attempt_id",)


def get_successful_attempts(log: DataFrame) -> DataFrame:
    return log.filter("ok")


def get_failed_attempts(log: DataFrame) -> DataFrame:
    """Return the failed attempts, deduplicated."""
    return (
        log.filter("ok IS NOT TRUE")
        .select("run_id", "attempt_id", "video_id", "error")
        .distinct()
    )


def outcome_aggregates() -> dict[str, Column]:
    """Return aggregate expressions over the ``ok`` flag. ``success_pct`` is null for empty input."""
    return {
        "n_total": F.expr("count(*)"),
        "n_succeeded": F.expr("count_if(ok)"),
        "n_failed": F.expr("count_if(ok IS NOT TRUE)"),
        "success_pct": F.expr("try_divide(100 * count_if(ok), count(*))"),
    }


def summarize_outcomes(outcomes: DataFrame, *keys: Column | str) -> DataFrame:
    return outcomes.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in outcome_aggregates().items())
    )


def get_first_failures(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` earliest failures of each run, ranked from 1.

    Spark applies the rank limit in every task before the shuffle, so even a very large run shuffles few rows.
    """
    rank = F.dense_rank().over(Window.partitionBy("run_id").orderBy("attempt_id"))
    ranked = log.filter("ok IS NOT TRUE").select(
        "run_id", rank.alias("rank"), "attempt_id", "video_id", "error"
    )
    return ranked.filter(F.col("rank") <= k).distinct()


def get_latest_video_status(attempts: DataFrame) -> DataFrame:
    """Return each video's latest attempt, with its attempt and failure counts. The input is not deduplicated.

    Attempts are ordered by ``finished_at`` (nulls first), then by ``attempt_id``.
    """
    return (
        attempts.filter("video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(
            F.expr(
                "max(struct(finished_at, attempt_id, ok IS TRUE AS ok, error)) AS latest"
            ),
            F.expr("count(*) AS n_attempts"),
            F.expr("count_if(ok IS NOT TRUE) AS n_failed"),
        )
        .select(
            "video_id",
            "latest.attempt_id",
            "latest.finished_at",
            "latest.ok",
            "latest.error",
            "n_attempts",
            "n_failed",
        )
    )


def compute_attrition(
    manifest: DataFrame,
    exclusions: DataFrame,
    log: DataFrame,
    splits: Sequence[str] = EXPORTED_SPLITS,
) -> DataFrame:
    """Count the rows before and after the exclusion, processing and export stages in a single pass."""
    flagged = flag_videos(
        flag_videos(manifest, exclusions, "excluded"),
        get_successful_attempts(log),
        "processed",
    )
    stage_counts = flagged.withColumn(
        "exported", F.col("split").isin(*splits)
    ).selectExpr(
        "count(*) AS listed",
        "count_if(NOT excluded) AS included",
        "count_if(NOT excluded AND processed) AS processed",
        "count_if(NOT excluded AND processed AND exported) AS exported",
    )
    unpivot_expr = """stack(3, 1, 'exclusion', listed, included,
                         2, 'processing', included, processed,
                         3, 'export', processed, exported) AS (stage_no, stage, n_before, n_after)"""
    return stage_counts.selectExpr(unpivot_expr).selectExpr(
        "*", "n_before - n_after AS n_removed"
    )


def compute_gloss_attrition(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Count the distinct videos per gloss that succeeded at least once, always failed or were never attempted."""
    gloss_videos = (
        manifest.filter("video_id IS NOT NULL").select("gloss", "video_id").distinct()
    )
    video_outcomes = log.groupBy("video_id").agg(F.expr("bool_or(ok IS TRUE) AS kept"))
    return (
        join_lookup(gloss_videos, video_outcomes, "video_id", "left")
        .groupBy("gloss")
        .agg(
            F.expr("count(*) AS n_videos"),
            F.expr("count_if(kept) AS n_kept"),
            F.expr("count_if(NOT kept) AS n_failed"),
            F.expr("count_if(kept IS NULL) AS n_untried"),
        )
        .selectExpr("*", "n_kept / n_videos AS kept_share")
    )
