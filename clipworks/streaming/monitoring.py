"""Streaming aggregations over the logs of processing and training runs.

Rows are deduplicated and late data is included regardless of delay, at the cost of one state key
per distinct log row. Windowed streams can bound their state with a ``watermark_delay`` such as
'2 days': state then expires, and rows older than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.operators import attempts
from clipworks.operators.copies import deduplicate
from clipworks.operators.metrics import score_log
from clipworks.streaming.tables import UpsertTable


def _extract_window_start(df: DataFrame, column_name: str) -> DataFrame:
    return df.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", column_name
    )


def build_video_status_table(log: DataFrame, output: str | None = None) -> UpsertTable:
    """Build a table of each video's latest attempt, with its attempt and failure counts."""
    deduplicated = deduplicate(log.drop("run_id"), attempts.ATTEMPT_KEY)
    return UpsertTable(
        attempts.get_latest_video_status(deduplicated), output, ["video_id"]
    )


def build_outcome_progress_table(
    log: DataFrame, output: str | None = None, watermark_delay: str | None = None
) -> UpsertTable:
    """Build a table of attempt, success and failure counts for each UTC hour in which an attempt finished."""
    finished = log.filter("finished_at IS NOT NULL").select(
        "attempt_id", "ok", "finished_at"
    )
    deduplicated = deduplicate(
        finished,
        attempts.ATTEMPT_KEY,
        ("finished_at", watermark_delay) if watermark_delay else None,
    )
    metrics = attempts.summarize_outcomes(
        deduplicated, F.window("finished_at", "1 hour")
    )
    return UpsertTable(
        _extract_window_start(metrics, "hour_start"), output, ["hour_start"]
    )


def build_training_metrics_table(
    log: DataFrame,
    output: str | None = None,
    watermark_delay: str | None = None,
    window_duration: str = "10 minutes",
) -> UpsertTable:
    """Build a table of accuracy, loss and invalid output counts per run, phase and time window."""
    scored = score_log(log, ("logged_at", watermark_delay) if watermark_delay else None)
    metrics = scored.groupBy(
        "run_id", "phase", F.window("logged_at", window_duration)
    ).agg(
        F.expr("count(loss) AS n"),
        F.expr("count_if(loss IS NULL) AS n_broken"),
        F.expr("avg(int(correct)) AS accuracy"),
        F.expr("avg(loss) AS mean_loss"),
    )
    return UpsertTable(
        _extract_window_start(metrics, "window_start"),
        output,
        ["run_id", "phase", "window_start"],
    )
