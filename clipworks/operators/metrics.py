"""Compute predictions, loss and accuracy from DataFrames with ``logits`` and ``label`` columns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipworks.functions.numbers import all_finite, argmax, int_div
from clipworks.operators.batching import BATCH_SIZE
from clipworks.operators.copies import deduplicate

# Deduplication key for logged model outputs.
OUTPUT_KEY = ("run_id", "epoch", "phase", "seq_no")
PROBABILITY_FLOOR = 1e-15


def with_softmax(df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label, its probability as ``confidence``, and the softmax ``probabilities``.

    The maximum logit, kept as ``top_logit``, is subtracted first to avoid overflow on large logits.
    Columns that the caller does not select are pruned and never computed.
    """
    return (
        df.withColumns(
            {
                "top_logit": F.array_max("logits").cast("double"),
                "predicted": argmax("logits"),
            }
        )
        .selectExpr(
            "*",
            "1 / aggregate(logits, 0D, (total, z) -> total + exp(z - top_logit)) AS confidence",
        )
        .selectExpr(
            "*",
            "transform(logits, z -> exp(z - top_logit) * confidence) AS probabilities",
        )
    )


def with_loss(df: DataFrame) -> DataFrame:
    """Apply ``with_softmax`` and add ``correct``, cross-entropy ``loss``, ``label_probability`` and ``floored_loss``.

    These four columns are null if the label is not a valid index into the logits.
    """
    return (
        with_softmax(df)
        .selectExpr(
            "*",
            "IF(get(logits, label) IS NULL, NULL, predicted = label) AS correct",
            "top_logit - get(logits, label) - ln(confidence) AS loss",
        )
        .selectExpr(
            "*",
            "exp(-loss) AS label_probability",
            f"IF(loss IS NULL, NULL, least(loss, {-math.log(PROBABILITY_FLOOR)!r}D)) AS floored_loss",
        )
    )


def score_log(log: DataFrame, watermark: tuple[str, str] | None = None) -> DataFrame:
    """Score and deduplicate logged outputs. Scores are null unless the logits are finite and the label is in range.

    Rows are scored before deduplication, so only a few scalar columns are shuffled instead of the logits.
    """
    is_valid = all_finite("logits") & F.expr("get(logits, label) IS NOT NULL")
    scored = with_loss(log.withColumn("logits", F.when(is_valid, F.col("logits"))))
    score_cols = ("predicted", "correct", "label_probability", "loss", "floored_loss")
    projected = scored.selectExpr(
        *OUTPUT_KEY,
        *score_cols,
        "label",
        "logged_at",
        "array_size(logits) AS n_classes",
    )
    return deduplicate(projected, OUTPUT_KEY, watermark)


def evaluate(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute accuracy and loss per group from scored rows with a ``batch`` column.

    ``mean_loss`` weights examples equally. ``batch_loss`` weights batches equally, as training loops
    usually do, so examples in a partial batch have more weight.
    """
    batches = scored.groupBy(*keys, "batch").agg(
        F.expr("count(loss) AS n_scored"),
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(correct) AS n_correct"),
        F.expr("sum(loss) AS loss"),
    )
    return batches.groupBy(*keys).agg(
        F.expr("sum(n_scored) AS n"),
        F.expr("sum(n_rows - n_scored) AS n_skipped"),
        F.expr("try_divide(sum(n_correct), sum(n_scored)) AS accuracy"),
        F.expr("try_divide(sum(loss), sum(n_scored)) AS mean_loss"),
        F.expr("avg(try_divide(loss, n_scored)) AS batch_loss"),
    )


def evaluate_passes(scored: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Apply ``evaluate`` to the output of ``score_log``, grouped by run, epoch and phase."""
    return evaluate(
        scored.withColumn("batch", int_div("seq_no", batch_size)),
        "run_id",
        "epoch",
        "phase",
    )


def _filter_valid_train_val(scored: DataFrame) -> DataFrame:
    return scored.filter("phase IN ('train', 'val') AND correct IS NOT NULL")


def compute_learning_curves(
    scored: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute train and validation batch loss and accuracy for each run and epoch."""
    metrics = [
        F.expr(
            f"max({source_col}) FILTER (WHERE phase = '{phase}') AS {phase}_{metric}"
        )
        for phase in ("train", "val")
        for metric, source_col in (("loss", "batch_loss"), ("acc", "accuracy"))
    ]
    return (
        evaluate_passes(_filter_valid_train_val(scored), batch_size)
        .groupBy("run_id", "epoch")
        .agg(*metrics)
    )


def compare_runs(scored: DataFrame) -> DataFrame:
    """Summarize each validated run: best epoch, last validation loss versus chance, and last train/val accuracy gap."""
    epoch_metrics = (
        _filter_valid_train_val(scored)
        .groupBy("run_id", "epoch")
        .agg(
            F.expr("avg(int(correct)) FILTER (WHERE phase = 'train') AS train_acc"),
            F.expr("avg(int(correct)) FILTER (WHERE phase = 'val') AS val_acc"),
            F.expr("avg(loss) FILTER (WHERE phase = 'val') AS val_loss"),
            F.expr("avg(ln(n_classes)) FILTER (WHERE phase = 'val') AS guess_loss"),
        )
        .filter("val_acc IS NOT NULL")
    )
    return epoch_metrics.groupBy("run_id").agg(
        F.expr("min_by(epoch, struct(-val_acc, epoch)) AS best_epoch"),
        F.expr("max(val_acc) AS best_val_acc"),
        F.expr("max(epoch) AS last_epoch"),
        F.expr("max_by(val_loss, epoch) AS last_val_loss"),
        F.expr("max_by(guess_loss, epoch) AS chance_loss"),
        F.expr("max_by(train_acc - val_acc, epoch) AS accuracy_gap"),
    )


def compute_class_accuracy(scored: DataFrame) -> DataFrame:
    """Return example counts, accuracy and the top misclassification per label for each run's last validated epoch."""
    confusion = (
        _filter_valid_train_val(scored)
        .groupBy("run_id", "epoch", "label", "predicted")
        .agg(
            F.expr("count_if(phase = 'train') AS trained"),
            F.expr("count_if(phase = 'val') AS validated"),
        )
    )
    classes = confusion.groupBy("run_id", "epoch", "label").agg(
        F.expr("sum(trained) AS n_train"),
        F.expr("sum(validated) AS n_val"),
        F.expr(
            "try_divide(sum(IF(predicted = label, validated, 0)), sum(validated)) AS val_acc"
        ),
        F.expr("""min_by(predicted, struct(-validated, predicted))
               FILTER (WHERE validated > 0 AND predicted != label) AS confused_with"""),
    )
    epoch_rank = F.rank().over(Window.partitionBy("run_id").orderBy(F.desc("epoch")))
    return (
        classes.filter("n_val > 0")
        .withColumn("recency", epoch_rank)
        .filter("recency = 1")
        .drop("recency", "epoch")
    )
