"""Queries for analysing model outputs logged by previous training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipworks.operators import metrics
from clipworks.sources.tables import TableCollection


def _load_scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_log(TableCollection(spark, data_dir)["logit_log"])


def prediction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the prediction, softmax probability and cross-entropy loss to every logged output."""
    return _load_scored_log(spark, data_dir).drop("label", "logged_at", "n_classes")


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and loss for each logged pass, as a mean over examples and as a mean of batch means."""
    return metrics.evaluate_passes(_load_scored_log(spark, data_dir))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's learning curves: train and validation loss and accuracy per epoch."""
    return metrics.compute_learning_curves(_load_scored_log(spark, data_dir))


def compare_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's best validation epoch, whether it beats the chance baseline, and its overfitting gap."""
    return metrics.compare_runs(_load_scored_log(spark, data_dir))


def class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each class's training example count, final validation accuracy and most common misclassification."""
    return metrics.compute_class_accuracy(_load_scored_log(spark, data_dir))
