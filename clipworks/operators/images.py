"""Batch inference with the small image classifier on rows of ``image_id, split, pixels, label``."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import (
    Record,
    map_batch_slices,
    slices,
    repartition_small_scan,
    to_list_array,
    to_matrix,
)
from clipworks.functions.numbers import is_finite_vector
from clipworks.kernels.layers import Weights
from clipworks.kernels.networks import IMAGE_CLASSES, IMAGE_SIDE, image_logits
from clipworks.operators.metrics import with_loss
from clipworks.sources.weights import BroadcastModel

IMAGE_PIXELS = IMAGE_SIDE**2
IMAGE_BATCH_SIZE = 64
STATUSES = ("ok", "unsound")


def get_classifier_layer_names(model: str) -> list[str]:
    return [f"{model}.conv", f"{model}.out"]


def is_valid_image() -> Column:
    return is_finite_vector("pixels", IMAGE_PIXELS)


def examples(images: DataFrame, split: str) -> DataFrame:
    """Return the valid images in ``split`` whose label is within the classifier's class range."""
    return images.filter(
        (F.col("split") == split)
        & F.col("label").between(0, IMAGE_CLASSES - 1)
        & is_valid_image()
    )


def score_images(images: DataFrame, weights: Weights, model: str) -> DataFrame:
    """Score every image and add the ``with_loss`` columns, which are null for invalid images (``status`` 'unsound')."""
    broadcast_model = BroadcastModel(images.sparkSession, weights)

    def score_batch(batch: pa.RecordBatch) -> Record:
        is_valid = batch["pixels"].is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return {"logits": [None] * len(batch)}
        logits = to_list_array(
            image_logits(
                broadcast_model.layers(),
                model,
                to_matrix(batch["pixels"], IMAGE_PIXELS),
            )
        )
        return {"logits": logits.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))}

    validated = repartition_small_scan(images).withColumn(
        "pixels", F.when(is_valid_image(), F.col("pixels"))
    )
    passthrough_cols = ["image_id", "split", "label"]
    slice_batches = partial(slices, n_rows=IMAGE_BATCH_SIZE)
    scored = map_batch_slices(
        validated.select(*passthrough_cols, "pixels"),
        score_batch,
        "logits array<double>",
        passthrough_cols,
        slice_batches,
    )
    return with_loss(scored).selectExpr(
        "*", "IF(logits IS NULL, 'unsound', 'ok') AS status"
    )


def evaluate_splits(scored: DataFrame) -> DataFrame:
    """Compute the scored and skipped image counts, accuracy and mean ``floored_loss`` per split."""
    return scored.groupBy("split").agg(
        F.expr("count(correct) AS n_scored"),
        F.expr("count_if(correct IS NULL) AS n_skipped"),
        F.expr("avg(int(correct)) AS accuracy"),
        F.expr("avg(floored_loss) AS mean_loss"),
    )
