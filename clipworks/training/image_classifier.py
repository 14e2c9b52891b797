"""Mini-batch SGD for the small image classifier, run for one epoch in image ID order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import (
    map_partitions,
    slices,
    create_small_dataframe,
    repartition_small_scan,
    to_matrix,
)
from clipworks.kernels.layers import Layers, Weights, cross_entropy
from clipworks.kernels.networks import image_logits
from clipworks.operators.images import IMAGE_PIXELS, IMAGE_BATCH_SIZE, examples
from clipworks.operators.metrics import PROBABILITY_FLOOR
from clipworks.operators.numbering import number_rows_by_key
from clipworks.training.batches import Dealer, in_rank_order
from clipworks.training.blocks import pack
from clipworks.training.gradients import Sums, add
from clipworks.workspace import Scratch

# Model weights keyed by learning rate.
WeightsByRate = Mapping[float, Weights]

_IMAGES_PER_TASK = 8


@dataclass(frozen=True)
class SGDConfig:
    """SGD hyperparameters. The batch size is ``min_batch``, or larger if needed to finish within ``max_steps``."""

    rates: Sequence[float] = (5.0, 0.1)
    min_batch: int = 16
    max_steps: int = 400
    record_every: int = 100


def _compute_gradient_sums(
    model: str, weights: Weights, batches: Iterable[pa.RecordBatch]
) -> tuple[Weights, int]:
    layers, count = Layers(weights, learning=True), 0
    for batch in slices(batches, IMAGE_BATCH_SIZE):
        logits = image_logits(layers, model, to_matrix(batch["pixels"], IMAGE_PIXELS))
        layers.backward(cross_entropy(logits, batch["label"].to_numpy())[1])
        count += len(batch)
    return layers.gradients(), count


def compute_mean_gradient(
    images_df: DataFrame, weights: Weights, model: str
) -> DataFrame:
    """Return the mean loss ``gradient`` over the training set, with one row per weight (``name``, ``idx``)."""
    broadcast_weights = images_df.sparkSession.sparkContext.broadcast(weights)

    def compute_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, count = _compute_gradient_sums(model, broadcast_weights.value, batches)
        for name, values in sums.items():
            yield pa.record_batch(
                {"name": [name], "sums": [values.ravel()], "n": [count]}
            )

    train_df = examples(repartition_small_scan(images_df), "train").select(
        "pixels", "label"
    )
    return (
        map_partitions(
            train_df,
            compute_partition_gradients,
            "name string, sums array<double>, n bigint",
        )
        .selectExpr("name", "n", "posexplode(sums) AS (idx, value)")
        .groupBy("name", "idx")
        .agg(F.expr("sum(value) / sum(n) AS gradient"))
    )


def _compute_batch_sums(
    model: str, candidates: WeightsByRate, batches: Iterable[pa.RecordBatch]
) -> Sums:
    """Return gradient sums keyed by learning rate and weight name, plus the image count under 'n'."""

    def iter_partial_sums() -> Iterator[Sums]:
        for batch in batches:
            yield {"n": len(batch)}
            for rate, weights in candidates.items():
                yield {
                    f"{rate}/{name}": sums
                    for name, sums in _compute_gradient_sums(model, weights, [batch])[
                        0
                    ].items()
                }

    return add(iter_partial_sums())


def _apply_sgd_step(candidates: WeightsByRate, sums: Sums) -> WeightsByRate:
    return {
        rate: {
            name: value - rate * (sums[f"{rate}/{name}"] / sums["n"])
            for name, value in weights.items()
        }
        for rate, weights in candidates.items()
    }


def train_sgd(
    images_df: DataFrame, initial_weights: Weights, model: str, config: SGDConfig
) -> dict[int, WeightsByRate]:
    """Train with all learning rates in a single pass and return weight snapshots keyed by step.

    Snapshots are taken at step 0, every ``config.record_every`` steps and the final step.
    Each step runs as one Spark job, with the mini-batch split across its tasks.
    """
    train_df = number_rows_by_key(
        examples(images_df, "train").select("image_id", "pixels", "label"),
        "rank",
        "image_id",
    )
    n_images = train_df.count()
    batch_size = max(config.min_batch, math.ceil(n_images / config.max_steps))
    candidates = dict.fromkeys(config.rates, initial_weights)
    snapshots = {0: candidates}
    with Scratch() as scratch:
        examples_df = train_df.selectExpr(
            "*", "'train' AS subset", "0 AS piece", "1D AS share"
        )
        (blocks,) = pack(
            examples_df, {"train": n_images}, scratch.folder(images_df.sparkSession)
        ).values()
        loader = Dealer(images_df.sparkSession.sparkContext, blocks, _IMAGES_PER_TASK)
        for step, ranks in enumerate(in_rank_order(n_images, batch_size), start=1):
            candidates = _apply_sgd_step(
                candidates,
                loader.examples(ranks).sum(
                    partial(_compute_batch_sums, model), candidates
                ),
            )
            if step % config.record_every == 0 or step * batch_size >= n_images:
                snapshots[step] = candidates
    return snapshots


def compute_dev_metrics(
    images_df: DataFrame, snapshots: Mapping[int, WeightsByRate], model: str
) -> DataFrame:
    """Compute the loss and accuracy of every weight snapshot in a single pass over the dev set.

    The loss clips probabilities at ``PROBABILITY_FLOOR``. Both metrics are null if the dev set is empty.
    """
    spark = images_df.sparkSession
    keys = [
        (float(rate), step)
        for step, candidates in snapshots.items()
        for rate in candidates
    ]
    broadcast_snapshots = spark.sparkContext.broadcast(snapshots)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        networks = [
            Layers(broadcast_snapshots.value[step][rate]) for rate, step in keys
        ]
        totals = np.zeros((len(keys), 3))
        for batch in slices(batches, IMAGE_BATCH_SIZE):
            pixels = to_matrix(batch["pixels"], IMAGE_PIXELS)
            labels = batch["label"].to_numpy()
            for total, layers in zip(totals, networks):
                logits = image_logits(layers, model, pixels)
                losses = np.minimum(
                    cross_entropy(logits, labels)[0], -math.log(PROBABILITY_FLOOR)
                )
                total += (
                    len(batch),
                    losses.sum(),
                    (logits.argmax(axis=1) == labels).sum(),
                )
        rates, steps = zip(*keys)
        columns = [np.array(rates), np.array(steps, np.int32), *totals.T]
        yield pa.record_batch(columns, names=["rate", "step", "n", "loss", "correct"])

    dev_df = examples(repartition_small_scan(images_df), "dev").select(
        "pixels", "label"
    )
    totals_df = map_partitions(
        dev_df,
        evaluate_partition,
        "rate double, step int, n double, loss double, correct double",
    )
    keys_df = create_small_dataframe(
        spark,
        [{"rate": rate, "step": step} for rate, step in keys],
        "rate double, step int",
    )
    return (
        totals_df.unionByName(keys_df, allowMissingColumns=True)
        .groupBy("rate", "step")
        .agg(
            F.expr("try_divide(sum(loss), sum(n)) AS dev_loss"),
            F.expr("try_divide(sum(correct), sum(n)) AS dev_acc"),
        )
    )
