"""Model parameters stored as a table of ``name``, ``shape`` and row-major ``weights``, with one row per name."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.arrow import create_small_dataframe
from clipworks.kernels.layers import Layers, Weights
from clipworks.sources.tables import SCHEMAS

# Every task holds the whole model (at most six layers) in memory, so each layer is limited to 64 MiB.
MAX_VALUES_PER_LAYER = 8 << 20


def load_weights(table: DataFrame, layers: Iterable[str]) -> Weights:
    """Load the weights and biases of the given layers. Sizes are checked before collecting to the driver."""
    names = [f"{layer}.{suffix}" for layer in layers for suffix in "wb"]
    rows = table.filter(
        F.col("name").isin(names) & (F.size("weights") <= MAX_VALUES_PER_LAYER)
    ).toArrow()
    weights_by_name = {
        name.as_py(): values.values.to_numpy().reshape(shape.as_py())
        for name, shape, values in zip(rows["name"], rows["shape"], rows["weights"])
    }
    if missing := [name for name in names if name not in weights_by_name]:
        raise ValueError(
            f"Weights are absent or have over {MAX_VALUES_PER_LAYER} values: {', '.join(missing)}"
        )
    return {name: weights_by_name[name] for name in names}


def create_weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert ``weights`` to a DataFrame in the format read by ``load_weights``."""
    rows = [
        {"name": name, "shape": w.shape, "weights": w.astype(np.float64).ravel()}
        for name, w in weights.items()
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["model_weights"])


class BroadcastModel:
    """A model whose weights are broadcast once and whose layers are lazily built and cached in each task."""

    def __init__(self, spark: SparkSession, weights: Weights):
        self._weights = spark.sparkContext.broadcast(dict(weights))
        self._ready: dict[type, Layers] = {}

    def layers(self, dtype: type = np.float64) -> Layers:
        if dtype not in self._ready:
            self._ready[dtype] = Layers(self._weights.value, dtype)
        return self._ready[dtype]
