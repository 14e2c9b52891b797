"""Streaming classification of clips whose frame features may arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clipworks.functions.numbers import is_finite_vector
from clipworks.kernels.layers import Weights
from clipworks.operators.clips import FRAMES_PER_CLIP
from clipworks.operators.copies import deduplicate_within_batches
from clipworks.operators.metrics import with_softmax
from clipworks.session import ship_package
from clipworks.sources.weights import BroadcastModel
from clipworks.streaming.tables import AppendTable


def build_clip_scores_table(
    features: DataFrame,
    weights: Weights,
    output: str | None = None,
    n_frames: int = FRAMES_PER_CLIP,
) -> AppendTable:
    """Build a table that appends a row when a video receives new frames, with a mean-pool prediction once complete.

    The state per video is a mask of received frames and a running feature sum, which is dropped on completion.
    Completed videos emit no further rows, so each prediction appears once in the ``complete=true`` partition.
    """
    ship_package(features.sparkSession)
    model = BroadcastModel(features.sparkSession, weights)
    feature_dim = weights["pool.out.w"].shape[1]

    def update_video_state(
        key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_mask, feature_sum = (
            state.get
            if state.exists
            else (bytes(n_frames), np.zeros(feature_dim).tobytes())
        )
        frame_mask = np.frombuffer(previous_mask, bool).copy()
        feature_sum = np.frombuffer(feature_sum).copy()
        for batch in batches:
            for t, vector in zip(batch["t"].to_numpy(), batch["features"].to_numpy()):
                if not frame_mask[t]:
                    frame_mask[t] = True
                    feature_sum += vector
        if frame_mask.tobytes() != previous_mask:
            is_complete = frame_mask.all()
            state.update(
                (frame_mask.tobytes(), b"" if is_complete else feature_sum.tobytes())
            )
            logits = (
                model.layers().linear(feature_sum / n_frames, "pool.out")
                if is_complete
                else None
            )
            yield pd.DataFrame(
                {
                    "video_id": [key[0]],
                    "n_frames": [frame_mask.sum()],
                    "logits": [logits],
                }
            )

    valid_features = features.where(
        F.col("t").between(0, n_frames - 1) & is_finite_vector("features", feature_dim)
    )
    progress = (
        deduplicate_within_batches(valid_features, ["video_id", "t"])
        .groupBy("video_id")
        .applyInPandasWithState(
            update_video_state,
            "video_id string, n_frames int, logits array<double>",
            "slots binary, total binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    scores = with_softmax(progress).selectExpr(
        "video_id",
        "n_frames",
        "logits IS NOT NULL AS complete",
        "predicted",
        "confidence",
    )
    return AppendTable(scores, output, ["complete"])


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the row with the most frames for each video in the output of ``build_clip_scores_table``."""
    return (
        scores.groupBy("video_id")
        .agg(F.max_by(F.struct(scores.columns), "n_frames").alias("_row"))
        .select("_row.*")
    )
