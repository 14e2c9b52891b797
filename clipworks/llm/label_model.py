"""A generative weak-supervision model that estimates the probability of a latent label from votes.

Each voter (labeling function) fires with a probability conditioned on the label and at most one other voter.
These dependencies form a forest, selected by conditional mutual information (Chow and Liu, 1968), so that
correlated voters are not treated as independent evidence. Expectation maximization (EM) jointly fits the
structure and probabilities on the counts of distinct vote patterns. Known labels provide optional supervision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import map_partitions

# Votes are packed into a single integer bitmask.
MAX_VOTERS = 63
# Above this many distinct patterns, each EM iteration runs as a Spark job instead of on the driver.
PATTERNS_IN_MEMORY = 100_000
NO_PARENT = -1

_MAX_ROUNDS = 100
_CONVERGENCE_TOLERANCE = 1e-5

# Maps a binary vote matrix to each row's probability of a positive label.
Posterior = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters. ``chances[y, j, v]`` is the probability that voter j fires given label y and parent vote v.

    ``rates[y, j]`` is that probability marginalized over the parent's vote, and ``correlations[j, k]`` is the
    residual correlation between two voters after conditioning on the label.
    """

    voters: tuple[str, ...]
    prior: float
    parents: np.ndarray
    chances: np.ndarray
    rates: np.ndarray
    correlations: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The probability of a positive label given that each voter fires."""
        joint_probs = self.rates * [[1 - self.prior], [self.prior]]
        return dict(
            zip(self.voters, (joint_probs[1] / joint_probs.sum(axis=0)).tolist())
        )

    def _evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio of each vote, indexed by [voter, parent vote, vote]."""
        log_prob_negative, log_prob_positive = np.log(
            np.stack([1 - self.chances, self.chances], axis=-1)
        )
        return log_prob_positive - log_prob_negative

    def __call__(self, votes: np.ndarray) -> np.ndarray:
        log_ratio = self._evidence()[
            np.arange(len(self.voters)), votes[:, self.parents], votes
        ].sum(axis=1)
        return 0.5 + 0.5 * np.tanh(
            (math.log(self.prior / (1 - self.prior)) + log_ratio) / 2
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability of a positive label for a column of vote bitmasks."""
        log_odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for voter, (parent, log_ratios) in enumerate(
            zip(self.parents.clip(0).tolist(), self._evidence())
        ):
            cell_index = 2 * F.getbit(votes, F.lit(parent)) + F.getbit(
                votes, F.lit(voter)
            )
            log_odds += F.get(F.lit(log_ratios.ravel().tolist()), cell_index)
        return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _expected_counts(
    posterior: Posterior, n_voters: int, patterns: pa.RecordBatch
) -> np.ndarray:
    """Compute expected pairwise vote co-occurrence counts per label (E-step), appending a voter that always fires."""
    votes = patterns["votes"].to_numpy()[:, None] >> np.arange(n_voters) & 1
    labels = patterns["label"].cast(pa.float64()).to_numpy(zero_copy_only=False)
    positive_probs = np.where(np.isnan(labels), posterior(votes), labels)
    augmented_votes = np.column_stack([votes, np.ones(len(votes))])
    return np.stack(
        [
            augmented_votes.T
            * (weights * patterns["count"].to_numpy())
            @ augmented_votes
            for weights in (1 - positive_probs, positive_probs)
        ]
    )


def _make_expected_counts_fn(
    patterns: DataFrame, n_voters: int
) -> Callable[[Posterior], np.ndarray]:
    zero_counts = np.zeros((2, n_voters + 1, n_voters + 1))
    local_patterns = patterns.limit(PATTERNS_IN_MEMORY + 1).toArrow()

    def sum_counts(
        posterior: Posterior, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        return sum(
            (_expected_counts(posterior, n_voters, batch) for batch in batches),
            zero_counts,
        )

    def count_on_executors(posterior: Posterior) -> np.ndarray:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "cell": np.arange(zero_counts.size),
                    "n": sum_counts(posterior, batches).ravel(),
                }
            )

        cell_counts = (
            map_partitions(patterns, count_partition, "cell bigint, n double")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
        )
        return (
            cell_counts.toArrow()
            .sort_by("cell")["n"]
            .to_numpy()
            .reshape(zero_counts.shape)
        )

    return (
        count_on_executors
        if len(local_patterns) > PATTERNS_IN_MEMORY
        else lambda posterior: sum_counts(posterior, local_patterns.to_batches())
    )


def _pairwise_contingency_tables(counts: np.ndarray) -> np.ndarray:
    """Return expected row counts, indexed by [label, voter j, voter k, vote of j, vote of k]."""
    both = counts[:, :-1, :-1]
    total = counts[:, -1:, -1:]
    only_j = counts[:, :-1, -1:] - both
    only_k = counts[:, -1:, :-1] - both
    return (
        np.stack([total - both - only_j - only_k, only_k, only_j, both], axis=-1)
        .reshape(*both.shape, 2, 2)
        .clip(0)
    )


def _fit_chow_liu_forest(tables: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum mutual information forest. Edges incur a two-parameter BIC penalty."""
    n_by_label = tables.sum(axis=(3, 4), keepdims=True)
    marginal_products = tables.sum(axis=3, keepdims=True) * tables.sum(
        axis=4, keepdims=True
    )
    ratios = np.divide(
        tables * n_by_label,
        marginal_products,
        out=np.ones_like(tables),
        where=tables * marginal_products > 0,
    )
    gains = (tables * np.log(ratios)).sum(axis=(0, 3, 4)) - math.log(
        n_by_label[:, 0, 0].sum() + 1
    )
    parents = np.full(len(gains), NO_PARENT)
    best_gains = np.zeros(len(gains))
    is_unvisited = np.ones(len(gains), bool)
    for _ in gains:
        voter = np.where(is_unvisited, best_gains, -1).argmax()
        is_unvisited[voter] = False
        is_improved = is_unvisited & (gains[voter] > best_gains)
        parents[is_improved], best_gains[is_improved] = voter, gains[voter, is_improved]
    return parents


def _estimate_parameters(voters: Sequence[str], counts: np.ndarray) -> LabelModel:
    """Estimate the model from expected counts (M-step).

    Each probability is smoothed by one pseudo-count towards the rate pooled over both labels, so an
    unobserved cell contributes no evidence.
    """

    def smooth_rate(n_fired: np.ndarray, n_observed: np.ndarray) -> np.ndarray:
        return (
            n_fired + (n_fired.sum(axis=0) + 0.5) / (n_observed.sum(axis=0) + 1)
        ) / (n_observed + 1)

    tables = _pairwise_contingency_tables(counts)
    voter_indices = np.arange(len(voters))
    n_rows = counts[:, -1, -1]
    parents = _fit_chow_liu_forest(tables)
    rates = smooth_rate(counts[:, -1, :-1], n_rows[:, None])
    parent_tables = tables[:, voter_indices, parents]
    conditional_probs = smooth_rate(parent_tables[:, :, 1], parent_tables.sum(axis=2))
    conditional_probs[:, parents == NO_PARENT] = rates[:, parents == NO_PARENT, None]
    counts_if_independent = (
        counts[:, :-1, -1:] * counts[:, -1:, :-1] / n_rows.clip(1e-9)[:, None, None]
    )
    covariance = (counts[:, :-1, :-1] - counts_if_independent).sum(axis=0)
    stddev = np.sqrt(covariance.diagonal().clip(1e-9))
    prior = (n_rows[1] + 0.5) / (n_rows.sum() + 1)
    return LabelModel(
        tuple(voters),
        float(prior),
        parents,
        conditional_probs,
        rates,
        covariance / np.outer(stddev, stddev),
    )


def fit_label_model(
    df: DataFrame, voters: Sequence[str], initial_weights: Sequence[float]
) -> LabelModel:
    """Fit the model to all rows of ``df``. Bit j of ``votes`` is set if voter j fired, and ``label`` is 0, 1 or null.

    ``initial_weights`` are used only to initialize EM: a row starts at probability 0.5 when the weights
    of the voters that fired sum to 1.
    """
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(f"There must be 1 to {MAX_VOTERS} voters.")
    weights = np.asarray(initial_weights, float)
    patterns = df.groupBy("votes", "label").count().persist()
    try:
        compute_expected_counts = _make_expected_counts_fn(patterns, len(voters))
        counts = compute_expected_counts(
            lambda votes: 0.5 + 0.5 * np.tanh(2 * (votes @ weights - 1))
        )
        for _ in range(_MAX_ROUNDS):
            model = _estimate_parameters(voters, counts)
            counts, previous_counts = compute_expected_counts(model), counts
            if (
                np.abs(counts - previous_counts).max()
                <= _CONVERGENCE_TOLERANCE * counts.max()
            ):
                break
    finally:
        patterns.unpersist()
    return model
