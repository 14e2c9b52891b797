"""Tests for the label model and toxicity classifier. All abusive texts defined here are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from clipworks.llm import label_model, queries
from clipworks.llm.label_model import fit_label_model
from clipworks.llm.toxicity import (
    LABELING_FUNCTIONS,
    fit_toxicity,
    mine_terms,
    score_toxicity,
)
from clipworks.llm.toxicity_models import load_model, save_model
from tests.llm.corpora import EDGE_CASE_ROWS, create_df, generate_text
from tests.support import assert_same_rows, read_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Firing rates of five simulated labeling functions for label 0 and 1. simulate_votes adds two noisy copies of the last.
RATES = np.array([[0.02, 0.05, 0.1, 0.4, 0.2], [0.7, 0.6, 0.8, 0.1, 0.5]])


def simulate_votes(spark, n_rows=20_000, labelled_share=0.0):
    rng = np.random.default_rng(0)
    y_true = (rng.random(n_rows) < 0.25).astype(int)
    votes = rng.random((n_rows, 5)) < RATES[y_true]
    votes = np.column_stack(
        [votes, votes[:, 4:] ^ (rng.random((n_rows, 2)) < 0.03)]
    ).astype(int)
    labels = pa.array(y_true, pa.int32(), mask=rng.random(n_rows) >= labelled_share)
    return (
        spark.createDataFrame(
            pa.table({"votes": votes @ (1 << np.arange(7)), "label": labels})
        ),
        votes,
        y_true,
    )


@pytest.mark.parametrize("labelled_share", [0.0, 0.05])
def test_label_model_recovers_accuracies_and_dependencies(spark, labelled_share):
    votes_df, votes, y_true = simulate_votes(spark, labelled_share=labelled_share)
    model = fit_label_model(votes_df, "abcdefg", [1, 1, 1, -0.5, 0.3, 0.3, 0.3])
    assert model.prior == pytest.approx(0.25, abs=0.02)
    np.testing.assert_allclose(model.rates[:, :5], RATES, atol=0.03)
    np.testing.assert_allclose(
        [*model.accuracies.values()], y_true @ votes / votes.sum(axis=0), atol=0.03
    )
    edges = {
        frozenset(edge) for edge in enumerate(model.parents.tolist()) if edge[1] >= 0
    }
    assert edges == {frozenset({4, 5}), frozenset({4, 6})}
    assert model.correlations[4, 5] > 0.85 and abs(model.correlations[0, 1]) < 0.05
    assert np.mean((model(votes) > 0.5) == y_true) > max(
        0.93, np.mean((votes.sum(axis=1) > 3) == y_true)
    )

    posteriors = (
        votes_df.select("votes", model.posterior(F.col("votes"))).distinct().collect()
    )
    np.testing.assert_allclose(
        [p for _, p in posteriors],
        model(np.array([v >> np.arange(7) & 1 for v, _ in posteriors])),
    )


def test_distributed_pattern_counting_matches_in_memory_fit(spark, monkeypatch):
    votes_df, _, _ = simulate_votes(spark, 2000, 0.3)
    monkeypatch.setattr(label_model, "_MAX_ROUNDS", 2)
    in_memory_model = fit_label_model(votes_df, "abcdefg", [1] * 7)
    monkeypatch.setattr(label_model, "PATTERNS_IN_MEMORY", 3)
    np.testing.assert_allclose(
        fit_label_model(votes_df, "abcdefg", [1] * 7).chances, in_memory_model.chances
    )


def count_terms(text):
    words = regex.findall(
        r"[\p{L}\p{M}0-9]+", (text or "").replace("İ", "i").replace("Σ", "σ").lower()
    )
    return len(words), Counter(
        x
        for word in words
        for x in [word, *(word[:n] + "*" for n in range(3, 9) if word[n:])]
    )


def reference_score(model, text):
    (n_words, counts), weights = count_terms(text), model.weights
    counts.update(
        {
            lf.pattern: len(regex.findall(lf.pattern, text or ""))
            for lf in LABELING_FUNCTIONS
            if lf.pattern
        }
    )
    margin = sum(
        weights.get(term, 0) * math.log1p(100 * n / (n_words + 100))
        for term, n in counts.items()
    )
    return 1 / (1 + math.exp(-model.intercept - margin))


def generate_corpus(toxic_terms, n_docs=600):
    """Generate (doc_id, text) rows in which every sixth text is toxic. Some clean texts include "trash" as hard negatives."""
    rng, rows = random.Random(0), []
    for doc_id in range(n_docs):
        words = generate_text(doc_id, rng.randint(30, 200), vocabulary=300).split()
        words += (
            rng.choices(toxic_terms, k=rng.randint(3, 6))
            if doc_id % 6 == 0
            else ["trash"] * (doc_id % 10 == 1)
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


@pytest.fixture(scope="module")
def unsupervised(spark):
    rows = generate_corpus(
        [
            "IDIOTS!",
            "moron,",
            "“loser”",
            "scum",
            "vile",
            "shut up",
            "you are such a",
            "f**k",
            "trash",
        ]
    )
    return rows, fit_toxicity(
        create_df(spark, [*rows, *EDGE_CASE_ROWS], label=1, votes=2, found=3, belief=4)
    )


def test_classifier_learns_from_labeling_functions_alone(spark, unsupervised):
    rows, model = unsupervised
    scores = score_toxicity(create_df(spark, rows), model).collect()
    assert (
        np.mean([(row.toxicity >= 0.5) == (row.doc_id % 6 == 0) for row in scores])
        >= 0.99
    )
    assert (
        model.label_model.accuracies["filth"]
        < 0.7
        < model.label_model.accuracies["stupidity"]
    )
    assert model.weights["trash"] < model.weights["scum"] / 2


def test_scores_match_reference_on_edge_cases(spark, unsupervised):
    rows = [
        *unsupervised[0][:30],
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 50_000) + " scum" * 2000),
    ]
    model = unsupervised[1]
    scored = score_toxicity(create_df(spark, rows, toxicity=7), model)
    assert_same_rows(scored, [(*row, reference_score(model, row[1])) for row in rows])
    assert (
        reference_score(model, None) < 0.1 and reference_score(model, rows[-1][1]) > 0.5
    )


def test_saved_model_round_trips_and_reports_labeling_function_stats(
    spark, unsupervised, output
):
    rows, model = unsupervised
    pytest.raises(FileNotFoundError, load_model, spark, output)
    lf_stats = {
        row.voter: row
        for row in save_model(spark, model, output).table("voters").collect()
    }
    loaded = load_model(spark, output)
    docs = create_df(spark, [*rows[:30], *EDGE_CASE_ROWS])
    assert_same_rows(
        score_toxicity(docs, loaded), score_toxicity(docs, model), rel=0, tolerance=0
    )
    assert loaded.reader == model.reader
    assert {
        name: row.accuracy for name, row in lf_stats.items()
    } == loaded.label_model.accuracies
    assert (
        lf_stats["stupidity"].toxic_rate > 0.5
        and lf_stats["stupidity"].clean_rate < 0.01
    )
    assert all(
        (row.echoes in lf_stats) == (row.correlation is not None)
        for row in lf_stats.values()
    )


def test_model_trained_on_one_corpus_filters_another(spark, tmp_path, output):
    rows = generate_corpus(
        [
            stem + suffix
            for stem in ("zorbak", "größl")
            for suffix in ("a", "en", "ig", "os", "um")
        ]
    )
    create_df(spark, rows[:300]).write.parquet(f"{tmp_path}/first/documents.parquet")
    create_df(
        spark, [(n, int(n % 6 == 0)) for n in range(200)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/first/labels.parquet")
    create_df(
        spark, [*rows[300:], *EDGE_CASE_ROWS], toxicity=7, document=8
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.train_toxicity_model(
        spark, f"{tmp_path}/first", output
    ).count() > len(LABELING_FUNCTIONS)
    model = load_model(spark, output)
    retained_rows = [row for row in rows[300:] if reference_score(model, row[1]) < 0.5]
    assert_same_rows(
        queries.drop_toxic(spark, str(tmp_path), output),
        [(*row, 7, 8) for row in [*retained_rows, *EDGE_CASE_ROWS]],
    )
    retained_counts = Counter(
        "clean" if doc_id % 6 else "toxic" for doc_id, _ in retained_rows
    )
    assert retained_counts["clean"] == 250 and retained_counts["toxic"] <= 2


def test_mined_term_ratios_match_reference(spark):
    rows = [
        (text, int(doc_id % 6 == 0))
        for doc_id, text in generate_corpus(["größling", "größlich", "zorbak"], 120)
    ]
    clean_counts, toxic_counts = counts_by_label = Counter(), Counter()
    for text, label in rows:
        counts_by_label[label].update(
            {term: min(n, 3) for term, n in count_terms(text)[1].items()}
        )
    lower_bounds = {
        term: n
        / 20
        * 101
        / (clean_counts[term] + 1)
        / math.exp(1.5 * math.sqrt(1 / n + 1 / (clean_counts[term] + 1)))
        for term, n in toxic_counts.items()
        if n > 3
    }
    labelled_df = create_df(spark, [*rows, ("zorbak", None)], "text string, label int")
    assert mine_terms(labelled_df) == pytest.approx(
        {term: ratio for term, ratio in lower_bounds.items() if ratio >= 2}
    )
    assert set(mine_terms(labelled_df, max_terms=4)) == {
        "grö*",
        "größ*",
        "größl*",
        "größli*",
    }


def test_classifier_learns_out_of_lexicon_terms_from_labels(spark):
    rows = generate_corpus(
        [
            stem + suffix
            for stem in ("zorbak", "größl")
            for suffix in ("a", "en", "ig", "os", "um")
        ]
    )
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (9999, 1),
    ]
    model = fit_toxicity(
        create_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA, label=5)
    )
    scores = score_toxicity(
        create_df(spark, [*rows[200:], (0, "zorbakish w1 zorbakest w2 größlos")]), model
    ).collect()
    assert all((row.toxicity >= 0.5) == (row.doc_id % 6 == 0) for row in scores)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (EDGE_CASE_ROWS[:4], [(-4, 0)])],
    ids=["no rows", "one kind"],
)
def test_empty_or_single_class_training_data_predicts_non_toxic(spark, rows, labels):
    model = fit_toxicity(
        create_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert score_toxicity(create_df(spark, []), model).collect() == []
    assert all(
        0 < row.toxicity < 0.5
        for row in score_toxicity(create_df(spark, EDGE_CASE_ROWS[:4]), model).collect()
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = read_rows(sample_dir, "labels")
    documents = read_rows(sample_dir, "documents")
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert sorted(predictions) == sorted(row["doc_id"] for row in documents)
    assert all(
        (row.held_out, row.predicted) == (is_held_out(row.doc_id), row.score >= 0.5)
        for row in predictions.values()
    )
    confusion_matrix = Counter(
        (x["toxic"], predictions[x["doc_id"]].predicted)
        for x in labels
        if is_held_out(x["doc_id"])
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )

    flipped_labels = [
        x | {"toxic": 1 - x["toxic"]} if is_held_out(x["doc_id"]) else x for x in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(documents).select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        predictions.values(),
        tolerance=1e-3,
    )
