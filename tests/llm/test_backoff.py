import math
from collections import Counter

import pytest

from clipworks.llm import ngrams, queries, sql
from clipworks.llm.backoff import score_documents
from clipworks.llm.scratch import store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    run_sql,
    spaced_words,
)
from tests.support import assert_same_rows, read_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((i, generate_text(i, 5 * i, vocabulary=12)) for i in range(30)),
]


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(spaced_words, texts):
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
        counts[()] += len(words)
    return counts


def brute_force_score(doc_id, text, counts, held_out_counts, order):
    words = spaced_words(text)
    log_score = 0.0
    matches_by_order = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        weight = 1.0
        while ngram and counts[ngram] == held_out_counts[ngram]:
            ngram, weight = ngram[1:], weight * 0.4
        ngram_count = counts[ngram] - held_out_counts[ngram] if ngram else 1
        log_score += math.log(
            weight
            * ngram_count
            / max(counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
        )
        matches_by_order[len(ngram)] += 1
    return (
        doc_id,
        len(words),
        matches_by_order,
        log_score,
        math.exp(-log_score / len(words)) if words else None,
    )


def test_sample_matches_sql_and_brute_force(spark, sample_dir):
    report_df = queries.backoff_scores(spark, sample_dir)
    assert_same_rows(report_df, run_sql(sql.BACKOFF_SCORES, sample_dir))

    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    counts = count_ngrams(texts.values(), 3)
    scored = (
        brute_force_score(doc_id, text, counts, count_ngrams([text], 3), 3)
        for doc_id, text in texts.items()
    )
    assert_same_rows(
        report_df,
        [
            (doc_id, n, matches[0], matches[3], *scores)
            for doc_id, n, matches, *scores in scored
        ],
    )


@pytest.mark.parametrize(
    ("fan_in", "corpus"), [(3, None), (8, ROWS[20:30])], ids=["three hops", "two hops"]
)
def test_multi_stage_shuffle_preserves_scores(spark, monkeypatch, fan_in, corpus):
    monkeypatch.setattr(ngrams, "FAN_IN", fan_in)
    counts = count_ngrams([text for _, text in corpus or ROWS], 2)
    expected = [
        brute_force_score(i, text, counts, count_ngrams([] if corpus else [text], 2), 2)
        for i, text in ROWS
    ]
    docs = create_df(spark, ROWS, partitions=20)
    assert len(
        ngrams.plan_shuffle_stages(store(ngrams.build_word_blocks(docs)))
    ) == 2 + (corpus is None)
    assert_same_rows(
        score_documents(docs, corpus and create_df(spark, corpus), order=2), expected
    )


def test_shuffle_size_is_linear_and_group_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "FAN_IN", 8)
    monkeypatch.setattr(ngrams, "_WORDS_PER_SHARD", 200)
    monkeypatch.setattr(
        ngrams,
        "byte_slices",
        lambda texts: (slice(n, n + 1) for n in range(len(texts))),
    )
    for n_blocks in (60, 480):
        docs = create_df(
            spark, [(n, "the " * 100 + generate_text(n, 100)) for n in range(n_blocks)]
        )
        blocks_df = store(ngrams.build_word_blocks(docs))
        stages = ngrams.plan_shuffle_stages(blocks_df)
        assert blocks_df.count() == n_blocks <= stages[-1].n_shards
        for stage_df in ngrams.explode_ngrams(
            blocks_df, lambda block: block.words, stages
        ):
            group_sizes = [
                group["count"]
                for group in stage_df.groupBy("shard", *stage_df.columns[4:])
                .count()
                .collect()
            ]
            assert sum(group_sizes) <= 9 * n_blocks and max(group_sizes) <= 18


@pytest.mark.parametrize("order", [1, 4])
def test_scores_use_leave_one_out_counts(spark, order):
    rows = [row for row in ROWS if row != (-7, "two texts with one id")]
    counts = count_ngrams([text for _, text in rows], order)
    expected = [
        brute_force_score(doc_id, text, counts, count_ngrams([text], order), order)
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_documents(create_df(spark, rows, block=1, n_words=2), order=order),
        expected,
    )


@pytest.mark.parametrize("corpus", [ROWS[20:30], []])
def test_scores_against_reference_corpus(spark, corpus):
    counts = count_ngrams([text for _, text in corpus], 2)
    expected = [
        brute_force_score(doc_id, text, counts, Counter(), 2) for doc_id, text in ROWS
    ]
    assert_same_rows(
        score_documents(create_df(spark, ROWS), create_df(spark, corpus), order=2),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_same_rows(
        score_documents(create_df(spark, rows), order=2),
        [(1, 0, [0, 0, 0], 0.0, None)][: len(rows)],
    )
