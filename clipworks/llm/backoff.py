"""Document scoring with a stupid-backoff n-gram model stored entirely as partitioned count tables.

A word's score is count(context + word) / count(context) for the longest context it was observed with,
multiplied by a fixed backoff factor for each context word dropped (Brants et al., 2007).
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import to_list_array
from clipworks.llm import ngrams
from clipworks.llm.ngrams import WordBlock
from clipworks.llm.scratch import ScratchSpace, store


def _complete_ngrams(n: int, block: WordBlock) -> np.ndarray:
    return block.grams(n)[block.positions >= n - 1]


def _ngram_counts_per_word(
    block: WordBlock, n: int, totals: np.ndarray, without_own: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, optionally excluding same-document occurrences."""
    is_complete = block.positions >= n - 1
    grams = block.grams(n)
    counts = np.zeros(len(grams), np.int64)
    counts[is_complete] = totals[ngrams.factorize(grams[is_complete])[1]]
    if without_own:
        is_known = counts > 0
        _, doc_gram_ids = ngrams.factorize(
            grams[is_known]
            + block.owners[is_known].view(np.uint64) * ngrams.HASH_MULTIPLIER
        )
        counts[is_known] -= np.bincount(doc_gram_ids)[doc_gram_ids]
    return counts


def _score_block(
    block: WordBlock,
    totals: pa.Table,
    *,
    order: int,
    factor: float,
    n_words: int,
    without_own: bool,
) -> dict:
    context_counts = np.maximum(n_words - block.lengths * without_own, 1)[block.owners]
    scores = 1 / context_counts
    matched_orders = np.zeros(len(block.words), np.int64)
    for n in range(1, order + 1):
        order_totals = ngrams.unpack(
            totals["totals"].filter(pc.equal(totals["order"], n)), np.int64
        )
        counts = _ngram_counts_per_word(block, n, order_totals, without_own)
        is_known = counts > 0
        scores[block.positions >= n - 1] *= factor
        scores[is_known], matched_orders[is_known] = (
            counts[is_known] / context_counts[is_known],
            n,
        )
        context_counts = np.roll(counts, 1)
    n_docs = len(block.lengths)
    n_matched = np.bincount(
        block.owners * (order + 1) + matched_orders, minlength=n_docs * (order + 1)
    )
    return {
        "n_words": block.lengths,
        "n_matched": to_list_array(n_matched.reshape(n_docs, -1)),
        "log_score": np.bincount(block.owners, np.log(scores), n_docs).astype(
            np.float64
        ),
    }


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    factor: float = 0.4,
) -> DataFrame:
    """Score each document using n-gram counts from ``corpus``, or from all other documents if it is None.

    Without a corpus, scoring is leave-one-out: a document's own n-grams would always match, so they are
    subtracted from the counts. Singleton n-grams then affect no score and are pruned from the tables.
    The first words of a text use the available context. An out-of-vocabulary word scores ``factor`` times
    a word seen once. N-gram orders are joined sequentially, so only one is on disk at a time.

    Returns ``doc_id, n_words, log_score`` (the sum of natural logarithms), ``perplexity`` and
    ``n_matched`` for every row. Element n of ``n_matched`` counts the words whose longest known n-gram
    has order n. Null and empty texts have no words, a score of 0 and null perplexity. Duplicate rows are
    separate documents, null ids are preserved, empty input produces no rows, and other columns are ignored.
    """
    if order < 1 or not 0 < factor <= 1:
        raise ValueError(
            "The order must be at least 1, and the factor above 0 and at most 1."
        )
    without_own = corpus is None
    with ScratchSpace() as scratch:
        blocks = scratch.store(ngrams.build_word_blocks(docs))
        corpus_blocks = (
            blocks if without_own else scratch.store(ngrams.build_word_blocks(corpus))
        )
        shuffle_stages = (
            ngrams.plan_shuffle_stages(blocks)
            if without_own
            else ngrams.plan_shuffle_stages(blocks, corpus_blocks)
        )
        totals = []
        for n in range(order, 0, -1):
            order_totals = ngrams.compute_corpus_totals(
                blocks,
                corpus_blocks,
                partial(_complete_ngrams, n),
                shuffle_stages,
                min_count=1 + without_own,
            )
            totals.append(scratch.store(order_totals).withColumn("order", F.lit(n)))
        n_words = corpus_blocks.agg(F.sum("n_words")).first()[0] or 0
        score_fn = partial(
            _score_block,
            order=order,
            factor=factor,
            n_words=n_words,
            without_own=without_own,
        )
        score_schema = "n_words bigint, n_matched array<bigint>, log_score double"
        scored = store(
            ngrams.map_with_totals(
                blocks, reduce(DataFrame.union, totals), score_fn, score_schema
            )
        )
    return scored.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))
