"""Word-level language identification with backoff to progressively shorter character n-grams.

For a word in the model's vocabulary, each language's cost is the word's negative log frequency in that language.
An out-of-vocabulary word costs the mean over its longest known character n-grams. The lowest-cost language wins.

A model that is too large to broadcast is stored in a table. Only its most frequent words are broadcast,
and all other words are looked up with joins, which gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import (
    map_partitions,
    create_small_dataframe,
    to_list_array,
    to_matrix,
)
from clipworks.llm.scratch import ScratchSpace, broadcast_if_small, store
from clipworks.llm.texts import (
    Chunks,
    StringCache,
    byte_slices,
    split_into_chunks,
    map_texts,
    segment_sums,
    utf8_bytes,
    prepare_text_column,
)

UNDETERMINED = "und"
# A feature unseen in a language costs this much more than the rarest feature in the model.
_UNSEEN_MARGIN = 2.0
# An n-gram feature's level is its length. Whole words use this reserved level.
_WORD_LEVEL = 0
# Gains and familiarity are fixed-point integers, so their sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1 << 24
_PREDICTION_SCHEMA = "lang string, score double, n_words bigint"
# Aggregation per feature statistic. A feature occurs in multiple distinct texts if its min and max text hashes differ.
_STAT_AGGREGATIONS = {"n": "sum", "first_text": "min", "last_text": "max"}
# A language's typical score is this quantile of its texts' scores, which is robust even if most of them are junk.
_TYPICAL_QUANTILE = 0.9


def _split_into_words(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words (runs of letters and combining marks) and the source chunk index of each."""
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(pc.ascii_trim(chunks, " \n.,")), r"[^\pL\pM]+"
    )
    has_letter = pc.match_substring_regex(tokens.flatten(), r"\pL")
    return (
        tokens.flatten().filter(has_letter),
        pc.list_parent_indices(tokens).filter(has_letter).to_numpy(),
    )


def _character_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams and the source word index of each. For n > 1, words are padded with spaces."""
    padding, separator = (pa.scalar(text, words.type) for text in (" " * (n > 1), ""))
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(padding, words, padding, separator)
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_indices = np.repeat(
        np.arange(len(words)), np.diff(char_offsets.searchsorted(offsets))
    )
    starts = np.flatnonzero(
        word_indices[: max(len(word_indices) - n + 1, 0)] == word_indices[n - 1 :]
    )
    sizes = char_offsets[starts + n] - char_offsets[starts]
    bounds = np.concatenate([[0], sizes.cumsum()])
    ngram_bytes = data[
        np.arange(bounds[-1]) + np.repeat(char_offsets[starts] - bounds[:-1], sizes)
    ]
    return (
        pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(bounds), pa.py_buffer(ngram_bytes)
        ),
        word_indices[starts],
    )


def _aggregate_feature_stats(
    level: int, features: pa.Array, stats: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Group by ``lang`` and feature, and aggregate the remaining columns of ``stats``."""
    table = pa.Table.from_batches(
        [stats.append_column("feature", features.cast(pa.string()))]
    )
    aggregations = [
        (name, func)
        for name, func in _STAT_AGGREGATIONS.items()
        if name in table.column_names
    ]
    aggregated = table.group_by(["lang", "feature"], use_threads=False).aggregate(
        aggregations
    )
    aggregated = aggregated.rename_columns(
        {f"{name}_{func}": name for name, func in aggregations}
    )
    yield from aggregated.append_column(
        "level", pa.repeat(pa.scalar(level, pa.int32()), len(aggregated))
    ).to_batches()


def _text_hash_bounds(chunks: Chunks, text_hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Return, for each distinct chunk, the min and max hash of the texts that contain it."""
    occurrence_hashes = text_hashes.repeat(np.diff(chunks.bounds))
    min_hashes, max_hashes = np.empty(
        (2, len(chunks.distinct)), occurrence_hashes.dtype
    )
    min_hashes[chunks.codes] = max_hashes[chunks.codes] = occurrence_hashes
    np.minimum.at(min_hashes, chunks.codes, occurrence_hashes)
    np.maximum.at(max_hashes, chunks.codes, occurrence_hashes)
    return {"first_text": min_hashes, "last_text": max_hashes}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], language))
            for row_slice in byte_slices(rows["text"]):
                chunks = split_into_chunks(rows["text"][row_slice])
                words, chunk_indices = _split_into_words(chunks.distinct)
                stats = {
                    "lang": pa.repeat(language, len(chunks.distinct)),
                    "n": np.bincount(chunks.codes),
                }
                if "text_hash" in rows.column_names:
                    stats |= _text_hash_bounds(
                        chunks, rows["text_hash"][row_slice].to_numpy()
                    )
                yield from _aggregate_feature_stats(
                    _WORD_LEVEL, words, pa.record_batch(stats).take(chunk_indices)
                )


@dataclass
class _FeatureLevel:
    """The vocabulary of one level. ``gains`` lists, per feature, how far each language's cost is below the unseen cost."""

    features: pa.Array
    gains: pa.ListArray

    @classmethod
    def of(
        cls, features: pa.Array, languages: np.ndarray, gains: np.ndarray
    ) -> _FeatureLevel:
        encoded = features.cast(pa.large_string()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        order = codes.argsort(kind="stable")
        entries = pa.StructArray.from_arrays(
            [languages[order], gains[order]], ["language", "gain"]
        )
        return cls(
            encoded.dictionary,
            pa.ListArray.from_arrays([0, *np.bincount(codes).cumsum()], entries),
        )


def _predict_from_stats(languages: list[str], stats: np.ndarray) -> pa.Array:
    """Predict each text's language from its statistics: word count, total familiarity and per-language gains."""
    n_words = stats[:, 0]
    familiarity = stats[:, 1] / _FIXED_POINT_SCALE
    gains = stats[:, 2:] / _FIXED_POINT_SCALE
    labels = np.full(len(stats), UNDETERMINED, object)
    scores = np.zeros(len(stats))
    if languages:
        # Words are far from independent, so evidence is assumed to grow with the square root of the word count.
        logits = gains / np.sqrt(n_words.clip(1))[:, None]
        labels = np.where(
            n_words > 0, np.array(languages, object)[logits.argmax(axis=1)], labels
        )
        scores = (
            familiarity
            / n_words.clip(1)
            / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        )
    columns = [pa.array(labels, pa.string()), pa.array(scores), pa.array(n_words)]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "n_words"])


@dataclass
class _InMemoryClassifier:
    """Classifies texts using only the features held in memory."""

    languages: list[str]
    levels: dict[int, _FeatureLevel]
    _memo: StringCache = field(
        default_factory=StringCache, init=False, repr=False, compare=False
    )

    def _judge_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language gains and its familiarity.

        Familiarity is 1 (in fixed point) for an in-vocabulary word. Otherwise it is the fraction of the word's
        n-grams that are known, discounted the further the lookup had to back off.
        """
        n_languages = len(self.languages)
        gains = np.zeros((len(words), n_languages), np.int64)
        familiarity = np.zeros(len(words), np.int64)
        for n in sorted(self.levels, key=lambda n: (n != _WORD_LEVEL, -n)):
            pending = np.flatnonzero(familiarity == 0)
            if not len(pending):
                break
            features, word_indices = (
                (words, pending)
                if n == _WORD_LEVEL
                else _character_ngrams(words.take(pending), n)
            )
            vocab_indices = pc.index_in(features, value_set=self.levels[n].features)
            n_features = np.bincount(pending[word_indices], minlength=len(words)).clip(
                1
            )
            word_indices = pending[
                word_indices[vocab_indices.is_valid().to_numpy(zero_copy_only=False)]
            ]
            n_known = np.bincount(word_indices, minlength=len(words))
            gain_lists = self.levels[n].gains.take(vocab_indices.drop_null())
            language, gain = (
                child.to_numpy() for child in gain_lists.flatten().flatten()
            )
            rows = word_indices[pc.list_parent_indices(gain_lists).to_numpy()]
            sums = np.bincount(rows * n_languages + language, gain, gains.size).reshape(
                gains.shape
            )
            gains += sums.astype(np.int64) // n_known.clip(1)[:, None]
            weight = (
                _FIXED_POINT_SCALE
                if n == _WORD_LEVEL
                else _FIXED_POINT_SCALE * n // max(self.levels)
            )
            familiarity += (weight * n_known + n_features - 1) // n_features
        return gains, familiarity

    def _judge_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's statistics and its words that match no in-memory feature."""
        words, chunk_indices = _split_into_words(chunks)
        gains, familiarity = self._judge_words(words)
        stats = np.column_stack([np.ones_like(familiarity), familiarity, gains])
        is_missing = familiarity == 0
        chunk_range = np.arange(len(chunks) + 1)
        sums = segment_sums(stats, chunk_indices.searchsorted(chunk_range))
        chunk_stats = pa.FixedSizeListArray.from_arrays(sums.ravel(), stats.shape[1])
        missing = pa.ListArray.from_arrays(
            chunk_indices[is_missing].searchsorted(chunk_range),
            words.filter(is_missing),
        )
        return pa.StructArray.from_arrays(
            [chunk_stats, missing], ["figures", "missing"]
        )

    def tally(self, texts: pa.Array) -> pa.Array:
        """Return each text's statistics and the words that are included in its word count but still need a lookup."""
        chunks = split_into_chunks(texts)
        chunk_stats, missing = self._memo.get(
            chunks.distinct, self._judge_chunks
        ).flatten()
        columns = to_matrix(chunk_stats, 2 + len(self.languages)).T.copy()
        stats = np.column_stack(
            [segment_sums(column[chunks.codes], chunks.bounds) for column in columns]
        )
        unresolved_indices = np.flatnonzero(
            (missing.value_lengths().to_numpy() > 0)[chunks.codes]
        )
        words = missing.take(chunks.codes[unresolved_indices])
        bounds = words.offsets.to_numpy()[
            unresolved_indices.searchsorted(chunks.bounds)
        ]
        missing_by_text = pa.ListArray.from_arrays(
            bounds, words.values.cast(pa.string())
        )
        return pa.StructArray.from_arrays(
            [to_list_array(stats), missing_by_text], ["figures", "missing"]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _predict_from_stats(
            self.languages,
            to_matrix(self.tally(texts).field("figures"), 2 + len(self.languages)),
        )


@dataclass
class LanguageModel:
    """The model returned by ``fit_languages``. Call it with an array of texts to identify their languages.

    Either ``levels`` holds all features, or it holds the most frequent words and ``table`` has a row
    of ``level, feature, gains`` for every feature. In the latter case, calling the model runs Spark jobs.
    """

    languages: list[str]
    levels: dict[int, _FeatureLevel]
    longest_gram: int
    table: DataFrame | None = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.table is None:
            return _InMemoryClassifier(self.languages, self.levels)(texts)
        indexed_texts = pa.table({"place": np.arange(len(texts)), "text": texts})
        predictions = identify_languages(
            self.table.sparkSession.createDataFrame(indexed_texts), self
        )
        return (
            predictions.drop("text")
            .toArrow()
            .sort_by("place")["language"]
            .combine_chunks()
        )


def _compute_feature_gains(
    counts: DataFrame, totals: list[dict], languages: list[str]
) -> DataFrame:
    """Return one row per feature with its count ``n``, the ``n_languages`` that use it and its per-language ``gains``."""
    unseen_cost = (
        max((math.log(group["total"] / group["least"]) for group in totals), default=0)
        + _UNSEEN_MARGIN
    )
    totals_df = create_small_dataframe(
        counts.sparkSession, totals, "lang string, level int, total bigint"
    )
    gain = F.floor((unseen_cost - F.expr("ln(total / n)")) * _FIXED_POINT_SCALE)
    gains = F.array(
        *(F.max(F.when(F.col("lang") == name, gain).otherwise(0)) for name in languages)
    )
    by_feature = counts.join(F.broadcast(totals_df), ["lang", "level"]).groupBy(
        "level", "feature"
    )
    count_aggs = F.sum("n").alias("n"), F.count("*").alias("n_languages")
    is_known = F.expr(
        "min(first_text) < max(last_text)" if "first_text" in counts.columns else "true"
    ).alias("known")
    return (
        by_feature.agg(
            *count_aggs, gains.cast("array<bigint>").alias("gains"), is_known
        )
        .filter("known")
        .drop("known")
    )


def _select_top_words(table: DataFrame, max_features: int) -> DataFrame:
    """Return the most frequent words, limited to ``max_features`` (word, language) pairs.

    The cutoff comes from a histogram of word counts, which avoids sorting the vocabulary.
    """
    words = table.filter(F.col("level") == _WORD_LEVEL)
    histogram = (
        words.groupBy("n")
        .agg(F.sum("n_languages").alias("size"))
        .toArrow()
        .sort_by([("n", "descending")])
    )
    excluded_counts = histogram["n"].to_numpy()[
        histogram["size"].to_numpy().cumsum() > max_features
    ]
    return words.filter(F.col("n") > int(excluded_counts.max(initial=0)))


def _collect_levels(table: DataFrame) -> dict[int, _FeatureLevel]:
    entries = (
        table.select("level", "feature", F.posexplode("gains").alias("code", "gain"))
        .filter("gain > 0")
        .toArrow()
    )
    levels, codes, gains = (
        entries[name].to_numpy() for name in ("level", "code", "gain")
    )
    features = entries["feature"].combine_chunks()
    level_masks = {int(n): levels == n for n in np.unique(levels)}
    return {
        n: _FeatureLevel.of(features.filter(mask), codes[mask], gains[mask])
        for n, mask in level_masks.items()
    }


def fit_languages(
    docs: DataFrame,
    max_gram: int = 5,
    max_features: int = 400_000,
    scratch: ScratchSpace | None = None,
    corroborated: bool = False,
) -> LanguageModel:
    """Fit a model by counting words and their character n-grams up to ``max_gram`` in all rows that have a ``lang``.

    The model keeps every feature. ``max_features`` limits how many are collected and broadcast, and affects
    only performance. A larger model is stored as a table, which is cleaned up with ``scratch`` if one is given.
    Duplicate rows are counted each time. A language with no words is skipped, and if there are no
    labelled words at all the model has no languages.

    Set ``corroborated`` when the model will score its own training data. A feature is then kept only if it
    occurs in at least two distinct texts, so neither a text nor its duplicates can inflate its score.
    """
    stat_columns = list(_STAT_AGGREGATIONS) if corroborated else ["n"]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(1, max_gram + 1):
                ngrams, word_indices = _character_ngrams(batch["feature"], n)
                yield from _aggregate_feature_stats(
                    n, ngrams, batch.select(["lang", *stat_columns]).take(word_indices)
                )

    def aggregate_counts(df: DataFrame, count_fn) -> DataFrame:
        schema = f"lang string, feature string, {', '.join(f'{name} bigint' for name in stat_columns)}, level int"
        stat_aggs = (
            F.call_function(_STAT_AGGREGATIONS[name], name).alias(name)
            for name in stat_columns
        )
        return (
            map_partitions(df, count_fn, schema)
            .groupBy("lang", "level", "feature")
            .agg(*stat_aggs)
        )

    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), prepare_text_column(docs.sparkSession)
    )
    if corroborated:
        labelled = labelled.withColumn("text_hash", F.xxhash64("text"))
    with ScratchSpace() as local_scratch:
        word_counts = local_scratch.store(aggregate_counts(labelled, _count_words))
        counts = word_counts.union(
            local_scratch.store(aggregate_counts(word_counts, count_ngrams))
        )
        summary_aggs = (
            F.sum("n").alias("total"),
            F.min("n").alias("least"),
            F.count("*").alias("size"),
        )
        totals = (
            counts.groupBy("lang", "level").agg(*summary_aggs).toArrow().to_pylist()
        )
        languages = sorted({group["lang"] for group in totals})
        longest_gram = max((group["level"] for group in totals), default=0)
        table = _compute_feature_gains(counts, totals, languages)
        if sum(group["size"] for group in totals) <= max_features:
            empty_level = _FeatureLevel.of(
                pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(0, np.int64)
            )
            return LanguageModel(
                languages,
                {longest_gram: empty_level} | _collect_levels(table),
                longest_gram,
            )
        table = scratch.store(table) if scratch else store(table)
    return LanguageModel(
        languages,
        _collect_levels(_select_top_words(table, max_features)),
        longest_gram,
        table,
    )


def _score_words_by_ngrams(words: DataFrame, model: LanguageModel, n: int) -> DataFrame:
    """Return ``word_id, familiarity, gains`` for words with a known n-gram, computed as in ``_InMemoryClassifier``."""

    def explode_char_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, word_indices = _character_ngrams(batch["feature"], n)
            columns = [
                batch["word_id"].take(word_indices),
                np.bincount(word_indices)[word_indices],
                ngrams.cast(pa.string()),
            ]
            yield pa.record_batch(columns, ["word_id", "n_grams", "feature"])

    word_ngrams = map_partitions(
        words, explode_char_ngrams, "word_id bigint, n_grams bigint, feature string"
    )
    known_ngrams = broadcast_if_small(
        model.table.filter(F.col("level") == n).select("feature", "gains")
    )
    familiarity = F.expr(
        f"({_FIXED_POINT_SCALE * n // model.longest_gram} * count(*) + n_grams - 1) div n_grams AS familiarity"
    )
    mean_gains = F.array(
        *(F.expr(f"sum(gains[{i}]) div count(*)") for i in range(len(model.languages)))
    ).alias("gains")
    return (
        word_ngrams.join(known_ngrams, "feature")
        .groupBy("word_id", "n_grams")
        .agg(familiarity, mean_gains)
        .drop("n_grams")
    )


def _lookup_word_stats(
    words: DataFrame, model: LanguageModel, scratch: ScratchSpace
) -> DataFrame:
    """Look up the statistics (``figures``) of each distinct word in the model's table, omitting fully unknown words."""
    known_words = model.table.filter(F.col("level") == _WORD_LEVEL)
    known_words = known_words.select(
        "feature",
        F.lit(_FIXED_POINT_SCALE).cast("bigint").alias("familiarity"),
        "gains",
    )
    # Key the n-grams by word ID, because the word itself may be an entire text with no spaces.
    words_with_ids = words.join(known_words, "feature", "left").withColumn(
        "word_id", F.monotonically_increasing_id()
    )
    scored = last_pass = scratch.store(words_with_ids)
    for n in range(model.longest_gram, 0, -1):
        pending = last_pass.filter("familiarity IS NULL").select("word_id", "feature")
        if pending.isEmpty():
            break
        last_pass = scratch.store(
            pending.join(_score_words_by_ngrams(pending, model, n), "word_id", "left")
        )
        scored = scored.unionByName(last_pass)
    stats = F.concat(F.array(F.lit(0), "familiarity"), "gains").alias("figures")
    return scored.filter("familiarity IS NOT NULL").select("feature", stats)


def _text_hash_key(text: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _identify_by_joins(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a materialized table of ``key, language`` per distinct text. Only non-broadcast words are shuffled."""
    spark = docs.sparkSession
    languages = model.languages
    n_stats = 2 + len(model.languages)

    def predict(stats):
        return _predict_from_stats(languages, to_matrix(stats, n_stats))

    stats_col = map_texts(
        spark,
        _InMemoryClassifier(languages, model.levels).tally,
        "figures array<bigint>, missing array<string>",
    )
    keyed = docs.select(
        _text_hash_key(prepare_text_column(spark)).alias("key"), "text"
    ).select("key", stats_col.alias("tally"))
    with ScratchSpace() as scratch:
        partial_stats = scratch.store(
            keyed.select(
                "key", "tally.*", F.monotonically_increasing_id().alias("row_id")
            )
        )
        missing_words = partial_stats.select(
            "row_id", F.explode("missing").alias("feature")
        )
        word_stats = missing_words.join(
            _lookup_word_stats(
                missing_words.select("feature").distinct(), model, scratch
            ),
            "feature",
        )
        all_stats = partial_stats.select("row_id", "figures").union(
            word_stats.select("row_id", "figures")
        )
        sums = all_stats.groupBy("row_id").agg(
            F.array(*(F.sum(F.col("figures")[i]) for i in range(n_stats))).alias("sums")
        )
        text_stats = (
            partial_stats.select("row_id", "key")
            .join(sums, "row_id")
            .select("key", "sums")
            .distinct()
        )
        return store(
            text_stats.select(
                "key",
                F.arrow_udf(predict, _PREDICTION_SCHEMA)("sums").alias("language"),
            )
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct column of ``lang``, ``score`` and ``n_words``, computed from the full text only.

    ``score`` is the predicted language's probability times the mean familiarity of the words, so gibberish and
    unknown languages score low, and an unseen script scores 0. Ties go to the language that sorts first. A text
    that is null or has no letters is ``und`` with score 0, as is every text if the model has no languages.
    Duplicate rows and rows without an ID are classified like any other, and an existing
    ``language`` column is replaced.

    There is no shuffle if the model has no table. Otherwise predictions are computed eagerly and joined back,
    so ``docs`` must return the same texts when re-evaluated. The result does not depend on the model's table.
    """
    spark = docs.sparkSession
    if model.table is None:
        return docs.withColumn(
            "language",
            map_texts(
                spark,
                _InMemoryClassifier(model.languages, model.levels),
                _PREDICTION_SCHEMA,
            ),
        )
    predictions = broadcast_if_small(_identify_by_joins(docs, model))
    keyed = docs.withColumn("language", _text_hash_key(prepare_text_column(spark)))
    input_columns = (
        keyed["`" + name.replace("`", "``") + "`"] for name in keyed.columns
    )
    columns = (
        predictions.language if name == "language" else column
        for name, column in zip(keyed.columns, input_columns)
    )
    return keyed.join(predictions, keyed.language == predictions.key, "left").select(
        *columns
    )


def drop_language_outliers(
    docs: DataFrame, score_threshold: float = 0.6, margin: float = 0.3
) -> DataFrame:
    """Drop texts that do not resemble the other texts of any language, using a model fitted on the ``lang`` labels.

    Features that occur only in one text and its duplicates are ignored, so a label does not protect junk or an
    unseen script. A text is kept if its score is at least ``score_threshold``. It is also kept if its score is within
    ``margin``, plus one standard error for its word count, of the typical score for its label (or for its predicted
    language if unlabelled). So if a language's texts have too little in common to score well, their label is trusted.

    Null texts, texts without letters and unlabelled texts with no known features are dropped. If no text has
    a label, every text with a letter is kept. Duplicate rows are kept or dropped together, other columns are
    unchanged, and an empty input gives an empty result.
    """
    with ScratchSpace() as scratch:
        model = fit_languages(docs, scratch=scratch, corroborated=True)
        wrapped = docs.select(
            F.col("lang").cast("string"), "text", F.struct("*").alias("document")
        )
        docs_with_words = identify_languages(wrapped, model).filter(
            "language.n_words > 0"
        )
    if not model.languages:
        return docs_with_words.select("document.*")
    scores = docs_with_words.filter("lang IS NOT NULL").selectExpr(
        "lang", "xxhash64(text)", "round(language.score, 2) AS score"
    )
    typical_scores = dict(
        scores.distinct()
        .groupBy("lang")
        .agg(F.percentile("score", _TYPICAL_QUANTILE))
        .collect()
    )
    typical_score_map = F.map_from_arrays(
        F.lit(list(typical_scores)), F.lit(list(typical_scores.values()))
    )
    score_upper_bound = F.expr(
        "language.score + try_divide(0.5, sqrt(language.n_words))"
    )
    is_typical = (
        score_upper_bound
        >= F.element_at(typical_score_map, F.coalesce("lang", "language.lang")) - margin
    )
    is_exempt = is_typical & F.expr("lang IS NOT NULL OR language.score > 0")
    return docs_with_words.filter(
        (F.col("language.score") >= score_threshold) | is_exempt
    ).select("document.*")
