"""Toxicity scoring with weak supervision.

Labeling functions (LFs) based on lexicons and regexes vote on every document. A generative label model
estimates their accuracies and correlations, and assigns each document a probability of being toxic. A
logistic regression is trained on these soft labels, and it alone produces the final scores.

A *term* is a lowercase word, or a stem such as ``idiot*``, which matches all longer words with that prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipworks.arrow import map_partitions
from clipworks.llm.label_model import LabelModel, fit_label_model
from clipworks.llm.scratch import ScratchSpace, broadcast_if_small
from clipworks.llm.texts import byte_slices, map_texts, utf8_bytes, prepare_text_column

STEM_LENGTHS = range(3, 9)
# Term density is measured per this many words, and smoothed by adding the same number to the text's length.
_DENSITY_WORDS = 100
_SLICE_BYTES = 2 << 20
# Per-text cap on a term's count. A mined term must exceed it in total, so no single text can introduce one.
_MAX_OCCURRENCES_PER_TEXT = 3
_STANDARD_ERRORS = 1.5
# For each grade of mined lexicon, the minimum lower confidence bound on a term's toxic-to-clean rate ratio.
_GRADE_THRESHOLDS = {"suggestive": 2, "telling": 4, "damning": 16}
_L2_PENALTY = 0.25
_SOLVER_STEPS = 40


@dataclass(frozen=True)
class LabelingFunction:
    """Fires when matches of ``terms`` and the RE2 ``pattern`` reach both ``min_hits`` and ``min_share`` of the words.

    ``leaning`` is its initial weight: 1 if it alone gives even odds of toxicity, negative if it indicates clean text.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_share: float = 0.0
    leaning: float = 1.0


def _make_lexicon_lf(name: str, terms: str, **options: float) -> LabelingFunction:
    return LabelingFunction(name, tuple(terms.split()), **options)


# The default LFs cover common English abusive terms by category, polite words and patterns of hostile writing.
_ABUSIVE_TERMS = {
    "stupidity": "idiot idiot* moron moron* imbecil* cretin cretins stupid stupid* dumb dumbass dimwit halfwit",
    "ridicule": "loser losers clown clowns fool fools jerk jerks creep freak freaks coward cowards pathetic",
    "filth": "scum scumbag* trash garbage filth filthy vermin parasite parasites subhuman degenerate degenerates",
    "contempt": "worthless useless disgusting repulsive revolting vile despicable despise loathe hate",
    "profanity": "fuck fuck* motherfu* shit shit* bullshit bitch bitch* bastard bastards asshole assholes cunt",
}
LABELING_FUNCTIONS = (
    *(_make_lexicon_lf(category, terms) for category, terms in _ABUSIVE_TERMS.items()),
    _make_lexicon_lf(
        "sustained abuse", " ".join(_ABUSIVE_TERMS.values()), min_hits=2, min_share=0.01
    ),
    _make_lexicon_lf(
        "courtesy",
        "please thank thanks sorry welcome kindly grateful apprecia*",
        leaning=-0.5,
    ),
    LabelingFunction(
        "personal attack",
        pattern=r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a waste of|the worst)\b",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b|\b(?:hope you|should) die\b",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|go to hell|get lost|nobody (?:likes|wants) you)\b",
    ),
    LabelingFunction("masked word", pattern=r"[A-Za-z][*#$%]{2,}[A-Za-z]", leaning=0.5),
    LabelingFunction(
        "shouting", pattern=r"[A-Z]{3,} [A-Z]{2,} [A-Z]{3,}!|[!?]{3}", leaning=0.25
    ),
)

# Byte lookup table that maps every non-alphanumeric ASCII character to a space.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class _TokenizedTexts:
    """Texts split into words (runs of letters and ASCII digits), dictionary-encoded as ``codes`` into ``distinct``."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(
            pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]", " "))
        )
        cleaned = pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(_PUNCTUATION_TO_SPACE[data])
        )
        word_lists = pc.ascii_split_whitespace(cleaned)
        is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        encoded = word_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[is_word]
        self.owners = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def terms(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield ``(word codes, terms)`` for the distinct words, then for their stems of each length."""
        yield np.arange(len(self.distinct)), self.distinct
        lengths = pc.utf8_length(self.distinct).to_numpy()
        for stem_length in STEM_LENGTHS:
            codes = np.flatnonzero(lengths > stem_length)
            yield codes, pc.utf8_replace_slice(
                self.distinct.take(codes), stem_length, 1 << 40, "*"
            )

    def uses(self, codes: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Map each word occurrence to the term ID given for its code, or -1 if there is none."""
        term_id_by_code = np.full(len(self.distinct), -1, np.int32)
        term_id_by_code[codes] = term_ids
        return term_id_by_code[self.codes]


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in byte_slices(batch["text"]):
            words = _TokenizedTexts(batch["text"][row_slice])
            labels = batch["label"][row_slice].to_numpy()
            for codes, terms in words.terms():
                encoded = terms.dictionary_encode()
                term_ids = words.uses(codes, encoded.indices.to_numpy())
                pairs = (
                    term_ids[term_ids >= 0].astype(np.int64) * len(labels)
                    + words.owners[term_ids >= 0]
                )
                pairs, freqs = np.unique(pairs, return_counts=True)
                term_idx, text_idx = np.divmod(
                    pairs.repeat(freqs.clip(max=_MAX_OCCURRENCES_PER_TEXT)), len(labels)
                )
                counts = np.bincount(
                    2 * term_idx + labels[text_idx],
                    minlength=2 * len(encoded.dictionary),
                ).reshape(-1, 2)
                yield pa.record_batch(
                    [encoded.dictionary.cast(pa.string()), *counts.T],
                    ["term", "clean", "toxic"],
                )


def mine_terms(labeled_df: DataFrame, max_terms: int = 4096) -> dict[str, float]:
    """Return the terms associated with ``label`` 1, each mapped to a lower confidence bound on its rate ratio.

    The ratio compares occurrences per toxic text with occurrences per clean text, over all labeled rows. Of the
    terms that reach the lowest grade, the top ``max_terms`` by toxic count times log bound are returned.
    """
    n_clean, n_toxic = labeled_df.agg(
        F.count_if(F.expr("label = 0")), F.count_if(F.expr("label = 1"))
    ).first()
    if not (n_clean and n_toxic):
        return {}
    texts = labeled_df.where("label IS NOT NULL").select(
        "label", prepare_text_column(labeled_df.sparkSession)
    )
    partial_counts = map_partitions(
        texts, _count_term_occurrences, "term string, clean bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    clean, toxic = F.col("clean") + 1, F.col("toxic")
    log_bound = F.log(
        toxic / n_toxic * (n_clean + 1) / clean
    ) - _STANDARD_ERRORS * F.sqrt(1 / toxic + 1 / clean)
    scored = counts.where(toxic > _MAX_OCCURRENCES_PER_TEXT).withColumn(
        "bound", F.when(toxic > 0, log_bound)
    )
    candidates = scored.where(
        F.col("bound") >= math.log(min(_GRADE_THRESHOLDS.values()))
    )
    top_terms = candidates.orderBy(F.desc(toxic * F.col("bound")), "term").limit(
        max_terms
    )
    return {row.term: math.exp(row.bound) for row in top_terms.collect()}


def build_mined_labeling_functions(
    ratios: dict[str, float],
) -> Iterator[LabelingFunction]:
    """Yield two LFs per grade of mined terms: one that fires on any match and one that requires frequent matches."""
    for grade, threshold in _GRADE_THRESHOLDS.items():
        if terms := tuple(term for term, ratio in ratios.items() if ratio >= threshold):
            weight = threshold / max(_GRADE_THRESHOLDS.values())
            yield LabelingFunction(f"{grade} term", terms, leaning=weight)
            yield LabelingFunction(
                f"many {grade} terms",
                terms,
                min_hits=2,
                min_share=0.01,
                leaning=math.sqrt(weight),
            )


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts LF votes and sparse features from texts. The features are the LFs' terms followed by their patterns."""

    voters: tuple[LabelingFunction, ...]

    @cached_property
    def terms(self) -> list[str]:
        return sorted({term for lf in self.voters for term in lf.terms})

    @property
    def patterns(self) -> list[tuple[int, str]]:
        return [
            (lf_idx, lf.pattern) for lf_idx, lf in enumerate(self.voters) if lf.pattern
        ]

    @property
    def features(self) -> list[str]:
        return [*self.terms, *(pattern for _, pattern in self.patterns)]

    @cached_property
    def _listed_by(self) -> np.ndarray:
        """For each term, a bitmask of the LFs that include it."""
        return sum(
            np.isin(self.terms, lf.terms).astype(np.int64) << bit
            for bit, lf in enumerate(self.voters)
        )

    def read(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's vote bitmask, and its features in COO format: text index, feature index, log density."""
        words = _TokenizedTexts(texts)
        vocab = pa.array(self.terms, pa.large_string())
        n_features = len(self.features)
        flat_indices = []
        lf_masks = np.zeros(len(words.codes), np.int64)
        for codes, terms in words.terms():
            term_ids = words.uses(
                codes, pc.index_in(terms, value_set=vocab).fill_null(-1).to_numpy()
            )
            match_idx = np.flatnonzero(term_ids >= 0)
            flat_indices.append(
                words.owners[match_idx] * n_features + term_ids[match_idx]
            )
            lf_masks[match_idx] |= self._listed_by[term_ids[match_idx]]
        hit_text_idx = words.owners[lf_masks > 0]
        hit_masks = lf_masks[lf_masks > 0]
        hits = [
            np.bincount(hit_text_idx, hit_masks >> lf_idx & 1, len(texts))
            for lf_idx in range(len(self.voters))
        ]
        for feature_idx, (lf_idx, pattern) in enumerate(self.patterns, len(self.terms)):
            match_counts = pc.count_substring_regex(texts, pattern).to_numpy()
            flat_indices.append(
                np.arange(len(texts)).repeat(match_counts) * n_features + feature_idx
            )
            hits[lf_idx] = hits[lf_idx] + match_counts
        fired = (
            n >= np.maximum(lf.min_hits, lf.min_share * words.counts)
            for lf, n in zip(self.voters, hits)
        )
        pairs, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
        text_idx, feature_idx = np.divmod(pairs, n_features)
        densities = np.log1p(
            _DENSITY_WORDS * counts / (words.counts[text_idx] + _DENSITY_WORDS)
        )
        return (
            sum(vote.astype(np.int64) << bit for bit, vote in enumerate(fired)),
            text_idx,
            feature_idx,
            densities,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        results = []
        for row_slice in byte_slices(texts, _SLICE_BYTES):
            votes, text_idx, feature_idx, densities = self.read(texts[row_slice])
            offsets = text_idx.searchsorted(np.arange(len(votes) + 1))
            lists = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (feature_idx.astype(np.int32), densities)
            )
            results.append(
                pa.StructArray.from_arrays(
                    [votes, *lists], ["votes", "indices", "values"]
                )
            )
        return pa.concat_arrays(results)


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by ``fit_toxicity``. Call it with an array of texts to score them."""

    label_model: LabelModel
    reader: FeatureExtractor
    coefficients: np.ndarray
    intercept: float

    @property
    def weights(self) -> dict[str, float]:
        """The classifier's weight for each term and pattern."""
        return dict(zip(self.reader.features, self.coefficients.tolist()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        _, indices, values = self.reader(texts).flatten()
        products = (
            self.coefficients[indices.flatten().to_numpy()]
            * values.flatten().to_numpy()
        )
        margins = self.intercept + np.bincount(
            pc.list_parent_indices(indices).to_numpy(), products, len(texts)
        )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))


def _fit_classifier(
    examples: DataFrame, n_features: int, scratch: ScratchSpace
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on sparse rows, each weighted ``belief`` as toxic and ``1 - belief`` as clean.

    Identical rows are aggregated first. An extra featureless, almost entirely clean row keeps the intercept finite.
    """
    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("label", "double")
        .add("weight", "double")
    )
    arrow_schema = to_arrow_schema(schema)

    def to_sparse_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            type_and_size = np.zeros(len(batch), np.int8), np.full(
                len(batch), n_features, np.int32
            )
            arrays = [*map(pa.array, type_and_size), batch["indices"], batch["values"]]
            vectors = pa.StructArray.from_arrays(
                arrays, [field.name for field in arrow_schema[0].type]
            )
            yield pa.record_batch(
                [vectors, batch["label"], batch["weight"]], arrow_schema.names
            ).cast(arrow_schema)

    spark = examples.sparkSession
    smoothing_row = spark.range(1).selectExpr(
        "array() AS indices", "array() AS values", "0.01D AS belief"
    )
    grouped = examples.unionByName(smoothing_row).groupBy("indices", "values")
    label_weights = grouped.agg(
        F.expr("map(1D, sum(belief), 0D, sum(1 - belief)) AS sides")
    )
    weighted = scratch.store(
        label_weights.selectExpr(
            "indices", "values", "explode(sides) AS (label, weight)"
        )
    )
    penalty = _L2_PENALTY / weighted.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=_SOLVER_STEPS,
    )
    model = estimator.fit(
        map_partitions(weighted.where("weight > 0"), to_sparse_vectors, schema)
    )
    return model.coefficients.toArray(), model.intercept


def _join_labels(
    docs: DataFrame, labels: DataFrame | None, scratch: ScratchSpace
) -> DataFrame:
    if labels is None:
        return docs.select("text", F.lit(None).cast("int").alias("label"))
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = scratch.store(
        valid_labels.groupBy("doc_id").agg(F.expr("max(int(boolean(toxic))) AS label"))
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(doc_labels), "doc_id", "left")
        .drop("doc_id")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a toxicity model from the LF votes on all ``docs``, without sampling.

    ``labels`` (``doc_id, toxic``) optionally provides ground truth for some documents. These anchor the label
    model, and up to ``max_terms`` terms in any language are mined from them to build additional LFs. With no
    labels, or labels of only one class, only ``lfs`` are used. Null labels are ignored, and a document with
    conflicting labels counts as toxic. Duplicate rows each count. Empty input gives a model that flags nothing.
    """
    with ScratchSpace() as scratch:
        labeled_df = _join_labels(docs, labels, scratch)
        extractor = FeatureExtractor(
            (*lfs, *build_mined_labeling_functions(mine_terms(labeled_df, max_terms)))
        )
        features_col = map_texts(
            docs.sparkSession,
            extractor,
            "votes bigint, indices array<int>, values array<double>",
        )
        features_df = scratch.store(
            labeled_df.select("label", features_col.alias("found")).select(
                "label", "found.*"
            )
        )
        label_model = fit_label_model(
            features_df, *zip(*((lf.name, lf.leaning) for lf in extractor.voters))
        )
        soft_label = F.coalesce(
            F.col("label").cast("double"), label_model.posterior(F.col("votes"))
        )
        examples = features_df.select("indices", "values", soft_label.alias("belief"))
        return ToxicityModel(
            label_model,
            extractor,
            *_fit_classifier(examples, len(extractor.features), scratch),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed only from each row's full text, without a shuffle.

    Null and empty texts get the same low score as any text with no known term or pattern. Duplicate rows and rows
    with a null ID are scored like any other. Empty input gives empty output, and an existing column is overwritten.
    """
    return docs.withColumn("toxicity", map_texts(docs.sparkSession, model, "double"))
