"""Predefined reports over the tables in a corpus directory.

Each report applies one operator to a whole table. Large outputs such as spans and token ids are
reduced to counts and checksums, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.llm import (
    backoff,
    decontamination,
    jaccard,
    language,
    licenses,
    packing,
    personal_data,
    sharding,
)
from clipworks.llm.conversation_reports import prefix_report, structure_report
from clipworks.llm.prefix_trie import build_trie
from clipworks.llm.repair import repair_conversations, repaired_turns
from clipworks.llm.scratch import ScratchSpace, store, materialize_and_clean_up
from clipworks.llm.tables import read_documents, read_table
from clipworks.llm.token_counts import count_tokens
from clipworks.llm.toxicity import fit_toxicity, score_toxicity
from clipworks.llm.toxicity_models import load_model, save_model
from clipworks.llm.vector_search import build_index, quantize, search

# Phrases that explicitly name a license. The license report includes their count and word positions.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, the positions of its base notices, and the resulting terms."""
    scanned = licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "license.*"
    )
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("bigint").alias("n_base"),
        F.array_min(base_notices.word).alias("first_word"),
        F.array_max(base_notices.word).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_notices.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and holding out the rest."""
    documents = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    with ScratchSpace() as scratch:
        model = language.fit_languages(documents.filter(~is_held_out), scratch=scratch)
        predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.expr("language.lang lang_pred"),
        "language.score",
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity of five-word shingles."""
    components = jaccard.similarity_components(
        read_documents(spark, data_dir), threshold=threshold
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and the matched benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    overlaps = decontamination.mark_overlaps(
        read_documents(spark, data_dir), benchmark, window
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def backoff_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document with a leave-one-out Stupid Backoff n-gram model of the corpus."""
    scored = backoff.score_documents(read_documents(spark, data_dir), order=order)
    n_unknown, n_full_order = (F.col("n_matched")[n] for n in (0, order))
    match_counts = n_unknown.alias("n_unknown"), n_full_order.alias("n_full_order")
    return scored.select("doc_id", "n_words", *match_counts, "log_score", "perplexity")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose id is a multiple of ``every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return search(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % every == 0),
        k,
        skip_own_id=True,
    )


def _format_spans_by_kind(spans: Column) -> Column:
    kinds = F.lit(list(personal_data.PII_KINDS))
    with_sort_keys = F.transform(
        spans,
        lambda span: F.struct(F.array_position(kinds, span.kind), span.alias("span")),
    )
    return F.array_join(
        F.transform(
            F.sort_array(with_sort_keys).span,
            lambda x: F.concat_ws(":", x.kind, x.start, x.end),
        ),
        ",",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, and count the base recognizers' email, IP, card and phone matches."""
    scanned = personal_data.find_personal_data(read_documents(spark, data_dir))
    base_spans = F.filter("spans", lambda span: span.base)
    counts = (
        (F.size(base_spans) - F.size(F.array_remove(base_spans.kind, kind)))
        .cast("bigint")
        .alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    )
    digest = F.sha2(_format_spans_by_kind(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, _format_spans_by_kind(F.col("spans")).alias("spans")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more tokens than ``limit``."""
    counted = count_tokens(read_documents(spark, data_dir), tokenizer)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        F.expr(f"n_tokens > {limit} AS over_limit"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 16, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot using a uniform shuffle, with shards balanced by row count."""
    documents = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("bigint") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    # Always null here: only key-based sharding defines a row's shard after one more shard is added.
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    columns = (
        "doc_id",
        size,
        checksum,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )
    return materialize_and_clean_up(
        spark,
        lambda: sharding.shuffle_into_shards(documents, n_shards, seed).select(
            *columns
        ),
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    capacity: int = 4096,
) -> DataFrame:
    """Pack all documents into training sequences by best fit, and return each piece's sequence and offset."""
    pieces = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer, capacity
    )
    plan = materialize_and_clean_up(
        spark,
        lambda: packing.assign_to_sequences(pieces, capacity).withColumn(
            "ids", F.crc32("ids")
        ),
    )
    return plan.withColumnRenamed("ids", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a fifth of them."""
    documents = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = score_toxicity(
        documents,
        fit_toxicity(
            documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
        ),
    )
    prediction_columns = F.col("toxicity").alias("score"), F.expr(
        "int(toxicity >= 0.5) AS predicted"
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), *prediction_columns)


def train_toxicity_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a toxicity model on all documents and labels, save it, and return each voter's estimated reliability."""
    model = fit_toxicity(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return save_model(spark, model, output).table("voters")


def drop_toxic(
    spark: SparkSession, data_dir: str, model_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that a saved toxicity model scores below ``threshold``, preserving all columns."""
    documents = read_documents(spark, data_dir).select(
        "text", F.struct("*").alias("document")
    )
    scored = score_toxicity(documents, load_model(spark, model_dir))
    return scored.filter(F.col("toxicity") < threshold).select("document.*")


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix with its conversation count and the savings from caching it."""
    return prefix_report(read_table(spark, data_dir, "conversations"))


def prefix_groups(spark: SparkSession, data_dir: str, min_convs: int = 2) -> DataFrame:
    """Return each conversation's longest prefix shared by at least ``min_convs`` conversations, as a batching key."""
    with ScratchSpace() as scratch:
        return store(
            build_trie(
                read_table(spark, data_dir, "conversations"), scratch
            ).deepest_shared(min_convs)
        )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's structural errors and the minimum-cost edits that make its roles alternate."""
    return structure_report(read_table(spark, data_dir, "conversations"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum-cost repair to each conversation, and return its turns with their edits and original numbers."""
    with ScratchSpace() as scratch:
        return store(
            repaired_turns(
                repair_conversations(
                    read_table(spark, data_dir, "conversations"), scratch
                )
            )
        )
