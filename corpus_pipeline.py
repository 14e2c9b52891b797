"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.llm import decontamination, jaccard, language, packing, personal_data
from clipworks.llm.stages import run_stages
from clipworks.llm.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so they cannot collide with columns added by an operator."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents and drop texts that do not clearly match any of them.

    Each text is scored against the other texts, so junk and foreign scripts are dropped even if labelled.
    Null texts and texts without letters are dropped. A missing label does not cause a drop; if no document
    is labelled, there is no training data and every text containing a letter is kept.
    """
    return language.drop_language_outliers(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of duplicate texts, duplicate rows and near-duplicates.

    Null and empty texts are always kept. A row with a null ID is kept only if all IDs in its cluster are null.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Each row is checked on its own full text, even if its ID is null or duplicated.
    """
    overlaps_df = decontamination.mark_overlaps(
        _with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return overlaps_df.filter("n_hit = 0").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``. No rows are dropped.

    Anything matching an address, card or phone number pattern is masked, even a version string like 1.2.3.4.
    A null text stays null and gets a null ``n_chars``. Duplicate rows and rows with a null ID are also masked.
    """
    return personal_data.mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and apply best-fit packing, returning one row per training sequence.

    A null or empty text yields only the EOS token, and long texts are chunked. Duplicate rows are each packed.
    """
    chunks_df = packing.tokenize_and_chunk(docs, TOKENIZER, SEQUENCE_LENGTH)
    return packing.assemble_sequences(
        packing.assign_to_sequences(chunks_df, SEQUENCE_LENGTH)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and publish the ``sequences`` table to ``output``.

    Each intermediate result is written to Parquet and deleted once the next stage completes. Rerunning an
    interrupted job with the same ``output`` and unchanged input resumes after the last completed stage.
    """
    return run_stages(
        spark, STAGES, sf_dir, ["documents", "benchmark"], output, "sequences"
    )
