"""A Bloom filter of bounded size, built and probed with built-in Spark functions.

It pre-filters large rows before a shuffle when the key set is too big to broadcast. All bits of a key lie
in one 64-bit word (Putze et al., 2007), and the words are broadcast as a table of pages.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 128 << 20
# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 16

_PAGE_WORDS = 512
_MAX_HASHES = 6


def _hash_to_word_and_mask(
    key: Column, n_words: int, n_hashes: int
) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask within that word."""
    bit_hash = F.xxhash64(F.lit("bits"), key)
    positions = (
        F.shiftright(bit_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(n_hashes)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return F.pmod(F.xxhash64(key), F.lit(n_words)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def apply_bloom_filter(
    df: DataFrame,
    build_side: DataFrame,
    key: str,
    n_keys: int,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``build_side``, which has about ``n_keys`` keys, without shuffling ``df``.

    The filter is capped at ``max_bytes``, with a minimum of one page. Hitting the cap raises the false
    positive rate but never causes false negatives.
    """
    n_pages = max(
        1,
        min(
            math.ceil(n_keys * BITS_PER_KEY / 64 / _PAGE_WORDS),
            max_bytes // (8 * _PAGE_WORDS),
        ),
    )
    n_words = n_pages * _PAGE_WORDS
    n_hashes = min(
        _MAX_HASHES, max(1, round(math.log(2) * 64 * n_words / max(n_keys, 1)))
    )
    word, mask = _hash_to_word_and_mask(
        F.col(key).cast(df.schema[key].dataType), n_words, n_hashes
    )

    zero_words = df.sparkSession.range(n_words).selectExpr("id AS word", "0L AS bits")
    words = (
        zero_words.union(build_side.select(word, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    pages = words.groupBy(F.expr(f"word div {_PAGE_WORDS} AS _page"))
    pages = pages.agg(
        F.expr("sort_array(collect_list(struct(word, bits))).bits AS _words")
    )
    might_contain = (
        F.get("_words", (word % _PAGE_WORDS).cast("int")).bitwiseAND(mask) == mask
    )
    return df.join(
        F.broadcast(pages),
        (F.floor(word / _PAGE_WORDS) == F.col("_page")) & might_contain,
        "left_semi",
    )
