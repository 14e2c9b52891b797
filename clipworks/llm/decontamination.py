"""Detect benchmark passages in training documents by winnowing, using only built-in Spark functions.

Winnowing keeps the minimum hash in each sliding window of k-grams. Two texts that share a passage
covering one such window therefore keep the same fingerprint at the same offset in that passage, even
though most k-grams are dropped. Fingerprints are joined, matches are extended to full benchmark
windows, and those candidates are verified word for word, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipworks.llm.expressions import let, row_identity
from clipworks.llm.scratch import (
    BROADCAST_LIMIT_BYTES,
    ScratchSpace,
    broadcast_if_small,
    store,
)

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_POSITION_MASK = (1 << 31) - 1


def _tokenize_words() -> Column:
    normalized = F.translate(
        "text", ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")


def _count_words() -> Column:
    """Count words by regex, which is cheaper than splitting.

    Separators are listed individually because Java matches those by table lookup but checks ranges sequentially.
    """
    word_pattern = (
        "[^" + "".join(f"\\x{ord(character):02x}" for character in _SEPARATORS) + "]+"
    )
    return F.coalesce(F.regexp_count("text", F.lit(word_pattern)), F.lit(0))


def _window_starts(values: Column, width: int | Column) -> Column:
    """Return the first element of each sliding window of ``width`` values."""
    return F.slice(values, 1, F.greatest(F.size(values) - width + 1, F.lit(0)))


def _map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` values."""
    offsets = range(1, width)
    return F.transform(
        _window_starts(values, width),
        lambda first, i: combine(first, *(F.get(values, i + k) for k in offsets)),
    )


def winnow(words: Column, gram_size: int, guarantee: int) -> Column:
    """Return ``position, fingerprint`` structs, with at least one in any ``guarantee`` consecutive words."""
    gram_size = min(gram_size, guarantee)
    window_size = guarantee - gram_size + 1

    def sliding_min(packed_hashes: Column) -> Column:
        return (
            _map_sliding_windows(packed_hashes, window_size, F.least)
            if window_size > 1
            else packed_hashes
        )

    def select_fingerprints(hashes: Column) -> Column:
        # Pack the position into the low bits so that each minimum carries its index and the leftmost wins ties.
        packed_hashes = F.transform(
            hashes, lambda value, i: value.bitwiseAND(~_POSITION_MASK) + i
        )
        minima = F.array_distinct(let(packed_hashes, sliding_min))
        positions = F.transform(
            minima, lambda value: value.bitwiseAND(_POSITION_MASK).cast("int")
        )
        return F.transform(
            positions,
            lambda i: F.struct(
                i.alias("position"), F.get(hashes, i).alias("fingerprint")
            ),
        )

    return let(_map_sliding_windows(words, gram_size, F.xxhash64), select_fingerprints)


def benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct window as a ``passage``, with the sorted ``item_ids`` that contain it.

    Each occurrence in a document then joins to one row, even if many items share an instruction or template.
    """

    def extract_passages(words: Column) -> Column:
        starts = _window_starts(words, F.least(F.size(words), F.lit(window_size)))
        return F.transform(
            starts, lambda _, i: F.array_join(F.slice(words, i + 1, window_size), " ")
        )

    windows = benchmark.select(
        "item_id", F.explode(let(_tokenize_words(), extract_passages)).alias("passage")
    )
    return windows.groupBy("passage").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _merge_into_spans(occurrences: Column) -> Column:
    """Merge overlapping or adjacent ``occurrences`` into word spans with a ``start`` and an exclusive ``end``."""

    def to_spans(positions: Column) -> Column:
        span_starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        span_ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            span_starts,
            span_ends,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    covered_positions = F.flatten(
        F.transform(
            occurrences,
            lambda span: F.sequence(span.start, span.start + span.length - 1),
        )
    )
    return let(F.sort_array(F.array_distinct(covered_positions)), to_spans)


def _find_candidates(
    texts: DataFrame,
    windows: DataFrame,
    window_size: int,
    gram_size: int,
    broadcast_limit: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the candidate benchmark window locations (``places``) for each document with a fingerprint match."""
    # Short items need smaller winnowing windows. Round their lengths down to powers of two to limit the number of passes.
    length = F.size("words")
    rounded_length = F.when(length == window_size, window_size).otherwise(
        F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    )
    passages = windows.select(F.split("passage", " ").alias("words")).withColumn(
        "guarantee", rounded_length
    )
    guarantees = sorted(
        row.guarantee for row in passages.select("guarantee").distinct().collect()
    ) or [window_size]

    first_fingerprint = F.coalesce(
        *(
            F.when(F.col("guarantee") == n, winnow(F.col("words"), gram_size, n)[0])
            for n in guarantees
        )
    )
    anchors = passages.select(first_fingerprint.alias("first"), length.alias("length"))
    anchors = anchors.select(
        "first.fingerprint", F.col("first.position").alias("lead"), "length"
    ).distinct()
    anchors = broadcast_if_small(scratch.store(anchors), broadcast_limit)
    fingerprints = let(
        _tokenize_words(),
        lambda words: F.concat(*(winnow(words, gram_size, n) for n in guarantees)),
    )
    matches = texts.select("key", F.inline(fingerprints)).join(anchors, "fingerprint")
    candidates = matches.withColumn("start", F.col("position") - F.col("lead")).filter(
        "start >= 0"
    )
    return candidates.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("places")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for each document with a candidate that exactly matches a benchmark window."""

    def extract_passages(words: Column) -> Column:
        in_bounds = F.filter(
            "places", lambda span: span.start + span.length <= F.size(words)
        )
        return F.transform(
            in_bounds,
            lambda span: span.withField(
                "passage",
                F.array_join(F.slice(words, span.start + 1, span.length), " "),
            ),
        )

    passages = texts.join(candidates, "key").select(
        "key", F.inline(let(_tokenize_words(), extract_passages))
    )
    occurrences = passages.join(windows, "passage")
    return occurrences.groupBy("key").agg(
        _merge_into_spans(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )


def mark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    gram_size: int = 5,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Annotate each document in ``docs`` with its overlap with the ``benchmark`` items (``item_id, text``).

    A window is ``window_size`` consecutive words of an item, or the entire item if it is shorter. Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Adds ``n_words``,
    ``n_hit`` (words covered by a matching window), their ``spans`` as word positions, and the sorted
    ``item_ids``, replacing any existing columns with these names. ``gram_size``, the number of words
    per fingerprint, affects only performance.

    Null and empty texts have no words in either input. Each document row is evaluated on its own full
    text, even if its id is null or duplicated. Item ids are deduplicated; an item with a null id still
    matches but is omitted from ``item_ids``. An empty benchmark produces no matches.
    """
    texts = docs.select(row_identity().alias("key"), "text")
    with ScratchSpace() as scratch:
        windows = scratch.store(benchmark_windows(benchmark, window_size))
        candidates = scratch.store(
            _find_candidates(
                texts, windows, window_size, gram_size, broadcast_limit, scratch
            )
        )
        overlaps = store(
            _verify_candidates(
                texts,
                broadcast_if_small(candidates, broadcast_limit),
                broadcast_if_small(windows, broadcast_limit),
            )
        )
    keyed_docs = docs.drop("n_words", "n_hit", "spans", "item_ids").select(
        F.struct("*").alias("row"),
        row_identity().alias("key"),
        _count_words().alias("n_words"),
    )
    spans = F.coalesce("spans", F.array())
    return keyed_docs.join(
        broadcast_if_small(overlaps, broadcast_limit), "key", "left"
    ).select(
        "row.*",
        F.col("n_words").cast("bigint"),
        F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
