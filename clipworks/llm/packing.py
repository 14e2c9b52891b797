"""Pack tokenized documents into training sequences using best-fit decreasing on a length histogram.

The packing plan depends only on the number of pieces of each length, so its size is bounded by the
sequence length rather than the corpus size. Pieces are assigned to slots by their rank within each length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clipworks.arrow import create_small_dataframe
from clipworks.functions.digests import row_hash
from clipworks.llm.scratch import store
from clipworks.llm.tables import read_tokenizer
from clipworks.llm.texts import StringCache, split_into_chunks, map_texts, pack_runs
from clipworks.operators.numbering import key_block, number_rows

_ID_BYTES = 4
# If a tokenizer encodes this text identically whole and in chunks, it is safe to split its input before whitespace.
_PROBE_TEXT = "It's  a test,\n\n of 12 345 SPACES\t and new\nlines in New York . "


class _Encoder:
    """Encode texts as little-endian uint32 token ids, caching the encoding of repeated words."""

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        self._memo = StringCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A Spark task gets one core, but the library would start one thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    @cached_property
    def _works_in_chunks(self) -> bool:
        special_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])])
        chunks = split_into_chunks(probe)
        return (
            self._encode(chunks.distinct).take(chunks.codes).flatten()
            == self._encode(probe).flatten()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._works_in_chunks:
            chunks = split_into_chunks(texts)
            token_ids = self._memo.get(chunks.distinct, self._encode).take(chunks.codes)
            bounds = chunks.bounds
        else:
            token_ids = self._encode(texts)
            bounds = np.arange(len(texts) + 1)
        return pack_runs(
            token_ids.values.to_numpy().astype("<u4", copy=False),
            token_ids.offsets.to_numpy()[bounds],
        )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split those longer than ``capacity`` into pieces.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 token ids.
    A null or empty text yields one piece containing only the end token. Duplicate rows and rows with
    a null id each produce their own pieces. Other columns are ignored.
    """
    token_ids = map_texts(
        docs.sparkSession, _Encoder(read_tokenizer(tokenizer)), "binary"
    )
    tokenized = docs.select(
        "doc_id",
        F.concat(token_ids, F.lit(end_id.to_bytes(_ID_BYTES, "little"))).alias("ids"),
    )
    stride = capacity * _ID_BYTES
    starts = F.sequence(F.lit(1), F.octet_length("ids"), F.lit(stride))
    pieces = F.transform(starts, lambda start: F.substring("ids", start, F.lit(stride)))
    return tokenized.select(
        "doc_id", F.posexplode(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / _ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


class SlotAllocation(NamedTuple):
    """Slots for ``n_slots`` pieces of the same length, starting at rank ``first_rank``.

    The slots span consecutive sequences from ``first_sequence``, with ``per_sequence`` in each from ``first_offset``.
    """

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[SlotAllocation]:
    """Yield the slot allocations of a best-fit decreasing packing of the length histogram.

    The result matches packing one piece at a time, but each step fills a run: a range of sequences with
    the same layout. The run with the least free space that fits a length takes as many pieces as it can,
    so each length splits at most one run, and there are at most two runs per length.
    """
    runs = [(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        rank = 0
        while n_remaining := histogram[length] - rank:
            free_space, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            yield SlotAllocation(
                length,
                rank,
                n_filled * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            rank += n_filled * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_filled))
            if n_filled < n_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )


def assign_to_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ordered by row
    hash, so the result is independent of input partitioning and order, and ranking a skewed length is
    spread across many tasks. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    hashed = store(
        unassigned.select(
            F.struct("*").alias("piece"), "length", row_hash(unassigned).alias("draw")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    spark = pieces.sparkSession
    allocations = [
        allocation._asdict() for allocation in plan_best_fit(histogram, capacity)
    ]
    plan = create_small_dataframe(
        spark,
        allocations,
        ", ".join(f"{name} bigint" for name in SlotAllocation._fields),
    )
    n_blocks = max(
        spark.sparkContext.defaultParallelism * 4,
        max(histogram.values(), default=0) >> 16,
    )
    block = key_block("draw", 64 - n_blocks.bit_length())
    ranked = number_rows(hashed, "rank", ["draw"], within=["length"], block=block)
    slot = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(plan), "length").filter(
        (slot >= 0) & (slot < F.col("n_slots"))
    )
    return assigned.select(
        "piece.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(assigned: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        assigned.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.expr("parts.doc_id doc_ids"),
            F.expr("parts.offset offsets"),
        )
    )
