"""Hash-partitioned word n-gram count tables, and joins between them and the n-grams of documents.

A corpus has about as many distinct long n-grams as words, so one Spark row per n-gram would be many
times larger than the text. The data is therefore packed: documents are grouped into blocks of a few megabytes,
and one row holds, as sorted arrays, all distinct n-grams of a block that fall in one hash shard. This
also acts as a map-side combine that limits skew: even a hot n-gram is shuffled only once per block.

The numbers of blocks and shards both grow with the corpus, so in a large corpus a block does not send a row to
every shard. Instead the shuffle runs in *stages*: a group of blocks (a ``team``) aggregates its part of a coarse
shard and repartitions it into finer shards as if it were one block. Totals return along the same path. No group
then receives or sends much more than ``FAN_IN`` rows, or holds much more than one block's n-grams.

Words are split on ASCII whitespace, with A-Z lowercased. An n-gram is identified by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import map_partitions, slices
from clipworks.llm.texts import (
    byte_slices,
    hash_strings,
    pack_runs,
    segment_sums,
    utf8_bytes,
    prepare_text_column,
)

# 2 ** 64 divided by the golden ratio. Multiplying by it spreads small differences over all bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FAN_IN = 1024
_WORDS_PER_SHARD = 1 << 19
_EXPLODED_SCHEMA = "shard bigint, block bigint, grams binary, counts binary"
_TOTALS_SCHEMA = "shard bigint, block bigint, totals binary"


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Pack documents into blocks of hashed words. Materialize the result: block IDs are stable only once written."""

    def pack_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        # Group the codes' bytes by position (byte stream split) so that the high bytes compress well.
        byte_planes = codes[is_word].view(np.uint8).reshape(-1, 4).T.tobytes()
        columns = {
            "doc_ids": pa.ListArray.from_arrays([0, len(texts)], doc_ids),
            "lengths": [segment_sums(is_word, tokens.offsets.to_numpy()).tobytes()],
            "vocabulary": [hash_strings(encoded.dictionary).tobytes()],
            "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
            "n_words": [len(byte_planes) // 4],
        }
        return pa.RecordBatch.from_pydict(columns)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in byte_slices(batch["text"]):
                yield pack_block(batch["doc_id"][row_slice], batch["text"][row_slice])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, lengths binary, vocabulary binary, codes binary, n_words bigint"
    blocks = map_partitions(
        docs.select("doc_id", prepare_text_column(docs.sparkSession)),
        pack_partition,
        schema,
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode all rows of a binary column into one flat array of ``dtype``, in row order."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.require(utf8_bytes(array)[0].view(dtype), requirements="A")


class WordBlock:
    """One decoded row of ``build_word_blocks``. Per-word arrays are concatenated in document order."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = unpack(row["lengths"], np.int64)
        self.starts = self.lengths.cumsum() - self.lengths
        byte_planes = np.frombuffer(
            pa.decompress(row["codes"][0].as_buffer(), 4 * self.lengths.sum(), "zstd"),
            np.uint8,
        )
        self.words = unpack(row["vocabulary"], np.uint64)[
            byte_planes.reshape(4, -1).T.copy().view(np.int32).ravel()
        ]

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def positions(self) -> np.ndarray:
        return np.arange(len(self.words)) - self.starts[self.owners]

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word. N-grams are truncated at the start of a document."""
        hashes = self.words
        for _ in range(n - 1):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[self.starts[self.lengths > 0]] = 0
            prefix_hashes ^= prefix_hashes >> 32
            prefix_hashes *= HASH_MULTIPLIER
            prefix_hashes ^= prefix_hashes >> 29
            hashes = prefix_hashes + self.words
        return hashes


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    return np.flatnonzero(
        np.concatenate(
            [
                np.ones(min(len(sorted_values), 1), bool),
                sorted_values[1:] != sorted_values[:-1],
            ]
        )
    )


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them.

    Sorting values is several times faster than argsort, so the indices are packed into the low bits.
    A second, cheap sort then only has to reorder the rare hashes that agree in all other bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    presorted = hashes[order]
    fixup_order = presorted.argsort(kind="stable")
    starts = run_starts(presorted[fixup_order])
    codes = np.empty(len(hashes), np.int32)
    codes[order[fixup_order]] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(hashes))
    )
    return presorted[fixup_order[starts]], codes


class ShuffleStage(NamedTuple):
    """One shuffle into ``n_shards`` times ``n_teams`` groups. The final stage has a single team."""

    n_shards: int
    n_teams: int


def plan_shuffle_stages(*tables: DataFrame) -> list[ShuffleStage]:
    """Plan the shuffles from stored word blocks to enough hash shards that each fits in a task and all cores are used."""
    sizes = [blocks.agg(F.count("*"), F.sum("n_words")).first() for blocks in tables]
    n_blocks, n_words = (sum(filter(None, column)) for column in zip(*sizes))
    n_shards = max(
        n_words // _WORDS_PER_SHARD,
        4 * tables[0].sparkSession.sparkContext.defaultParallelism,
    )
    n_intermediate = max(math.ceil(math.log(max(n_blocks, 1), FAN_IN)) - 1, 0)
    fan_out = math.ceil(n_blocks ** (1 / (n_intermediate + 1)))
    intermediate_stages = [
        ShuffleStage(fan_out**n, fan_out ** (n_intermediate + 1 - n))
        for n in range(1, n_intermediate + 1)
    ]
    return [
        *intermediate_stages,
        ShuffleStage(
            math.ceil(n_shards / fan_out**n_intermediate) * fan_out**n_intermediate, 1
        ),
    ]


def _partition_by_shard(
    grams: np.ndarray, counts: np.ndarray, n_shards: int, source_id: pa.Scalar
) -> pa.RecordBatch:
    shards = ((grams >> 32) * n_shards >> 32).astype(np.int64)
    bounds = np.append(run_starts(shards), len(grams))
    keys = {
        "shard": shards[bounds[:-1]],
        "block": pa.repeat(source_id, len(bounds) - 1),
    }
    return pa.RecordBatch.from_pydict(
        keys | {"grams": pack_runs(grams, bounds), "counts": pack_runs(counts, bounds)}
    )


def _merge_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their summed counts. Block counts are 32-bit and team counts 64-bit."""
    grams, codes = factorize(unpack(partial_counts["grams"], np.uint64))
    is_64_bit = len(unpack(partial_counts["counts"], np.uint8)) == 8 * len(codes)
    return grams, np.bincount(
        codes, unpack(partial_counts["counts"], np.int64 if is_64_bit else np.uint32)
    ).astype(np.int64)


def _combine_and_reshard(stage_df: DataFrame, n_shards: int) -> DataFrame:
    def reshard_group(partial_counts: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _partition_by_shard(
                    *_merge_counts(partial_counts), n_shards, partial_counts["team"][0]
                )
            ]
        )

    return stage_df.groupBy("shard", "team").applyInArrow(
        reshard_group, _EXPLODED_SCHEMA
    )


def explode_ngrams(
    blocks: DataFrame,
    ngram_fn: Callable[[WordBlock], np.ndarray],
    stages: list[ShuffleStage],
) -> list[DataFrame]:
    """Return a ``shard, block, grams, counts`` DataFrame per stage, with the distinct ``ngram_fn`` values and their counts.

    ``block`` is the source ID, which is a team after the first stage. All but the last also have the destination ``team``.
    """

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in slices(batches, 1):
            grams, counts = np.unique(ngram_fn(WordBlock(row)), return_counts=True)
            yield _partition_by_shard(
                grams, counts.astype(np.uint32), stages[0].n_shards, row["block"][0]
            )

    counts_df = map_partitions(blocks, count_block_ngrams, _EXPLODED_SCHEMA)
    source_key = F.xxhash64("block")
    stage_dfs = []
    for stage, next_stage in zip(stages, stages[1:]):
        stage_dfs.append(
            counts_df.withColumn(
                "team", F.pmod(source_key, F.lit(stage.n_teams))
            ).repartition("shard", "team")
        )
        counts_df = _combine_and_reshard(stage_dfs[-1], next_stage.n_shards)
        source_key = F.col("block")
    return [*stage_dfs, counts_df.repartition("shard")]


def build_count_table(exploded: DataFrame, min_count: int = 1) -> DataFrame:
    """Return ``shard, grams, totals`` for every n-gram that occurs at least ``min_count`` times in the corpus."""

    def aggregate_shard(partial_counts: pa.Table) -> pa.Table:
        grams, totals = _merge_counts(partial_counts)
        is_frequent = totals >= min_count
        packed = {
            "grams": [grams[is_frequent].tobytes()],
            "totals": [totals[is_frequent].tobytes()],
        }
        return pa.table({"shard": partial_counts["shard"][:1]} | packed)

    return exploded.groupBy("shard").applyInArrow(
        aggregate_shard, "shard bigint, grams binary, totals binary"
    )


def _build_totals_table(queries: pa.Table, totals: np.ndarray) -> pa.Table:
    bounds = utf8_bytes(queries["grams"].combine_chunks())[1] // 8
    return queries.select(["shard", "block"]).append_column(
        "totals", pack_runs(totals, bounds)
    )


def join_totals(exploded: DataFrame, table: DataFrame) -> DataFrame:
    """Left join exploded n-grams to a count table, returning ``shard, block, totals`` with 0 for unmatched n-grams.

    Totals are in the same order as the n-grams, so the n-grams themselves need not be shuffled back.
    """

    def merge_join(queries: pa.Table, shard_counts: pa.Table) -> pa.Table:
        query_grams = unpack(queries["grams"], np.uint64)
        grams = unpack(shard_counts["grams"], np.uint64)
        indices = grams.searchsorted(query_grams)
        is_found = np.append(grams, np.uint64(0))[indices] == query_grams
        return _build_totals_table(
            queries,
            np.append(unpack(shard_counts["totals"], np.int64), 0)[indices] * is_found,
        )

    cogrouped = exploded.groupBy("shard").cogroup(table.groupBy("shard"))
    return cogrouped.applyInArrow(merge_join, _TOTALS_SCHEMA)


def compute_corpus_totals(
    blocks: DataFrame,
    corpus_blocks: DataFrame,
    ngram_fn: Callable[[WordBlock], np.ndarray],
    stages: list[ShuffleStage],
    min_count: int,
) -> DataFrame:
    """Look up the n-grams of ``blocks`` in the count table of ``corpus_blocks``, in the format of ``join_totals``."""

    def scatter_totals(queries: pa.Table, results: pa.Table) -> pa.Table:
        team_totals = unpack(results.sort_by("finer")["totals"], np.int64)
        return _build_totals_table(
            queries, team_totals[factorize(unpack(queries["grams"], np.uint64))[1]]
        )

    *intermediate_dfs, exploded = explode_ngrams(blocks, ngram_fn, stages)
    corpus_ngrams = (
        exploded
        if corpus_blocks is blocks
        else explode_ngrams(corpus_blocks, ngram_fn, stages)[-1]
    )
    totals = join_totals(exploded, build_count_table(corpus_ngrams, min_count))
    for stage_df, stage, next_stage in reversed(
        list(zip(intermediate_dfs, stages, stages[1:]))
    ):
        parent_shard_expr = (
            f"shard div {next_stage.n_shards // stage.n_shards} AS shard"
        )
        grouped_totals = totals.selectExpr(
            parent_shard_expr, "block AS team", "shard AS finer", "totals"
        ).groupBy("shard", "team")
        totals = (
            stage_df.groupBy("shard", "team")
            .cogroup(grouped_totals)
            .applyInArrow(scatter_totals, _TOTALS_SCHEMA)
        )
    return totals


def map_with_totals(
    blocks: DataFrame,
    totals: DataFrame,
    func: Callable[[WordBlock, pa.Table], dict[str, object]],
    adds: str,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and the columns computed by ``func``, whose DDL schema is ``adds``.

    ``func`` receives a block and its rows of ``totals`` in shard order, which matches the order of its distinct n-grams.
    """

    def process_block(row: pa.Table, block_totals: pa.Table) -> pa.Table:
        block = WordBlock(row)
        return pa.table(
            {"doc_id": block.doc_ids} | func(block, block_totals.sort_by("shard"))
        )

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(process_block, f"doc_id {id_type}, {adds}")
    )
