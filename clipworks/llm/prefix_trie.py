"""Build a trie of conversation prefixes to measure how much computation prefix caching would save on a chat corpus.

Conversations are sorted as strings of turn digests. Those sharing a prefix of d turns then form a
contiguous interval in which adjacent entries have a longest common prefix (LCP) of at least d.
The bounds of each interval are found independently, by binary search in a sparse table of LCP minima.

Two kinds of partitioning bound the work per task. The sorted entries are split into *blocks*, and
intervals that cross a block boundary are merged afterwards. Long conversations are split into *bands*
of turns, and each band's sort key is prefixed with a hash of all preceding turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipworks.arrow import create_small_dataframe
from clipworks.llm.conversations import (
    MAX_TURNS_PER_CHUNK,
    chunk_conversations,
    normalize_turns,
)
from clipworks.llm.scratch import ScratchSpace
from clipworks.llm.texts import utf8_bytes
from clipworks.operators.joins import join_lookup

_DIGEST_BYTES = 16
_RANKS_AT_ONCE = 4096
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_FRAGMENT_SCHEMA = (
    "name binary, parent_name binary, is_node boolean, depth bigint, conv_id bigint, parent_conv_id bigint, "
    f"first_rank bigint, n_chars bigint, {', '.join(f'{name} bigint' for name in _SUM_COLUMNS)}, ends array<bigint>"
)


class SparseTable:
    """Constant-time range minimum queries. Level k stores the minimum of the ``2 ** k`` values starting at each index."""

    def __init__(self, values: np.ndarray):
        self._levels = np.tile(values, (max(len(values).bit_length(), 1), 1))
        for k in range(1, len(self._levels)):
            half = 1 << (k - 1)
            np.minimum(
                self._levels[k - 1, :-half],
                self._levels[k - 1, half:],
                out=self._levels[k, :-half],
            )

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[first, last]``."""
        k = np.frexp(last - first + 1)[1] - 1
        return np.minimum(self._levels[k, first], self._levels[k, last + 1 - (1 << k)])

    def reach(
        self, start: np.ndarray, threshold: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the farthest position reachable from each ``start`` without crossing a value below ``threshold``.

        Positions index the gaps between values. ``direction`` is 1 to search right or -1 to search left.
        """
        position = start.copy()
        size = self._levels.shape[1]
        for k in reversed(range(size.bit_length())):
            target = position + direction * (1 << k)
            meets_threshold = (
                self._levels[k].take(np.minimum(position, target), mode="clip")
                >= threshold
            )
            position = np.where(
                meets_threshold & (target >= 0) & (target <= size), target, position
            )
        return position


def _run_ids_and_offsets(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset within that run, for consecutive runs of the given lengths."""
    run_ids = np.arange(len(lengths)).repeat(lengths)
    return run_ids, np.arange(len(run_ids)) - (lengths.cumsum() - lengths)[run_ids]


def _adjacent_lcps(keys: pa.Array) -> np.ndarray:
    """Return the LCP, in turns, of each key and the next, or -1 if their leading prefix hashes differ."""
    data, offsets = utf8_bytes(keys)
    digests = data.view(f"V{_DIGEST_BYTES}")
    starts = offsets // _DIGEST_BYTES
    lengths = np.minimum(np.diff(starts)[:-1], np.diff(starts)[1:])
    pair_ids, positions = _run_ids_and_offsets(lengths)
    is_mismatch = (
        digests[starts[pair_ids] + positions]
        != digests[starts[pair_ids + 1] + positions]
    )
    np.minimum.at(lengths, pair_ids[is_mismatch], positions[is_mismatch])
    return lengths - 1


class _Block:
    """A contiguous range of sorted entries.

    ``lcp[i]`` is the LCP of entry i and its predecessor; the last value compares with the entry after the block.
    A *candidate* is any prefix of an entry, including the empty one. Candidates are ordered by entry, then depth.
    """

    def __init__(self, rows: pa.Table, band_turns: int):
        (sorted_batch,) = rows.sort_by("rank").combine_chunks().to_batches()
        is_own = sorted_batch["is_own"].to_numpy(zero_copy_only=False)
        start, n_entries = is_own.argmax(), is_own.sum()
        self.entries = sorted_batch.slice(start, n_entries)
        self.lcp = np.concatenate([[-1], _adjacent_lcps(sorted_batch["key"]), [-1]])[
            start : start + n_entries + 1
        ]
        self.n_turns = self.entries["sizes"].value_lengths().to_numpy().astype(np.int64)
        self.entry, self.depth = _run_ids_and_offsets(self.n_turns + 1)
        self.first_candidate = np.flatnonzero(self.depth == 0)
        self.last_chars = np.zeros_like(self.depth)
        self.last_chars[self.depth > 0] = self.entries["sizes"].flatten().to_numpy()
        self.chars = (
            self.last_chars.cumsum()
            - self.last_chars.cumsum()[self.first_candidate][self.entry]
        )
        self.shared_chars = self.chars[
            self.first_candidate + self.lcp[:-1].clip(0, band_turns)
        ]
        self.ends_here = (self.n_turns <= band_turns) & (
            (self.n_turns > 0) | (self["band"] == 0)
        )
        self.is_leaf = self.ends_here & (self.lcp[1:] < self.n_turns)

    def __getitem__(self, column: str) -> np.ndarray:
        return self.entries[column].to_numpy()


def _compute_subtree_contributions(band_turns: int, rows: pa.Table) -> pa.Table:
    """Compute each entry's contribution to the subtree totals of the nodes in its conversation's earlier bands."""
    block = _Block(rows, band_turns)
    contributions = {
        "leaves": block.is_leaf.astype(np.int64),
        "saved": block.shared_chars,
    }
    return pa.table(
        {"conv_id": block["conv_id"], "band": block["band"], **contributions}
    )


def _build_fragments(band_turns: int, rows: pa.Table) -> pa.Table:
    """Return one row per interval in a block. Intervals crossing a block boundary get a prefix hash as their merge key."""
    block = _Block(rows, band_turns)
    entry = block.entry
    depth = block.depth
    lcp = block.lcp
    conv_ids = block["conv_id"]
    lcp_table = SparseTable(lcp[1:-1])
    first, last = (lcp_table.reach(entry, depth, direction) for direction in (-1, 1))
    crosses_left = lcp[first] >= depth
    crosses_right = lcp[last + 1] >= depth
    min_conv_id = SparseTable(conv_ids).least(first, last)
    representative = block.first_candidate[first] + depth

    def range_sum(values: np.ndarray, start: np.ndarray = first) -> np.ndarray:
        prefix_sums = np.concatenate([[0], values.cumsum()])
        return prefix_sums[last + 1] - prefix_sums[start]

    # Every member except the first overall saves the characters shared with its predecessor, from this node's turn on.
    first_cache_hit = first + ~crosses_left
    saved_chars = range_sum(block.shared_chars, first_cache_hit) - (
        last + 1 - first_cache_hit
    ) * (block.chars - block.last_chars)
    children = np.flatnonzero(depth > lcp[entry].clip(0))
    terminal_nodes = representative[block.first_candidate + block.n_turns][
        block.ends_here
    ]
    selected = np.flatnonzero((first == entry) & (depth <= band_turns))
    parents = np.where(depth[selected] > 0, representative[selected - 1], -1)
    merge_keys = np.full(len(depth) + 1, None)
    for i in selected[(crosses_left | crosses_right)[selected]]:
        prefix = block.entries["key"][entry[i]].as_py()[
            : _DIGEST_BYTES * (depth[i] + 1)
        ]
        merge_keys[i] = hashlib.sha256(prefix).digest()[:_DIGEST_BYTES]
    columns = {
        "is_node": (depth > 0) | (block["band"][entry] == 0),
        "depth": block["band"][entry] * band_turns + depth,
        "conv_id": min_conv_id,
        "first_rank": block["rank"][first],
        "n_chars": block.last_chars,
        "n_convs": last + 1 - first,
        "n_children": np.bincount(representative[children - 1], minlength=len(depth)),
        "n_leaves": range_sum(block.is_leaf + block["leaves_below"]),
        "saved_chars": saved_chars + range_sum(block["saved_below"]),
    }
    ends_offsets = np.append(terminal_nodes.searchsorted(selected), len(terminal_nodes))
    return pa.table(
        {name: values[selected] for name, values in columns.items()}
        | {
            "name": pa.array(merge_keys[selected], pa.binary()),
            "parent_name": pa.array(merge_keys[parents], pa.binary()),
        }
        | {"parent_conv_id": pa.array(min_conv_id[parents], mask=parents < 0)}
        | {"ends": pa.ListArray.from_arrays(ends_offsets, conv_ids[block.ends_here])}
    )


def _build_entries(
    numbered: DataFrame, conv_ids: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return one row per conversation and band, with its sort ``key`` and the ``sizes`` of its turns.

    Each band includes the first turn of the next band, to distinguish the children of its deepest nodes. A full
    band is always followed by another, possibly empty, so that all members of its last node are grouped there.
    """
    band_expr = f"position div {band_turns}"
    explode_bands = f"explode(sequence(greatest(position - 1, 0) div {band_turns}, {band_expr})) AS band"
    banded = numbered.selectExpr(
        "conv_id", explode_bands, "struct(position, digest, size) AS fields"
    )
    if conv_ids is not None:
        placeholders = conv_ids.filter("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS band"
        )
        banded = banded.unionByName(placeholders, allowMissingColumns=True)
    grouped = banded.groupBy("conv_id", "band").agg(
        F.expr("sort_array(collect_list(fields)) AS turns")
    )
    band_digests = grouped.selectExpr(
        "conv_id",
        "band",
        "array_join(turns.digest, '') AS digests",
        "turns.size AS sizes",
    )
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    band_hash_expr = (
        f"sha2(band || left(digests, {2 * _DIGEST_BYTES * band_turns}), 256) AS h"
    )
    band_hashes = band_digests.filter(F.size("sizes") >= band_turns).selectExpr(
        "conv_id", "band", band_hash_expr
    )
    hash_halves = (
        F.bit_xor(F.conv(F.substring("h", pos, 15), 16, 10).cast("bigint")).over(
            running_window
        )
        for pos in (1, 16)
    )
    prefix_hash = F.concat(
        *(F.lpad(F.hex(half), _DIGEST_BYTES, "0") for half in hash_halves)
    )
    prefix_hashes = band_hashes.select(
        "conv_id", (F.col("band") + 1).alias("band"), prefix_hash.alias("lead")
    )
    first_bands = band_digests.filter("band = 0").withColumn(
        "lead", F.lit("00" * _DIGEST_BYTES)
    )
    all_bands = first_bands.unionByName(
        band_digests.filter("band > 0").join(
            prefix_hashes, ["conv_id", "band"], "right"
        )
    )
    return all_bands.selectExpr(
        "conv_id",
        "band",
        "unhex(concat_ws('', lead, digests)) key",
        "nvl(sizes, array()) sizes",
    )


def _rank_entries(entries: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, bool]:
    """Return the entries with a global ``rank`` by key and id, and whether any conversation has multiple bands."""
    sorted_entries = entries.repartitionByRange("key", "conv_id").sortWithinPartitions(
        "key", "conv_id"
    )
    stored = scratch.store(
        sorted_entries.selectExpr(
            "*", "spark_partition_id() part", "monotonically_increasing_id() place"
        )
    )
    partition_stats = stored.groupBy("part").agg(
        F.min("place"), F.count("*"), F.max("band")
    )
    offsets = []
    n_preceding = 0
    has_multiple_bands = False
    for partition_id, min_row_id, n_rows, max_band in sorted(partition_stats.collect()):
        offsets.append({"part": partition_id, "shift": n_preceding - min_row_id})
        n_preceding = n_preceding + n_rows
        has_multiple_bands = has_multiple_bands or max_band > 0
    with_offsets = stored.join(
        F.broadcast(
            create_small_dataframe(
                stored.sparkSession, offsets, "part int, shift bigint"
            )
        ),
        "part",
    )
    return (
        with_offsets.selectExpr(*entries.columns, "place + shift AS rank"),
        has_multiple_bands,
    )


def _map_blocks(
    ranked: DataFrame,
    block_size: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, including one overlapping entry from each adjacent block."""
    explode_blocks = f"explode(sequence(greatest(rank - 1, 0) div {block_size}, (rank + 1) div {block_size})) AS block"
    with_blocks = ranked.selectExpr("*", explode_blocks).selectExpr(
        "*", f"block = rank div {block_size} AS is_own"
    )
    return with_blocks.groupBy("block").applyInArrow(lambda rows: func(rows), schema)


def _add_deeper_band_totals(
    ranked: DataFrame, band_turns: int, block_size: int
) -> DataFrame:
    """Add to each entry the total leaves and saved characters that its conversation contributes in later bands."""
    schema = "conv_id bigint, band bigint, leaves bigint, saved bigint"
    contributions = _map_blocks(
        ranked.filter("band > 0"),
        block_size,
        partial(_compute_subtree_contributions, band_turns),
        schema,
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    suffix_sums = (
        F.sum(name).over(suffix_window).alias(f"{name}_below")
        for name in ("leaves", "saved")
    )
    deeper_totals = contributions.select("conv_id", "band", *suffix_sums).withColumn(
        "band", F.col("band") - 1
    )
    return ranked.join(deeper_totals, ["conv_id", "band"], "left").fillna(
        0, ["leaves_below", "saved_below"]
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie whose nodes are keyed by ``conv_id`` (smallest member id) and ``depth`` (number of turns).

    ``nodes`` also has ``parent_conv_id``, ``n_chars`` (length of the node's last turn), ``n_convs``, ``n_children``,
    and the subtree totals ``n_leaves`` and ``saved_chars`` (the sum of ``(n_convs - 1) * n_chars``).

    ``ends`` lists the ``conv_ids`` that end at each node in ascending order, in bounded chunks ordered by ``part``.
    A chunk flagged ``whole`` is the only one for its node.

    ``intervals`` stores each node's members as ``n_convs`` consecutive ranks starting at ``first_rank``, and
    ``order`` maps each ``rank`` to its ``member``.
    """

    nodes: DataFrame
    ends: DataFrame
    intervals: DataFrame
    order: DataFrame

    def members(self, min_convs: int = 1) -> DataFrame:
        """Return ``conv_id, depth, n_convs, member`` for nodes with at least ``min_convs`` members.

        Intervals are chunked and repartitioned before they are exploded, to avoid skew from common prefixes.
        """
        intervals = self.intervals.filter(F.col("n_convs") >= min_convs)
        last_rank = "first_rank + n_convs - 1"
        chunks = intervals.selectExpr(
            "*",
            f"explode(sequence(first_rank, {last_rank}, {_RANKS_AT_ONCE})) AS start",
        )
        repartitioned = chunks.repartition(
            int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "start",
            "depth",
        )
        ranks = repartitioned.selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_RANKS_AT_ONCE - 1}, {last_rank}))) AS rank",
        )
        return ranks.join(self.order, "rank").select(
            "conv_id", "depth", "n_convs", "member"
        )

    def deepest_shared(self, min_convs: int = 2) -> DataFrame:
        """Return each ``member``'s deepest node with at least ``min_convs`` members, which may be the root.

        Batching conversations by this node lets its turns be computed only once. The result is empty
        if there are fewer than ``min_convs`` conversations in total.
        """
        deepest = (
            self.members(min_convs)
            .groupBy("member")
            .agg(F.expr("max(struct(depth, conv_id, n_convs)) AS node"))
        )
        return deepest.select("member", "node.conv_id", "node.depth", "node.n_convs")


def _merge_fragments(fragments: DataFrame, order: DataFrame) -> PrefixTrie:
    group_columns = ("parent_name", "is_node", "depth", "n_chars")
    aggregations = [F.min(name).alias(name) for name in ("conv_id", "first_rank")]
    aggregations += [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    within_block = fragments.filter("name IS NULL")
    cross_block = fragments.filter("name IS NOT NULL")
    merged = cross_block.groupBy("name", *group_columns).agg(*aggregations)
    parents = merged.selectExpr("name AS parent_name", "conv_id AS parent_conv_id")
    unresolved = (
        within_block.filter("parent_name IS NOT NULL")
        .select(merged.columns)
        .union(merged)
    )
    node_columns = "conv_id", "depth", "parent_conv_id", "n_chars", *_SUM_COLUMNS
    resolved_locally = within_block.filter("parent_name IS NULL")
    resolved_by_join = join_lookup(unresolved, parents, "parent_name", "left")
    nodes = (
        resolved_locally.filter("is_node")
        .select(*node_columns)
        .union(resolved_by_join.filter("is_node").select(*node_columns))
    )
    keyed_fragments = within_block.unionByName(
        join_lookup(
            cross_block.drop("conv_id"), merged.select("name", "conv_id"), "name"
        )
    )
    ends = keyed_fragments.selectExpr(
        "conv_id",
        "depth",
        "first_rank AS part",
        "name IS NULL AS whole",
        "ends AS conv_ids",
    )
    node_intervals = within_block.select(merged.columns).union(merged).filter("is_node")
    intervals = node_intervals.select("conv_id", "depth", "first_rank", "n_convs")
    return PrefixTrie(nodes, ends.filter("size(conv_ids) > 0"), intervals, order)


def build_trie(
    turns: DataFrame,
    scratch: ScratchSpace,
    conv_ids: DataFrame | None = None,
    band_turns: int = 256,
    block_size: int = 4096,
    piece_turns: int = MAX_TURNS_PER_CHUNK,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, comparing turns by role and full text.

    The returned DataFrames are valid for the lifetime of ``scratch``. No text is shuffled: each turn is
    reduced to 128 bits of its SHA-256. The three size parameters affect only partitioning, not the result.

    A null role or text is treated as empty, and rows with a null ``conv_id`` are ignored. A null ``turn``
    sorts first. Duplicate rows count as separate turns, and ties on ``turn`` are broken by digest.
    ``conv_ids`` may list additional conversations, which end at the root if they have no turns. If there
    are no conversations, the trie is empty and has no root. Other columns are ignored.
    """
    digest_expr = f"left(sha2(concat(length(role), ':', role, text), 256), {2 * _DIGEST_BYTES}) AS digest"
    digests = normalize_turns(turns).selectExpr(
        "conv_id", "turn", digest_expr, "length(text) AS size"
    )
    entries = _build_entries(
        chunk_conversations(digests, scratch, piece_turns).numbered(),
        conv_ids,
        band_turns,
    )
    ranked, has_multiple_bands = _rank_entries(entries, scratch)
    order = ranked.selectExpr("rank", "conv_id AS member")
    if has_multiple_bands:
        ranked = _add_deeper_band_totals(ranked, band_turns, block_size)
    else:
        ranked = ranked.selectExpr("*", "0L AS leaves_below", "0L AS saved_below")
    return _merge_fragments(
        scratch.store(
            _map_blocks(
                ranked,
                block_size,
                partial(_build_fragments, band_turns),
                _FRAGMENT_SCHEMA,
            )
        ),
        order,
    )
