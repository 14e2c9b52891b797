"""Minimum-cost repair of conversations into an optional system turn followed by user/assistant pairs.

Each repair of a sequence of rows is a path through a graph whose nodes pair a row with a state of
that pattern. Dynamic programming finds each node's minimum cost, and hence its optimal arcs. Pointer
doubling then ranks the nodes by the first 1, 2, 4, ... edits of their paths. The ranks break ties
between repairs of equal cost, and the jump pointers recover all edits of the chosen one at once.

Long conversations are split into chunks, and each chunk is solved for every entry and exit state.
Only the resulting costs and ranks are combined to resolve the states at the chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.arrow import Record, map_batch_slices, to_list_array, to_matrix
from clipworks.functions.text import ASCII_WHITE_SPACE
from clipworks.llm.conversations import (
    MAX_TURNS_PER_CHUNK,
    chunk_conversations,
    normalize_turns,
)
from clipworks.llm.scratch import ScratchSpace
from clipworks.llm.texts import pack_runs, segment_sums, utf8_bytes
from clipworks.operators.joins import join_lookup

DELETE_COST = 2
INSERT_COST = 5
REROLE_COST = 1
TRUNCATED_COST = 5
METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Edit codes in alphabetical order.
_EDIT_CODES = np.frombuffer(b"DIKR", np.uint8)
_DELETE, _INSERT, _KEEP, _REROLE = range(4)
# A state is the role of the most recent turn. As a row's role, _NONE means any unrecognized role.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = np.arange(4)
_ROLE_NAMES = pa.array(["", "system", "user", "assistant"])
_EXPECTED_ROLES = np.array([_USER, _USER, _ASSISTANT, _USER])
# Number of turns that must be appended if a conversation ends in each state.
_MISSING_TURN_COUNTS = np.array([0, 2, 1, 0])
_INFINITE_COST = 1 << 50
_TURNS_PER_BATCH = 1 << 14

_PATH_SUMMARY_SCHEMA = "costs array<bigint>, ranks array<bigint>, sizes array<bigint>, last_turn bigint, last_role bigint"
_CONTEXT_DEFAULTS = {
    "entry": f"{_NONE}L",
    "exit": "bigint(NULL)",
    "start": "0L",
    "turn_before": "bigint(NULL)",
    "role_before": "bigint(NULL)",
}
_REPAIRED_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in METRIC_COLUMNS)}, audit string, "
    "turns array<struct<turn: bigint, role: string, text: string, edit: string, source_turn: bigint>>"
)


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


class _TurnBatch:
    """The flattened rows of a batch of chunks, with each row's role and first applicable fault."""

    def __init__(self, pieces: pa.RecordBatch):
        self.turn, self.role_name, self.text = pieces["turns"].flatten().flatten()
        self.bounds = np.append(0, pieces["turns"].value_lengths().to_numpy().cumsum())
        self.role = sum(
            state * _to_numpy_mask(pc.starts_with(self.role_name, x))
            for state, x in enumerate("sua", _SYSTEM)
        )
        dedup_key = pc.list_parent_indices(pieces["turns"]).to_numpy()
        for column in (self.role_name, self.text):
            dedup_key = (
                dedup_key * len(column) + column.dictionary_encode().indices.to_numpy()
            )
        is_duplicate = np.ones(len(dedup_key), bool)
        is_duplicate[np.unique(dedup_key, return_index=True)[1]] = False
        cross_chunk_duplicates = pieces["repeats"]
        is_duplicate[
            self.bounds[pc.list_parent_indices(cross_chunk_duplicates).to_numpy()]
            + cross_chunk_duplicates.flatten().to_numpy()
        ] = True
        trimmed = pc.ascii_rtrim(self.text, ASCII_WHITE_SPACE)
        is_terminated = np.any(
            [_to_numpy_mask(pc.ends_with(trimmed, mark)) for mark in ".!?"], axis=0
        )
        self.blank = np.diff(utf8_bytes(trimmed)[1]) == 0
        self.duplicate = is_duplicate & ~self.blank
        self.truncated = ~(is_terminated | is_duplicate | self.blank)

    def before(self, values: pa.Array, boundary_values: pa.Array) -> pa.Array:
        """Lag ``values`` by one row, using ``boundary_values`` for the first row of each chunk."""
        indices = np.arange(len(values)) - 1
        indices[self.bounds[:-1]] = len(values) + np.arange(len(boundary_values))
        return pa.concat_arrays([values, boundary_values]).take(indices)

    def arcs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and next state of each edit, indexed by [row, state, edit]."""
        role = self.role[:, None]
        is_valid_role = (role == _EXPECTED_ROLES) | (
            (role == _SYSTEM) & (_STATES == _NONE)
        )
        keep_cost = np.where(
            self.blank | self.duplicate, _INFINITE_COST, TRUNCATED_COST * self.truncated
        )[:, None]
        costs = (
            DELETE_COST,
            INSERT_COST,
            np.where(is_valid_role, keep_cost, _INFINITE_COST),
            keep_cost + REROLE_COST,
        )
        return tuple(
            np.stack(np.broadcast_arrays(*x), axis=-1)
            for x in (costs, (_STATES, _EXPECTED_ROLES, role, _EXPECTED_ROLES))
        )


def _compute_min_edit_costs(
    rows: _TurnBatch, costs: np.ndarray, next_states: np.ndarray
) -> np.ndarray:
    """Return the minimum cost to finish each chunk, indexed by [row, state, exit state, first edit].

    The backward pass is vectorized across chunks. An insertion precedes its row, so every path ends
    with the edit of its chunk's last row.
    """
    totals = np.empty((len(costs), 4, 4, 4), np.int64)
    lengths = np.diff(rows.bounds)
    longest_first = np.argsort(-lengths)
    suffix_costs = np.broadcast_to(
        np.where(np.eye(4, dtype=bool), 0, _INFINITE_COST), (len(lengths), 4, 4)
    )
    for step, n_active in enumerate(
        np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    ):
        row_indices = rows.bounds[1:][longest_first[:n_active]] - 1 - step
        total = (
            costs[row_indices, :, :, None]
            + suffix_costs[np.arange(n_active)[:, None, None], next_states[row_indices]]
        )
        total[:, :, _INSERT] = _INFINITE_COST
        for _ in range(_MISSING_TURN_COUNTS.max()):
            total[:, :, _INSERT] = INSERT_COST + total.min(axis=2)[:, _EXPECTED_ROLES]
        totals[row_indices] = total.clip(max=_INFINITE_COST).swapaxes(2, 3)
        suffix_costs = totals[row_indices].min(axis=3)
    return totals


class _OptimalPaths:
    """The lexicographically smallest minimum-cost path from each (row, state, exit state) node.

    ``costs``, ``ranks``, ``lengths`` (in edits) and ``sizes`` (in turns) are indexed by [chunk, entry state, exit state].
    """

    def __init__(self, rows: _TurnBatch):
        arc_costs, next_states = rows.arcs()
        totals = _compute_min_edit_costs(rows, arc_costs, next_states).reshape(-1, 4)
        row, state, exit_state = np.unravel_index(
            np.arange(len(totals)), (len(arc_costs), 4, 4)
        )
        costs = totals.min(axis=1)
        edits = totals.argmin(axis=1)
        sentinel = len(totals)
        is_last_row = np.isin(np.arange(len(arc_costs)) + 1, rows.bounds)[row]
        next_node = (
            (row + (edits != _INSERT)) * 4 + next_states[row, state, edits]
        ) * 4 + exit_state
        pointer = np.append(
            np.where(
                (is_last_row & (edits != _INSERT)) | (costs >= _INFINITE_COST),
                sentinel,
                next_node,
            ),
            sentinel,
        )
        rank, length, size = (
            np.append(x, 0) for x in (edits + 1, np.ones_like(edits), edits != _DELETE)
        )
        self._pointers = []
        while (pointer != sentinel).any():
            self._pointers.append(pointer.astype(np.int32))
            rank = np.unique(
                rank * (rank.max() + 1) + rank[pointer], return_inverse=True
            )[1]
            length, size, pointer = (
                length + length[pointer],
                size + size[pointer],
                pointer[pointer],
            )
        self._firsts = (rows.bounds[:-1, None] * 16 + np.arange(16)).reshape(-1, 4, 4)
        self._arcs = row, edits, next_states[row, state, edits]
        self.costs, self.ranks, self.lengths, self.sizes = (
            x[self._firsts] for x in (costs, rank, length, size)
        )

    def follow(
        self,
        selected: tuple[np.ndarray, ...],
        chunk_indices: np.ndarray,
        steps: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the row, edit and next state of the arcs at offsets ``steps`` along each chunk's ``selected`` path."""
        nodes = self._firsts[selected][chunk_indices]
        for level, pointer in enumerate(self._pointers):
            nodes = np.where(steps >> level & 1, pointer[nodes], nodes)
        return [values.take(nodes, mode="clip") for values in self._arcs]


def _best_exit_state(costs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the minimum-cost exit state, breaking ties by rank.

    Two paths over the same rows diverge before either ends, so later edits cannot change their order.
    """
    return np.where(
        costs == costs.min(axis=-1, keepdims=True), ranks, _INFINITE_COST
    ).argmin(axis=-1)


def _summarize_paths(pieces: pa.RecordBatch) -> Record:
    rows = _TurnBatch(pieces)
    paths = _OptimalPaths(rows)
    last_rows = rows.bounds[1:] - 1
    summary = {
        name: to_list_array(getattr(paths, name).reshape(-1, 16))
        for name in ("costs", "ranks", "sizes")
    }
    return summary | {
        "last_turn": rows.turn.take(last_rows),
        "last_role": rows.role[last_rows],
    }


def _resolve_chunk_boundaries(routes: pa.Table) -> pa.Table:
    """For each chunk of one conversation, return its entry and exit states, turn offset, and preceding turn and role."""
    (routes,) = routes.sort_by("piece").combine_chunks().to_batches()
    costs, ranks, sizes = (
        to_matrix(routes[name], 16).reshape(-1, 4, 4)
        for name in ("costs", "ranks", "sizes")
    )
    exit_states = np.empty((len(routes), 4), np.int64)
    suffix_costs = INSERT_COST * _MISSING_TURN_COUNTS
    for chunk in reversed(range(len(routes))):
        exit_states[chunk], suffix_costs = _best_exit_state(
            costs[chunk] + suffix_costs, ranks[chunk]
        ), (costs[chunk] + suffix_costs).min(axis=1)
    states = [_NONE]
    for transitions in exit_states.tolist():
        states.append(transitions[states[-1]])
    indices = np.arange(len(routes))
    turn_counts = sizes[indices, states[:-1], states[1:]]
    prev_indices = pa.array(indices - 1, mask=indices == 0)
    context = {
        "entry": states[:-1],
        "exit": pa.array([*states[1:-1], None], pa.int64()),
        "start": turn_counts.cumsum() - turn_counts,
    }
    context |= {
        f"{name}_before": routes[f"last_{name}"].take(prev_indices)
        for name in ("turn", "role")
    }
    return pa.table({"conv_id": routes["conv_id"], "piece": routes["piece"], **context})


def _count_faults(pieces: pa.RecordBatch, rows: _TurnBatch) -> Record:
    turn_deltas = (
        pc.subtract(rows.turn, rows.before(rows.turn, pieces["turn_before"]))
        .fill_null(0)
        .to_numpy()
    )
    prev_role = (
        rows.before(pa.array(rows.role), pieces["role_before"]).fill_null(-1).to_numpy()
    )
    illegal = (prev_role == _NONE) | (
        (prev_role > _NONE) & (_EXPECTED_ROLES[prev_role] != rows.role)
    )
    row_metrics = (
        (turn_deltas - 1).clip(0),
        rows.blank,
        rows.duplicate,
        rows.truncated,
        illegal,
    )
    return {
        name: segment_sums(values, rows.bounds)
        for name, values in zip(METRIC_COLUMNS, row_metrics)
    }


def _repair_chunks(pieces: pa.RecordBatch) -> Record:
    """Apply the optimal edits to each chunk.

    A null ``exit`` marks the last chunk of a conversation, which uses the best exit state and appends any missing turns.
    """
    rows = _TurnBatch(pieces)
    paths = _OptimalPaths(rows)
    all_chunks = np.arange(len(pieces))
    entry_state = pieces["entry"].to_numpy()
    is_last_chunk = _to_numpy_mask(pieces["exit"].is_null())
    best_exit = _best_exit_state(
        paths.costs[all_chunks, entry_state] + INSERT_COST * _MISSING_TURN_COUNTS,
        paths.ranks[all_chunks, entry_state],
    )
    exit_state = np.where(
        is_last_chunk, best_exit, pieces["exit"].fill_null(0).to_numpy()
    )
    selected = (all_chunks, entry_state, exit_state)
    n_missing = _MISSING_TURN_COUNTS[exit_state] * is_last_chunk

    bounds = np.append(0, (paths.lengths[selected] + n_missing).cumsum())
    chunk_indices = all_chunks.repeat(np.diff(bounds))
    steps = np.arange(bounds[-1]) - bounds[chunk_indices]
    row, edit, role = paths.follow(selected, chunk_indices, steps)
    appended = np.flatnonzero(steps >= paths.lengths[selected][chunk_indices])
    edit[appended], role[appended] = _INSERT, np.where(
        np.isin(appended + 1, bounds), _ASSISTANT, _USER
    )

    in_output = edit != _DELETE
    turn_bounds = np.append(0, (paths.sizes[selected] + n_missing).cumsum())
    source_rows = pa.array(row[in_output], mask=edit[in_output] == _INSERT)
    chunk_indices = chunk_indices[in_output]
    turns = {
        "turn": np.arange(len(chunk_indices))
        - turn_bounds[chunk_indices]
        + pieces["start"].to_numpy()[chunk_indices],
        "role": pc.if_else(
            edit[in_output] == _KEEP,
            rows.role_name.take(source_rows),
            _ROLE_NAMES.take(role[in_output]),
        ),
        "text": rows.text.take(source_rows).fill_null(""),
        "edit": pa.array([*_EDIT_CODES.tobytes().decode()]).take(edit[in_output]),
        "source_turn": rows.turn.take(source_rows),
    }
    return _count_faults(pieces, rows) | {
        "cost": paths.costs[selected] + INSERT_COST * n_missing,
        "audit": pack_runs(_EDIT_CODES[edit], bounds).cast(pa.string()),
        "turns": pa.ListArray.from_arrays(
            turn_bounds, pa.record_batch(turns).to_struct_array()
        ),
    }


def _slice_by_turn_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["turns"].value_lengths().to_numpy().cumsum() // _TURNS_PER_BATCH
        _, starts, lengths = np.unique(groups, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def _map_chunks(
    pieces: DataFrame, func: Callable[[pa.RecordBatch], Record], added_schema: str
) -> DataFrame:
    return map_batch_slices(
        pieces, func, added_schema, ["conv_id", "piece"], _slice_by_turn_count
    )


def _mark_cross_chunk_duplicates(chunks: DataFrame) -> DataFrame:
    """Add ``repeats``: the positions of rows whose role and text already occur in an earlier chunk."""
    digests = "transform(turns, x -> unhex(sha2(concat(length(x.role), ':', x.role, x.text), 256)))"
    rows = chunks.selectExpr(
        "conv_id", "piece", f"posexplode({digests}) AS (place, digest)"
    )
    chunk_ranges = rows.groupBy("conv_id", "digest").agg(
        F.min("piece").alias("first"), F.max("piece").alias("last")
    )
    duplicates = join_lookup(
        rows, chunk_ranges.filter("first < last"), ["conv_id", "digest"]
    ).filter("piece > first")
    duplicate_positions = duplicates.groupBy("conv_id", "piece").agg(
        F.collect_list("place").alias("repeats")
    )
    return chunks.join(duplicate_positions, ["conv_id", "piece"], "left")


def repair_conversations(
    turns: DataFrame, scratch: ScratchSpace, piece_turns: int = MAX_TURNS_PER_CHUNK
) -> DataFrame:
    """Repair every conversation and return one row per chunk (``piece``), valid for the lifetime of ``scratch``.

    A row's fault is the first that applies: *blank* (only ASCII whitespace), *duplicate* (its role and
    text occurred earlier) or *truncated* (does not end in ``.``, ``!`` or ``?``). Roles are matched by
    their first letter. An edit keeps a row (K), reassigns its role to user or assistant (R), deletes
    it (D) or inserts an empty turn (I). Blank and duplicate rows are always deleted. Ties between
    minimum-cost repairs go to the lexicographically smallest edit sequence, which may delete every row.

    Each chunk has the repaired ``turns``, its edits in ``audit``, and the ``METRIC_COLUMNS``, which are
    additive across chunks: missing turn numbers, rows with each fault, illegal role transitions, and
    cost. A chunk flagged ``whole`` is an entire conversation. ``piece_turns`` only affects chunk boundaries.

    A null role or text is treated as empty, and rows without a ``conv_id`` are ignored. A null ``turn``
    sorts first and does not count as a gap. Ties in ``turn`` are broken by role and text, so a repeated
    row is a duplicate. Texts are compared in full, empty input returns no rows, and other columns are ignored.
    """
    chunks = chunk_conversations(normalize_turns(turns), scratch, piece_turns)
    split_chunks = scratch.store(_mark_cross_chunk_duplicates(chunks.split))
    schema = ", ".join(
        f"{name} bigint" for name in ("conv_id", "piece", *_CONTEXT_DEFAULTS)
    )
    contexts = (
        _map_chunks(split_chunks, _summarize_paths, _PATH_SUMMARY_SCHEMA)
        .groupBy("conv_id")
        .applyInArrow(_resolve_chunk_boundaries, schema)
    )
    default_exprs = (
        f"{value} AS {name}"
        for name, value in (
            _CONTEXT_DEFAULTS | {"repeats": "CAST(NULL AS ARRAY<INT>)"}
        ).items()
    )
    with_context = split_chunks.join(contexts, ["conv_id", "piece"]).withColumn(
        "whole", F.lit(False)
    )
    all_chunks = chunks.whole.selectExpr(
        "*", *default_exprs, "true AS whole"
    ).unionByName(with_context)
    return map_batch_slices(
        all_chunks,
        _repair_chunks,
        _REPAIRED_SCHEMA,
        ["conv_id", "piece", "whole"],
        _slice_by_turn_count,
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """Return one row per repaired turn, numbered from 0, with its ``edit`` and original ``source_turn``."""
    return repaired.select("conv_id", F.inline("turns"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation, with its ``METRIC_COLUMNS`` and ``audit``."""
    audit = F.expr(
        "array_join(sort_array(collect_list(struct(piece, audit))).audit, '') AS audit"
    )
    aggregated = (
        repaired.filter("NOT whole")
        .groupBy("conv_id")
        .agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS), audit)
    )
    return repaired.filter("whole").select(aggregated.columns).union(aggregated)
