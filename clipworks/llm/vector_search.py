"""Exact top-k search by inner product, on a pivot-distance index.

An extra coordinate gives all indexed vectors the same norm, which reduces maximum inner product search
to nearest neighbour search. Vectors are keyed by their nearest pivot and their distance to it, and
stored in key order in segments. A query first searches the segments around its own key. Its k-th
score then gives a search radius, and by the triangle inequality only the annuli within that radius of the
query's distance to their pivot can contain a better vector.

Queries are batched into blocks, and the work is partitioned into *tiles*, each pairing a group of blocks
with a group of segments. A task keeps a tile's blocks in memory and streams its segments, maintaining a
running top-k per query. This avoids replicating either side for every block-segment pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil, isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipworks.arrow import (
    Record,
    map_partitions,
    map_records,
    map_batch_slices,
    slices,
)
from clipworks.llm.ngrams import run_starts
from clipworks.llm.scratch import ScratchSpace, store

# Maximum number of vector components per stored segment and per query block.
SEGMENT_VALUES, _BLOCK_VALUES = 1 << 20, 1 << 18
_ANNULUS_SIZE = 256
_RUNS_PER_TASK = 8
# Approximate number of query blocks per tile, and approximate upper bound on segments per tile.
TILE_SIDE = 32
_MAX_TASKS = 1 << 16
_FEWEST_PIVOTS, _SAMPLES_PER_PIVOT = 64, 16
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Multiply by ``scale`` and round down. Return null if the vector or any component is null or not finite."""
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        (
            _squared_norms(points)[:, None]
            + _squared_norms(pivots)
            - 2 * points @ pivots.T
        ).clip(0)
    )


def _augment_to_norm(matrix: np.ndarray, length: float) -> np.ndarray:
    """Append a coordinate that raises each vector's norm to ``length``. Queries use ``length=0``, which appends 0."""
    return np.column_stack(
        [matrix, np.sqrt((length**2 - _squared_norms(matrix)).clip(0))]
    )


@dataclass(frozen=True)
class _PivotSpace:
    pivots: np.ndarray
    length: float

    @property
    def width(self) -> int:
        return self.pivots.shape[1] - 1

    def unpack(self, vectors: bytes) -> np.ndarray:
        return np.frombuffer(vectors, np.int64).reshape(-1, self.width)

    def radii(self, squared_norms: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Convert each query's score threshold in ``floors`` to a search radius, with a rounding tolerance."""
        radii = np.sqrt((squared_norms + self.length**2 - 2.0 * floors).clip(0))
        return np.where(
            floors == _LOWEST,
            np.inf,
            radii + 1e-6 * (self.length + np.sqrt(squared_norms)),
        )

    def from_queries(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query-to-pivot distances, and lower bounds on the distance to each pivot's Voronoi cell."""
        distances = _pairwise_distances(_augment_to_norm(queries, 0), self.pivots)
        return distances, (distances - distances.min(axis=1, keepdims=True)) / 2


@dataclass(frozen=True)
class PivotIndex:
    """Vectors stored in key order (``segments``), with the distance range per segment and pivot (``annuli``)."""

    space: _PivotSpace
    segments: DataFrame
    annuli: DataFrame


def _fit_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    pivots = (
        np.unique(points[:n_pivots], axis=0)
        if len(points)
        else np.zeros((1, points.shape[1]))
    )
    for _ in range(8):
        nearest = _pairwise_distances(points, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = points[nearest == pivot].mean(axis=0)
    return pivots


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return non_null.groupBy(F.col("vec_id").cast("bigint")).agg(
        F.max("vector").cast("array<bigint>").alias("vector")
    )


def _pack_by_key(
    vectors: DataFrame, space: _PivotSpace, length: float, max_values: int, n_tasks: int
) -> DataFrame:
    """Pack sorted runs of at most ``max_values`` components into rows of ``ids, pivots, distances, vectors``."""
    run_size = max(max_values // space.width, 1)

    def compute_keys(batch: pa.RecordBatch) -> Record:
        distances = _pairwise_distances(
            _augment_to_norm(_to_matrix(batch["vector"], space.width), length),
            space.pivots,
        )
        return {"pivot": distances.argmin(axis=1), "distance": distances.min(axis=1)}

    def to_packed_row(run: pa.Table) -> pa.RecordBatch:
        sources = {"ids": "vec_id", "pivots": "pivot", "distances": "distance"}
        columns = {
            name: pa.ListArray.from_arrays([0, len(run)], run[x].combine_chunks())
            for name, x in sources.items()
        }
        matrix = _to_matrix(run["vector"].combine_chunks(), space.width)
        return pa.record_batch(columns | {"vectors": [matrix.tobytes()]})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slices(batches, ceil(run_size / 16)):
            if sum(map(len, buffer)) + len(batch) > run_size:
                yield to_packed_row(pa.Table.from_batches(buffer))
                buffer = []
            buffer.append(batch)
        if buffer:
            yield to_packed_row(pa.Table.from_batches(buffer))

    keyed = map_batch_slices(
        vectors,
        compute_keys,
        "pivot bigint, distance double",
        ["vec_id", "vector"],
        lambda x: slices(x, run_size),
    )
    sort_keys = ["pivot", "distance", "vec_id"]
    partitioned = keyed.repartitionByRange(
        max(n_tasks, ceil(vectors.count() / run_size / _RUNS_PER_TASK)), *sort_keys
    )
    schema = "ids array<bigint>, pivots array<bigint>, distances array<double>, vectors binary"
    return map_partitions(
        partitioned.sortWithinPartitions(*sort_keys), pack_partition, schema
    )


def build_index(
    vectors: DataFrame,
    n_pivots: int | None = None,
    sample_size: int = 8192,
    segment_values: int = SEGMENT_VALUES,
) -> PivotIndex:
    """Build an index over rows of ``vec_id`` and integer ``vector`` (see ``quantize``).

    Pivots are k-means centroids of at most ``sample_size`` vectors; they affect the cost of a search
    but never its result. By default their number grows with the square root of the row count, limited by
    the sample size. Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated,
    keeping the greatest vector. Shorter vectors are zero-padded. An empty table gives an index that
    returns no results. Other columns are ignored.
    """
    with ScratchSpace() as scratch:
        cleaned = scratch.store(_clean_vectors(vectors))
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        n_vectors, width, max_squared_norm = cleaned.agg(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        hash_sample = cleaned.filter(
            F.pmod(F.xxhash64("vec_id"), max(n_vectors, 1)) < sample_size
        )
        sample = (
            hash_sample.orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        max_norm = (max_squared_norm or 0) ** 0.5
        n_pivots = n_pivots or max(
            _FEWEST_PIVOTS, min(isqrt(n_vectors), sample_size) // _SAMPLES_PER_PIVOT
        )
        space = _PivotSpace(
            _fit_pivots(
                _augment_to_norm(_to_matrix(sample, width or 1), max_norm), n_pivots
            ),
            max_norm,
        )
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        packed = _pack_by_key(cleaned, space, max_norm, segment_values, n_cores)
        segments = store(packed.withColumn("segment", F.monotonically_increasing_id()))
    keys = segments.selectExpr(
        "segment", "inline(arrays_zip(pivots, distances)) AS (pivot, distance)"
    )
    annuli = keys.groupBy("segment", "pivot").agg(
        F.min("distance").alias("inner"), F.max("distance").alias("outer")
    )
    return PivotIndex(space, segments, store(annuli))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to int64. Doubles are used when all partial sums stay below 2 ** 53."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(_LOWEST, _HIGHEST)
        .astype(np.int64)
    )


def _get_score_thresholds(block: Record) -> np.ndarray:
    thresholds = dict(block["floors"] or [])
    return np.array(
        [thresholds.get(query_id, _LOWEST) for query_id in block["query_ids"]], np.int64
    )


def _search_segment(
    space: _PivotSpace, k: int, skip_own_id: bool, pair: Record
) -> Iterator[Record]:
    """Scan a segment's annuli, nearest first, pruning those outside each query's shrinking search radius."""
    queries = space.unpack(pair["queries"])
    vectors = space.unpack(pair["vectors"])
    query_ids, ids, pivots, distances = (
        np.array(pair[x]) for x in ("query_ids", "ids", "pivots", "distances")
    )
    starts = np.union1d(run_starts(pivots), np.arange(0, len(ids), _ANNULUS_SIZE))
    ends = np.append(starts[1:], len(ids))
    pivot_dists, cell_bounds = (
        bound[:, pivots[starts]] for bound in space.from_queries(queries)
    )
    lower_bounds = np.maximum.reduce(
        [
            distances[starts] - pivot_dists,
            pivot_dists - distances[ends - 1],
            cell_bounds,
        ]
    )

    squared_norms = _squared_norms(queries)
    id_order = ids.argsort()
    id_ranks = id_order.argsort()
    sentinel_rank = len(ids)
    best_scores = np.repeat(_get_score_thresholds(pair)[:, None], k, axis=1)
    best_ranks = np.full((len(queries), k), sentinel_rank)
    for annulus in lower_bounds.mean(axis=0).argsort():
        active = np.flatnonzero(
            lower_bounds[:, annulus] <= space.radii(squared_norms, best_scores[:, -1])
        )
        if not len(active):
            continue
        span = slice(starts[annulus], ends[annulus])
        scores = _inner_products(queries[active], vectors[span])
        ranks = np.tile(id_ranks[span], (len(active), 1))
        if skip_own_id:
            is_self_match = query_ids[active, None] == ids[span]
            scores[is_self_match], ranks[is_self_match] = _LOWEST, sentinel_rank
        can_improve = scores.max(axis=1) >= best_scores[active, -1]
        active = active[can_improve]
        scores = np.hstack([best_scores[active], scores[can_improve]])
        ranks = np.hstack([best_ranks[active], ranks[can_improve]])
        top_k = np.lexsort((ranks, ~scores))[:, :k]
        best_scores[active], best_ranks[active] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ranks, top_k, 1)
    found = np.nonzero(best_ranks < sentinel_rank)
    yield {
        "query_id": query_ids[found[0]],
        "vec_id": ids[id_order[best_ranks[found]]],
        "score": best_scores[found],
    }


def _merge_top_k(block: Record, hits: Record, k: int) -> None:
    """Merge new ``hits`` into a block's ``best``, and raise its ``floors`` thresholds to each query's k-th score."""
    merged = (
        {name: np.append(block["best"][name], values) for name, values in hits.items()}
        if block["best"]
        else hits
    )
    order = np.lexsort((merged["vec_id"], ~merged["score"], merged["query_id"]))
    query_ids = merged["query_id"][order]
    ranks = np.arange(len(order)) - query_ids.searchsorted(query_ids)
    block["best"] = {name: values[order[ranks < k]] for name, values in merged.items()}
    kth_scores = zip(
        query_ids[ranks == k - 1].tolist(),
        merged["score"][order[ranks == k - 1]].tolist(),
    )
    block["floors"] = dict(block["floors"] or []) | dict(kth_scores)


def _search_tiles(
    space: _PivotSpace, k: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each tile in a partition. Its blocks must precede its segments, whose ``visitors`` list block ids."""
    for _, rows in groupby(
        (row.to_pylist()[0] for row in slices(batches, 1)), itemgetter("tile")
    ):
        blocks = {}
        for row in rows:
            if row["segment"] is None:
                blocks[row["block"]] = row["asking"] | {"best": None}
            for block_id in row["visitors"] or []:
                (hits,) = _search_segment(
                    space, k, skip_own_id, blocks[block_id] | row["held"]
                )
                _merge_top_k(blocks[block_id], hits, k)
        yield pa.RecordBatch.from_pylist(
            [{"block": block_id, **block["best"]} for block_id, block in blocks.items()]
        )


def _build_tiles(
    index: PivotIndex,
    blocks: DataFrame,
    pairs: DataFrame,
    n_block_groups: int,
    n_segment_groups: int,
) -> DataFrame:
    """Partition candidate ``pairs`` into tiles, including each block and segment once per tile that needs it."""
    tile_expr = f"pmod(xxhash64(block), {n_block_groups}) * {n_segment_groups} + pmod(xxhash64(segment), {n_segment_groups}) AS tile"
    tiled = pairs.selectExpr("*", tile_expr)
    block_data = blocks.selectExpr(
        "block", "struct(query_ids, queries, floors) AS asking"
    )
    segment_data = index.segments.selectExpr(
        "segment", "struct(ids, pivots, distances, vectors) AS held"
    )
    tile_segments = tiled.groupBy("tile", "segment").agg(
        F.collect_list("block").alias("visitors")
    )
    tile_blocks = tiled.select("tile", "block").distinct().join(block_data, "block")
    rows = tile_blocks.unionByName(
        tile_segments.join(segment_data, "segment"), allowMissingColumns=True
    )
    n_tasks = min(n_block_groups * n_segment_groups, _MAX_TASKS)
    return rows.repartitionById(
        n_tasks, (F.col("tile") % n_tasks).cast("int")
    ).sortWithinPartitions("tile", "segment")


def _find_candidate_pairs(
    index: PivotIndex, blocks: DataFrame, own_key_only: bool
) -> DataFrame:
    """Return the ``block, segment`` pairs where the block's range of distances to a pivot overlaps an annulus."""
    space = index.space

    def compute_distance_ranges(block: Record) -> Iterator[Record]:
        queries = space.unpack(block["queries"])
        pivot_dists, cell_bounds = space.from_queries(queries)
        radii = (
            np.zeros(len(queries))
            if own_key_only
            else space.radii(_squared_norms(queries), _get_score_thresholds(block))
        )
        for pivot in range(len(space.pivots)):
            if (in_range := cell_bounds[:, pivot] <= radii).any():
                distance = pivot_dists[in_range, pivot]
                radius = radii[in_range]
                yield {
                    "pivot": pivot,
                    "near": (distance - radius).min(),
                    "far": (distance + radius).max(),
                }

    annuli = index.annuli
    if own_key_only:
        # Extend annuli to cover the gaps, and leave the last unbounded, so that each query has a starting segment.
        pivot_window = Window.partitionBy("pivot").orderBy("inner", "outer", "segment")
        outer_bound = F.when(
            F.lead("outer").over(pivot_window).isNull(), float("inf")
        ).otherwise(F.col("outer"))
        annuli = annuli.withColumns(
            {"inner": F.lag("outer", 1, 0.0).over(pivot_window), "outer": outer_bound}
        )
    joined = map_records(
        blocks,
        compute_distance_ranges,
        "pivot bigint, near double, far double",
        ["block"],
    ).join(annuli, "pivot")
    return (
        joined.filter("near <= outer AND far >= inner")
        .select("block", "segment")
        .distinct()
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    exploded = hits.select(
        "block", F.inline(F.arrays_zip("query_id", "vec_id", "score"))
    )
    return exploded.withColumn("rank", rank).filter(F.col("rank") <= k)


def search(
    index: PivotIndex, queries: DataFrame, k: int = 10, skip_own_id: bool = False
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as ``query_id, rank, vec_id, score``.

    ``queries`` has ``vec_id`` and ``vector``; nulls and duplicates are handled as in ``build_index``.
    Ties are broken by the smaller id. With ``skip_own_id``, a query never matches the vector with its own id.
    Queries are processed in bounded blocks, so there may be any number of them. Empty input returns no rows.
    """
    space = index.space

    def search_pairs(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
        tiles = _build_tiles(index, blocks, pairs, n_block_groups, n_segment_groups)
        schema = "block bigint, query_id array<bigint>, vec_id array<bigint>, score array<bigint>"
        return map_partitions(
            tiles, partial(_search_tiles, space, k, skip_own_id), schema
        )

    with ScratchSpace() as scratch:
        cleaned = scratch.store(
            _clean_vectors(queries).withColumn(
                "vector", F.slice("vector", 1, space.width)
            )
        )
        packed = _pack_by_key(cleaned, space, 0, _BLOCK_VALUES, 1).selectExpr(
            "ids AS query_ids", "vectors AS queries"
        )
        blocks = scratch.store(
            packed.withColumn("block", F.monotonically_increasing_id())
        )
        n_block_groups = blocks.count() // TILE_SIDE + 1
        n_cores = blocks.sparkSession.sparkContext.defaultParallelism
        n_segment_groups = max(
            ceil(index.segments.count() / TILE_SIDE), ceil(n_cores / n_block_groups)
        )
        initial_pairs = scratch.store(
            _find_candidate_pairs(index, blocks, own_key_only=True)
        )
        unbounded_blocks = blocks.withColumn(
            "floors", F.lit(None).cast("map<bigint, bigint>")
        )
        initial_hits = scratch.store(search_pairs(initial_pairs, unbounded_blocks))

        kth_hits = _rank_top_k(initial_hits, k).filter(F.col("rank") == k)
        thresholds = kth_hits.groupBy("block").agg(
            F.expr("map_from_entries(collect_list(struct(query_id, score))) AS floors")
        )
        bounded_blocks = scratch.store(blocks.join(thresholds, "block", "left"))
        remaining_pairs = _find_candidate_pairs(
            index, bounded_blocks, own_key_only=False
        ).join(initial_pairs, ["block", "segment"], "left_anti")
        hits = initial_hits.union(
            search_pairs(scratch.store(remaining_pairs), bounded_blocks)
        )
        return store(_rank_top_k(hits, k).select("query_id", "rank", "vec_id", "score"))
