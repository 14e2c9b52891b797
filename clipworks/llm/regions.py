"""Exact set similarity join under Jaccard distance, using recursive Voronoi partitioning.

Pivots partition a region into cells. By the triangle inequality, a set can only match a set in
another cell if it lies within a window along the boundary, so it is replicated to that cell. Cells
are partitioned recursively, by Spark while they are too large for a task and then inside the task,
until few sets are left to compare. Two kinds of region do not shrink this way:

- A dense cluster narrower than its windows. Its core sets are so close to the pivot that they need
  not be compared with each other, and the rest are compared in tiles of bounded size.
- A sparse graph, such as a long chain, in which a pivot is far from nearly every set. Its sets are
  regrouped by prefix filtering, and a pair is counted at its first shared prefix element.

Each member has a ``mask``. A pair is counted only where the two masks have no bit in common, so it
is counted exactly once: the replicas in a cell share a bit, as do a core and each side of a tile.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.functions.numbers import int_div
from clipworks.llm.scratch import ScratchSpace
from clipworks.operators.joins import join_lookup

N_PIVOTS = 24
_SMALL_SET_COUNT = 16
# A region is split again only if it is at most this fraction of its parent region.
_PROGRESS_RATIO = 0.9
# A set uses one unit of task capacity, plus one more per this many elements.
_ELEMENTS_PER_UNIT = 8192
# Each recursion level uses two bits of the mask, and tiles use the last two.
_MAX_DEPTH = 30
# Widens the windows so that floating-point rounding cannot drop a link.
_EPSILON = 1e-9
_MEMBER_SCHEMA = "region bigint, node bigint, copies bigint, size bigint, elements binary, mask bigint, n_before int"
_LINKS_SCHEMA = "a bigint, b bigint, n_links bigint"
_MEMBER_COLUMNS = [column.split()[0] for column in _MEMBER_SCHEMA.split(", ")]


@dataclass
class SetBatch:
    """A batch of sets, stored as their full ``sizes`` and the ``elements`` that may also occur in other sets."""

    sizes: np.ndarray
    elements: list[np.ndarray]

    @classmethod
    def of(cls, members: pa.Table) -> SetBatch:
        return cls(
            members["size"].to_numpy(),
            [np.frombuffer(x, np.int64) for x in members["elements"].to_pylist()],
        )

    def take(self, indices: np.ndarray) -> SetBatch:
        return SetBatch(self.sizes[indices], [self.elements[i] for i in indices])

    def flatten(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all elements and the index of the set that each belongs to."""
        set_indices = np.repeat(
            np.arange(len(self.sizes)), [len(x) for x in self.elements]
        )
        return np.concatenate([np.empty(0, np.int64), *self.elements]), set_indices

    def intersections(self, other: SetBatch) -> np.ndarray:
        """Compute pairwise intersection sizes by multiplying incidence matrices, a few thousand elements at a time."""
        values, counts = np.unique(other.flatten()[0], return_counts=True)
        columns = values[counts > (other is self)]
        overlap = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for left, right in zip(self._incidence(columns), other._incidence(columns)):
            overlap += (left @ right.T).astype(np.int64)
        return overlap

    def _incidence(self, columns: np.ndarray, width: int = 8192):
        values, set_indices = self.flatten()
        positions = columns.searchsorted(values)
        is_column = np.append(columns, 0)[positions] == values
        for start in range(0, len(columns), width):
            matrix = np.zeros(
                (len(self.sizes), min(width, len(columns) - start)), np.float32
            )
            in_block = (
                is_column & (positions >= start) & (positions < start + matrix.shape[1])
            )
            matrix[set_indices[in_block], positions[in_block] - start] = 1
            yield matrix

    def distances(self, other: SetBatch) -> np.ndarray:
        overlap = self.intersections(other)
        return 1 - overlap / (self.sizes[:, None] + other.sizes - overlap)


def _max_cell_radius(threshold: Fraction) -> float:
    """Return the maximum cell radius. Radius plus window stays below 1, so disjoint sets are never replicated."""
    return float(threshold) * 2 / 3


def choose_pivots(sample: SetBatch, threshold: Fraction) -> SetBatch:
    """Return one pivot per cluster in ``sample``, made of the elements found in at least half of the cluster's sets."""
    is_near = (sample.distances(sample) <= _max_cell_radius(threshold)) | np.eye(
        len(sample.sizes), dtype=bool
    )
    is_unassigned = np.ones(len(sample.sizes), bool)
    centroids = []
    while is_unassigned.any():
        cluster = np.flatnonzero(is_near[is_unassigned.argmax()] & is_unassigned)
        values, counts = np.unique(
            sample.take(cluster).flatten()[0], return_counts=True
        )
        centroids.append(values[2 * counts >= len(cluster)])
        is_unassigned[cluster] = False
    return SetBatch(
        np.array([len(centroid) for centroid in centroids], np.int64), centroids
    )


def assign_cells(
    sets: SetBatch, pivots: SetBatch, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Assign sets to cells. Return parallel arrays of set index, cell, replica flag and margin.

    Cell 0 holds the outliers, which are beyond ``max_radius`` of every pivot. If x is linked to a set y
    whose primary cell is j, then d(x, pivot j) <= d(y, pivot j) + radius, which is at most
    d(x, own pivot) + 2 * radius and at most max_radius + radius. Only one set of a pair needs to be
    replicated, so sets are replicated only to higher-numbered cells.

    The overlap of two sets is at least the sum of their overlaps with the pivot, minus the pivot's size.
    The margin is a set's half of the link condition under that bound: two sets are linked if their
    margins sum to 0 or more.
    """
    radius = float(1 - threshold)
    max_radius = _max_cell_radius(threshold)
    overlap = sets.intersections(pivots)
    pivot_distances = 1 - overlap / (sets.sizes[:, None] + pivots.sizes - overlap)
    distances = np.column_stack([np.full(len(sets.sizes), max_radius), pivot_distances])
    primary_cells = distances.argmin(axis=1)
    window = (
        np.minimum(distances.min(axis=1) + 2 * radius, max_radius + radius) + _EPSILON
    )
    set_indices, cells = np.nonzero(
        (distances <= window[:, None])
        & (np.arange(distances.shape[1]) >= primary_cells[:, None])
    )
    numerator, denominator = threshold.as_integer_ratio()
    margins = (numerator + denominator) * (
        2 * overlap - pivots.sizes
    ) - 2 * numerator * sets.sizes[:, None]
    return (
        set_indices,
        cells,
        cells != primary_cells[set_indices],
        np.insert(margins, 0, -1, axis=1)[set_indices, cells],
    )


def compute_link_matrix(sets: SetBatch, threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix of linked sets for a batch of bounded size. The diagonal is undefined."""
    n_sets = len(sets.sizes)
    if n_sets > _SMALL_SET_COUNT:
        sample = sets.take(
            np.linspace(0, n_sets - 1, _SMALL_SET_COUNT // 2).astype(int)
        )
        set_indices, cells, _, _ = assign_cells(
            sets, choose_pivots(sample, threshold), threshold
        )
        if (np.bincount(cells) ** 2).sum() <= (_PROGRESS_RATIO * n_sets) ** 2:
            linked = np.zeros((n_sets, n_sets), bool)
            for cell in np.unique(cells):
                cell_members = set_indices[cells == cell]
                linked[np.ix_(cell_members, cell_members)] |= compute_link_matrix(
                    sets.take(cell_members), threshold
                )
            return linked
    overlap = sets.intersections(sets)
    return threshold.denominator * overlap >= threshold.numerator * (
        sets.sizes[:, None] + sets.sizes - overlap
    )


def _join_region(threshold: Fraction, members: pa.Table) -> pa.Table:
    """Return each linked member's link count and the smallest node in its connected component.

    Individual pairs are never emitted from the task.
    """
    members = members.sort_by("node")
    masks = members["mask"].to_numpy()
    sets = SetBatch.of(members)
    n_before = members["n_before"].to_numpy()
    linked = compute_link_matrix(sets, threshold) & (masks[:, None] & masks == 0)
    if n_before.any():
        prefixes = SetBatch(
            n_before, [elements[:n] for elements, n in zip(sets.elements, n_before)]
        )
        linked &= prefixes.intersections(prefixes) == 0
    np.fill_diagonal(linked, False)
    labels = None
    next_labels = np.arange(len(members))
    while not np.array_equal(labels, next_labels):
        labels = next_labels
        next_labels = labels[np.where(linked, labels, labels[:, None]).min(axis=1)]
    n_links = linked @ members["copies"].to_numpy()
    return pa.table(
        {"a": members["node"], "b": members["node"].take(labels), "n_links": n_links}
    ).filter(n_links > 0)


def _split_regions(
    oversized: DataFrame, threshold: Fraction, capacity: int, depth: int
) -> DataFrame:
    """Assign the members of oversized regions to the cells of sampled pivots, in hash buckets of bounded size."""

    def assign_bucket(members: pa.Table, sample: pa.Table) -> pa.Table:
        pivots = choose_pivots(SetBatch.of(sample.sort_by("node")), threshold)
        set_indices, cells, is_replica, margins = assign_cells(
            SetBatch.of(members), pivots, threshold
        )
        assigned = members.take(set_indices)
        masks = assigned["mask"].to_numpy() | is_replica.astype(np.int64) << 2 * depth
        new_columns = {
            "mask": masks,
            "cell": cells,
            "margin": pa.array(margins, mask=masks != 0),
        }
        return pa.table(
            {name: assigned[name] for name in (*_MEMBER_COLUMNS, "load")} | new_columns
        )

    n_buckets = F.ceil(4 * F.col("load") / capacity)
    node_hash = F.xxhash64("node", F.lit(depth))
    bucketed = oversized.select(
        *_MEMBER_COLUMNS, "load", F.pmod(node_hash, n_buckets).alias("lane")
    )
    sample = oversized.filter(F.pmod(node_hash, "n_members") < N_PIVOTS)
    all_buckets = F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("lane")
    sample = sample.select(
        F.col("region").alias("sampled"),
        all_buckets,
        *(F.col(x).alias(x) for x in _MEMBER_COLUMNS[1:]),
    )
    cogrouped = bucketed.groupBy("region", "lane").cogroup(
        sample.groupBy("sampled", "lane")
    )
    cells = cogrouped.applyInArrow(
        assign_bucket, f"{_MEMBER_SCHEMA}, load bigint, cell bigint, margin bigint"
    )
    rekeyed = cells.withColumns(
        {"region": F.xxhash64("region", "cell"), "is_far": F.col("cell") == 0}
    )
    return rekeyed.withColumnRenamed("load", "former_load").drop("cell")


def _regroup_by_prefix(outliers: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply prefix filtering: create a region for each group of sets that share a prefix element.

    Elements that occur in the same sets share one region. ``n_before`` is the position of the first
    of these elements in each set.
    """
    prefix_length = f"int(octet_length(elements) div 8 - ({threshold.numerator} * size - 1) div {threshold.denominator})"
    prefix = f"transform(sequence(0, {prefix_length} - 1), place -> substring(elements, 8 * place + 1, 8))"
    entries = outliers.selectExpr(
        "region", "node", f"posexplode({prefix}) AS (place, element)"
    )
    groups = entries.groupBy("region", "element").agg(
        F.expr("bit_xor(xxhash64(node)) holders"), F.expr("count(*) n")
    )
    grouped = join_lookup(
        entries, groups.filter("n > 1"), ["region", "element"]
    ).groupBy("region", "node", "holders")
    assigned = grouped.agg(F.min("place").alias("n_before")).join(
        outliers.drop("n_before"), ["region", "node"]
    )
    return assigned.withColumn("region", F.xxhash64("region", "holders")).select(
        *_MEMBER_COLUMNS
    )


def _clear_pivot_assignments(members: DataFrame, former_load: int | None) -> DataFrame:
    defaults = {
        "is_core": F.lit(False),
        "is_far": F.lit(False),
        "former_load": F.lit(former_load).cast("bigint"),
    }
    return members.withColumns(defaults)


def _tile(oversized: DataFrame, capacity: int) -> DataFrame:
    """Hash each region's members into blocks, and create a region for every pair of blocks unless both are core.

    The tiles of a region get consecutive IDs so that they can be distributed evenly across tasks.
    """
    n_non_core = F.ceil(2 * (F.col("load") - F.col("core_load")) / capacity)
    n_core = F.ceil(2 * F.col("core_load") / capacity)
    node_hash = F.xxhash64("node")
    block = F.when(F.col("is_core"), n_non_core + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_non_core)
    )
    n_pairs = F.when(F.col("is_core"), n_non_core).otherwise(n_non_core + n_core)
    paired = oversized.filter(n_non_core > 0).withColumn("own", block)
    paired = paired.withColumn("other", F.explode(F.sequence(F.lit(0), n_pairs - 1)))
    side_bit = F.expr(
        f"CASE WHEN own < other THEN 1L WHEN own > other THEN 2L ELSE 0L END << {2 * _MAX_DEPTH}"
    )
    low = F.least("own", "other")
    high = F.greatest("own", "other")
    rows_in_triangle = F.least(high, n_non_core)
    row_offset = (
        int_div(rows_in_triangle * (rows_in_triangle + 1), 2)
        + (high - rows_in_triangle) * n_non_core
    )
    tile_id = F.shiftright(F.xxhash64("region"), 1) + row_offset + low
    return paired.withColumns(
        {"region": tile_id, "mask": F.col("mask").bitwiseOR(side_bit)}
    )


def _mark_cores(
    cells: DataFrame, depth: int, count_links: bool, scratch: ScratchSpace
) -> DataFrame:
    """Flag the core sets of each cell.

    With ``count_links``, core sets must be pairwise linked. Otherwise a link to the most central set is enough.
    """
    max_margins = (
        cells.filter("margin >= 0").groupBy("region").agg(F.max("margin").alias("best"))
    )
    is_core = F.expr(
        "(margin >= 0) IS TRUE" if count_links else "(margin + best >= 0) IS TRUE"
    )
    mask = F.col("mask").bitwiseOR(F.shiftleft(is_core.cast("bigint"), 2 * depth + 1))
    candidates = (
        cells
        if count_links
        else join_lookup(cells, scratch.store(max_margins), "region", "left")
    )
    return candidates.withColumns({"is_core": is_core, "mask": mask}).drop(
        "margin", "best"
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("region").agg(
        F.min("node").alias("b"), F.sum("copies").alias("total")
    )
    joined = join_lookup(cores.select("region", "node", "copies"), totals, "region")
    return joined.select(
        F.col("node").alias("a"),
        "b",
        (F.col("total") - F.col("copies")).alias("n_links"),
    )


def _join_leaves(leaves: list[DataFrame], threshold: Fraction) -> DataFrame:
    members = reduce(
        DataFrame.union, (leaf.select(*_MEMBER_COLUMNS) for leaf in leaves)
    )
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = members.withColumn(
        "task", F.pmod("region", n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "region").applyInArrow(
        lambda region: _join_region(threshold, region), _LINKS_SCHEMA
    )


def _find_oversized_regions(members: DataFrame, capacity: int, depth: int) -> DataFrame:
    """Return the regions too large for one task, with their loads and a strategy in ``remedy``: cut, regroup or tile."""
    weight = f"least(1 + octet_length(elements) div {8 * _ELEMENTS_PER_UNIT}, {capacity // 2})"
    loads = members.groupBy("region", "is_far", "former_load").agg(
        F.expr("count(*) AS n_members"),
        F.expr(f"sum({weight}) AS load"),
        F.expr(f"sum(IF(is_core, {weight}, 0)) AS core_load"),
    )
    can_split = F.coalesce(
        F.col("load") <= _PROGRESS_RATIO * F.col("former_load"), F.lit(True)
    ) & F.lit(depth < _MAX_DEPTH)
    strategy = (
        F.when(can_split & (F.col("core_load") <= capacity), "cut")
        .when(F.col("is_far"), "regroup")
        .otherwise("tile")
    )
    return (
        loads.filter(F.col("load") > capacity)
        .withColumn("remedy", strategy)
        .drop("is_far", "former_load")
    )


def join_regions(
    members: DataFrame,
    threshold: Fraction,
    capacity: int,
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find all links within each region of ``members`` (``region, node, copies, size, elements``).

    The ``elements`` of all sets must use the same ordering, ideally rarest first. Returns rows of
    ``a, b, n_links``. The edges from a to b form the same connected components as the links. With
    ``count_links``, the ``n_links`` of a node a sum to the total ``copies`` of all nodes linked to it.
    A task holds about ``capacity`` sets at a time.
    """
    initial_columns = {
        "region": F.xxhash64("region"),
        "mask": F.lit(0).cast("bigint"),
        "n_before": F.lit(0),
    }
    pending = [
        _clear_pivot_assignments(
            scratch.store(members.withColumns(initial_columns)), None
        )
    ]
    leaves, links, depth = [], [], 0
    while pending:
        members = reduce(DataFrame.unionByName, pending)
        pending = []
        oversized = scratch.store(_find_oversized_regions(members, capacity, depth))
        strategies = oversized.agg(F.collect_set("remedy")).first()[0]
        annotated = join_lookup(members, oversized, "region", "left")
        leaves.append(annotated.filter("remedy IS NULL"))
        if "tile" in strategies:
            leaves.append(_tile(annotated.filter("remedy = 'tile'"), capacity))
        if "regroup" in strategies:
            # former_load=0 prevents further splitting: a core cannot check whether a pair shares an earlier prefix element.
            pending.append(
                _clear_pivot_assignments(
                    scratch.store(
                        _regroup_by_prefix(
                            annotated.filter("remedy = 'regroup'"), threshold
                        )
                    ),
                    0,
                )
            )
        if "cut" in strategies:
            cells = scratch.store(
                _split_regions(
                    annotated.filter("remedy = 'cut'"), threshold, capacity, depth
                )
            )
            pending.append(_mark_cores(cells, depth, count_links, scratch))
            links.append(_count_core_links(pending[-1].filter("is_core")))
        depth += 1
    return reduce(DataFrame.union, links, _join_leaves(leaves, threshold))
