"""Exact Jaccard similarity join on word shingles, and near-duplicate removal built on it.

Similar pairs (links) are found by the metric-space join in ``regions``. Pivots alone cannot separate
unrelated documents, which are at distance 1 from everything and so fall in every window. Documents
are therefore first partitioned by prefix filtering into regions that no link can cross: two linked
documents must share one of their rarest shingles.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clipworks.llm import ngrams
from clipworks.llm.components import connected_components
from clipworks.llm.expressions import row_identity
from clipworks.llm.ngrams import WordBlock
from clipworks.llm.regions import join_regions
from clipworks.llm.scratch import ScratchSpace, broadcast_if_small, store
from clipworks.operators.joins import join_lookup


def _extract_shingles(
    block: WordBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles and its sorted distinct (document index, shingle index) pairs as two arrays."""
    is_shingle = block.positions >= np.minimum(block.lengths, width)[block.owners] - 1
    shingles, shingle_indices = ngrams.factorize(block.grams(width)[is_shingle])
    pairs = np.sort(block.owners[is_shingle] << 32 | shingle_indices)
    pairs = pairs[ngrams.run_starts(pairs)]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _distinct_shingles_per_document(width: int, block: WordBlock) -> np.ndarray:
    shingles, _, shingle_indices = _extract_shingles(block, width)
    return shingles[shingle_indices]


def _profile_block(
    width: int, threshold: Fraction, block: WordBlock, totals: pa.Table
) -> dict:
    """Reduce each document to its set size and the shingles it shares with other documents, rarest first.

    A document with too few shared shingles cannot be linked and gets a null digest. Among identical sets
    in a block, only the first stores its shingles. If two documents are linked, the ``prefix`` of the
    larger intersects the first ``n_leading`` shingles in the prefix of the smaller.
    """
    shingles, doc_indices, shingle_indices = _extract_shingles(block, width)
    n_docs = len(block.lengths)
    sizes = np.bincount(doc_indices, minlength=n_docs)
    frequencies = ngrams.unpack(totals["totals"], np.int64)[shingle_indices]
    shared_indices = np.flatnonzero(frequencies)
    offsets = doc_indices[shared_indices].searchsorted(np.arange(n_docs + 1))
    is_candidate = (sizes > 0) & (
        np.diff(offsets) * threshold.denominator >= sizes * threshold.numerator
    )

    digests, elements, prefixes, n_leading = ([None] * n_docs for _ in range(4))
    seen_digests = set()
    for doc in np.flatnonzero(is_candidate):
        doc_shared = shared_indices[offsets[doc] : offsets[doc + 1]]
        size = int(sizes[doc])
        sorted_shingles = shingles[
            shingle_indices[doc_shared[frequencies[doc_shared].argsort(kind="stable")]]
        ].view(np.int64)
        digests[doc] = xxh3_128_digest(
            shingles[shingle_indices[slice(*doc_indices.searchsorted([doc, doc + 1]))]]
        )
        if digests[doc] not in seen_digests:
            seen_digests.add(digests[doc])
            elements[doc], prefixes[doc] = (
                sorted_shingles.tobytes(),
                sorted_shingles[: len(doc_shared) - ceil(threshold * size) + 1],
            )
            n_leading[doc] = (
                len(doc_shared) - ceil(2 * threshold / (1 + threshold) * size) + 1
            )
    return {
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "elements": pa.array(elements, pa.binary()),
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "n_leading": pa.array(n_leading, pa.int64()),
    }


def _build_profiles(
    docs: DataFrame, width: int, threshold: Fraction, output_scratch: ScratchSpace
) -> DataFrame:
    with ScratchSpace() as scratch:
        blocks = scratch.store(ngrams.build_word_blocks(docs))
        shingle_fn = partial(_distinct_shingles_per_document, width)
        shuffle_stages = ngrams.plan_shuffle_stages(blocks)
        totals = scratch.store(
            ngrams.compute_corpus_totals(
                blocks, blocks, shingle_fn, shuffle_stages, min_count=2
            )
        )
        profile_schema = "size bigint, digest binary, elements binary, prefix array<bigint>, n_leading bigint"
        profiles = ngrams.map_with_totals(
            blocks, totals, partial(_profile_block, width, threshold), profile_schema
        )
        return output_scratch.store(
            profiles.withColumn("node", F.monotonically_increasing_id())
        )


def _assign_regions(
    nodes: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return ``node, region`` for each candidate set, such that linked sets are in the same region.

    Applies a positional filter: two sets do not overlap before their first common shingle, so the remainder
    of the larger must be enough to reach the threshold with the smallest set that has it as a leading shingle.
    """
    postings = nodes.select(
        "node",
        "size",
        "n_leading",
        F.size("prefix").alias("n_prefix"),
        F.posexplode("prefix"),
    )
    postings = postings.withColumnsRenamed(
        {"pos": "place", "col": "shingle", "node": "a"}
    )
    prefix_index = postings.filter("place < n_leading").groupBy("shingle")
    prefix_index = prefix_index.agg(
        F.min("a").alias("b"), F.min("size").alias("smallest")
    )
    numerator, denominator = threshold.as_integer_ratio()
    n_remaining_expr = f"n_prefix - place + ({numerator} * size - 1) div {denominator}"
    edges = join_lookup(postings, prefix_index, "shingle").filter(
        f"{numerator + denominator} * ({n_remaining_expr}) >= {numerator} * (size + smallest)"
    )
    return connected_components(
        edges.select("a", "b").distinct(), scratch
    ).withColumnRenamed("root", "region")


def similarity_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    capacity: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id, n_shingles, n_links`` (the number of other rows linked to it) and ``component_id``
    (the smallest id in its connected component) for every row. Ids may be of any orderable type.
    Identical sets are deduplicated before the join. ``capacity``, the number of sets a task compares
    at a time, affects only performance. If ``count_links`` is false, ``n_links`` is omitted and
    near-duplicates already known to be connected are not compared.

    A text shorter than ``width`` words is a single shingle. Null and empty texts have no shingles or links.
    Duplicate rows are treated as exact copies. Rows with a null id still connect other rows, and
    ``component_id`` is null only if all ids in the component are. Empty input produces no rows.
    Other columns are ignored.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    if width < 1 or capacity < 2 or not 0 < exact_threshold <= 1:
        raise ValueError(
            "Needed are a width from 1, a capacity from 2, and a threshold above 0 and up to 1."
        )
    with ScratchSpace() as scratch:
        profiles = _build_profiles(docs, width, exact_threshold, scratch)
        candidates = profiles.filter("digest IS NOT NULL")
        agg_exprs = (
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
        )
        distinct_sets = scratch.store(candidates.groupBy("digest").agg(*agg_exprs))
        regions = _assign_regions(
            candidates.join(distinct_sets, "node", "left_semi"),
            exact_threshold,
            scratch,
        )
        regions_with_counts = regions.join(
            distinct_sets.select("node", "copies"), "node"
        )
        members = candidates.select("node", "size", "elements").join(
            regions_with_counts, "node"
        )
        links = scratch.store(
            join_regions(members, exact_threshold, capacity, count_links, scratch)
        )

        sets_with_roots = distinct_sets.join(
            connected_components(links.select("a", "b"), scratch), "node", "left"
        )
        external_link_counts = links.groupBy(F.col("a").alias("node")).agg(
            F.sum("n_links").alias("outside")
        )
        n_links = F.expr("copies - 1 + coalesce(outside, 0)")
        root = F.coalesce("root", "node").alias("root")
        sets_with_roots = sets_with_roots.join(
            external_link_counts, "node", "left"
        ).select("digest", "first_id", root, n_links.alias("n_links"))
        sets_with_roots = scratch.store(sets_with_roots)
        labeled_sets = join_lookup(
            sets_with_roots,
            sets_with_roots.groupBy("root").agg(
                F.min("first_id").alias("component_id")
            ),
            "root",
        )
        labeled_docs = join_lookup(
            candidates,
            labeled_sets.select("digest", "n_links", "component_id"),
            "digest",
        )
        singletons = profiles.filter("digest IS NULL").select(
            "doc_id", "size", F.lit(0), F.col("doc_id").alias("own")
        )
        result = labeled_docs.selectExpr(
            "doc_id", "size AS n_shingles", "n_links", "component_id"
        ).union(singletons)
        return store(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``similarity_components``, preserving all columns.

    Texts without words have no links and are always kept. Other rows with the same id and text are
    deduplicated, and a row with a null id is kept only if all ids in its component are null.
    """
    keyed_docs = docs.select(
        row_identity().alias("doc_id"), "text", F.struct("*").alias("row")
    )
    non_empty_docs = similarity_components(
        keyed_docs, width, threshold, count_links=False
    ).filter("n_shingles > 0")
    keep_flags = non_empty_docs.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
    ).count()
    duplicate_keys = store(keep_flags.filter("NOT stays OR count > 1").drop("count"))
    flagged_docs = keyed_docs.join(broadcast_if_small(duplicate_keys), "doc_id", "left")
    deduplicated = flagged_docs.filter("stays").dropDuplicates(["doc_id"])
    return flagged_docs.filter("stays IS NULL").union(deduplicated).select("row.*")
