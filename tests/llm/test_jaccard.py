import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipworks.llm import queries, regions
from clipworks.llm.components import connected_components
from clipworks.llm.jaccard import drop_near_duplicates, similarity_components
from clipworks.llm.regions import SetBatch, assign_cells, compute_link_matrix
from clipworks.llm.scratch import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_df,
    generate_text,
    spaced_words,
)
from tests.support import assert_same_rows, read_rows


def brute_force_clusters(rows, threshold=Fraction(3, 4)):
    sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w}
        for w in (spaced_words(t) for _, t in rows)
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingles in enumerate(sets):
        overlap_counts = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            {
                j
                for j, n in overlap_counts.items()
                if n >= threshold * (len(shingles) + len(sets[j]) - n)
            }
        )
    component_ids = {}
    for i in range(len(rows)):
        if i not in component_ids:
            visited, frontier = {i}, {i}
            while frontier := set().union(*(neighbors[j] for j in frontier)) - visited:
                visited |= frontier
            component_ids |= dict.fromkeys(
                visited, min({rows[j][0] for j in visited} - {None}, default=None)
            )
    return [
        (doc_id, len(sets[i]), len(neighbors[i]), component_ids[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def generate_near_duplicate_texts():
    """Generate a dense and a sparse cluster, a long chain, pairs at and below the threshold, and boilerplate."""
    chain_words = generate_text(3, 900).split()
    boundary_words = generate_text(4, 44).split()
    texts = [apply_random_edits(generate_text(1, 300), i, i % 4) for i in range(120)]
    texts += [
        apply_random_edits(generate_text(2, 120), i, 1 + i % 3) for i in range(90)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 800, 5)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    texts += [f"{generate_text(5, 60)} {generate_text(100 + i, i)}" for i in range(40)]
    texts += ["A b", "a\tB ", "a b c", "É", "é"]
    random.Random(0).shuffle(texts)
    return texts


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    actual_df = queries.jaccard_join(spark, sample_dir).select(
        "doc_id", "n_shingles", "n_links", "component_id"
    )
    assert_same_rows(actual_df, brute_force_clusters(rows))


@pytest.mark.parametrize(("threshold", "capacity"), [(0.75, 24), (0.4, 64)])
def test_partitioned_join_finds_each_link_exactly_once(spark, threshold, capacity):
    rows = [
        *enumerate(generate_near_duplicate_texts()),
        *EDGE_CASE_ROWS,
        (None, generate_text(1, 300)),
    ]
    actual_df = similarity_components(
        create_df(spark, rows, node=1, size=2, component_id=3), 5, threshold, capacity
    )
    assert_same_rows(actual_df, brute_force_clusters(rows, Fraction(str(threshold))))


def test_disabling_link_counts_preserves_components(spark):
    rows = list(
        enumerate(
            generate_near_duplicate_texts()
            + [apply_random_edits(generate_text(6, 150), i, i % 12) for i in range(300)]
        )
    )
    actual_df = similarity_components(
        create_df(spark, rows), capacity=24, count_links=False
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, size, component_id)
            for doc_id, size, _, component_id in brute_force_clusters(rows)
        ],
    )


def test_sparse_graph_is_repartitioned_instead_of_tiled(spark):
    sets = [np.arange(3 * node, 3 * node + 40 + node % 9) for node in range(8000)]
    rows = [
        (0, node, 1 + node % 2, len(elements), elements.tobytes())
        for node, elements in enumerate(sets)
    ]
    members_df = create_df(
        spark,
        rows,
        "region bigint, node bigint, copies bigint, size bigint, elements binary",
    )
    with ScratchSpace() as scratch, mock.patch.object(
        regions, "_tile", side_effect=AssertionError
    ):
        links_df = regions.join_regions(members_df, Fraction(3, 4), 256, True, scratch)
        link_counts = dict(links_df.groupBy("a").sum("n_links").collect())

    def is_link(a, b):
        return a != b and 4 * len({*sets[a]} & {*sets[b]}) >= 3 * len(
            {*sets[a]} | {*sets[b]}
        )

    candidates = {
        a: range(max(a - 5, 0), min(a + 6, len(sets))) for a in range(len(sets))
    }
    assert link_counts == {
        a: sum(1 + b % 2 for b in candidates[a] if is_link(a, b)) for a in candidates
    }


def test_empty_input_has_no_components(spark):
    assert similarity_components(create_df(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_component(spark):
    base_text = generate_text(1, 200)
    rows = [
        (5, base_text),
        *[(3, apply_random_edits(base_text, 1, 1))] * 2,
        (None, base_text),
        (5, "another text"),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(create_df(spark, rows, stays=1, row=2))
    assert_same_rows(deduplicated_df, [(*row, 1, 2) for row in (rows[1], *rows[4:])])


interval_strategy = st.builds(
    lambda start, size: range(start, start + size),
    st.integers(0, 60),
    st.integers(1, 20),
)
intervals = st.lists(interval_strategy, min_size=1, max_size=70)


def ranges_to_sets(ranges):
    return SetBatch(np.array([len(r) for r in ranges]), [np.array(r) for r in ranges])


@settings(deadline=None)
@given(
    intervals, intervals, st.sampled_from([Fraction(1, 4), Fraction(3, 4), Fraction(1)])
)
def test_linked_pair_is_compared_in_exactly_one_cell(ranges, pivots, threshold):
    linked = np.array(
        [
            [len({*a} & {*b}) >= threshold * len({*a} | {*b}) for a in ranges]
            for b in ranges
        ]
    )
    members, cells, is_replica, margins = assign_cells(
        ranges_to_sets(ranges), ranges_to_sets(pivots), threshold
    )
    comparison_counts = np.zeros(linked.shape, int)
    for cell in set(cells):
        in_cell = cells == cell
        pairs = np.ix_(members[in_cell], members[in_cell])
        comparison_counts[pairs] += ~np.outer(is_replica[in_cell], is_replica[in_cell])
        assert linked[pairs][
            np.add.outer(margins[in_cell], margins[in_cell]) >= 0
        ].all()
    assert (comparison_counts[linked] == 1).all()
    assert (
        (
            compute_link_matrix(ranges_to_sets(ranges), threshold)
            | np.eye(len(ranges), dtype=bool)
        )
        == linked
    ).all()


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(2000, i) for i in range(1000, 1500)]
        + [(7, 7)]
    )
    with ScratchSpace() as scratch:
        roots = dict(
            connected_components(
                create_df(spark, edges, "a bigint, b bigint"), scratch
            ).collect()
        )
    assert sorted(Counter(roots.values()).values()) == [301, 501]
    assert all(roots[a] == roots[b] for a, b in edges)
