import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipworks.llm import queries, sql, vector_search
from clipworks.llm.vector_search import build_index, quantize, search
from tests.llm.corpora import create_df, run_sql
from tests.support import assert_same_rows, read_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, query_rows, k, skip_own_id):
    for query_id, query in query_rows:
        scores = {
            i: sum(a * b for a, b in zip(query, x))
            for i, x in rows
            if not (skip_own_id and i == query_id)
        }
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for i, score in scores.items()
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


def generate_clustered_vectors(n, seed):
    centroids = np.random.default_rng(0).integers(-1000, 1000, (12, 6))
    rng = np.random.default_rng(seed)
    return list(
        enumerate(
            (centroids[rng.integers(0, 12, n)] + rng.integers(-30, 30, (n, 6))).tolist()
        )
    )


def test_sample_data_matches_sql_and_brute_force(spark, sample_dir):
    report = queries.nearest_vectors(spark, sample_dir)
    assert_same_rows(report, run_sql(sql.NEAREST_VECTORS, sample_dir))
    embeddings = read_rows(sample_dir, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    assert_same_rows(
        report,
        brute_force_top_k(rows, [row for row in rows if row[0] % 100 == 0], 10, True),
    )


@pytest.mark.parametrize(
    ("tile_side", "block_values"),
    [(32, 1 << 18), (4, 30)],
    ids=["one team", "many teams"],
)
def test_search_is_exact_with_many_segments_and_skewed_data(
    spark, monkeypatch, tile_side, block_values
):
    monkeypatch.setattr(vector_search, "TILE_SIDE", tile_side)
    monkeypatch.setattr(vector_search, "_BLOCK_VALUES", block_values)
    rows = generate_clustered_vectors(2000, 1) + [
        (5000 - i, [900, 0, -900, 900, 0, 900]) for i in range(1000)
    ]
    query_rows = [
        *generate_clustered_vectors(60, 2),
        rows[-1],
        (-1, [0] * 6),
        (-2, [10**6] * 6),
    ]
    index = build_index(
        create_df(spark, rows, VECTORS_SCHEMA, pivot=1),
        n_pivots=16,
        sample_size=300,
        segment_values=600,
    )
    assert index.segments.count() >= 30
    assert_same_rows(
        search(index, create_df(spark, query_rows, VECTORS_SCHEMA, rank=1), k=7),
        brute_force_top_k(rows, query_rows, 7, False),
    )


def test_triangle_inequality_prunes_most_comparisons(spark, monkeypatch):
    rows = generate_clustered_vectors(6000, 1)
    comparison_counts = []
    inner_products = vector_search._inner_products
    index = build_index(create_df(spark, rows, VECTORS_SCHEMA))
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda q, x: comparison_counts.append(len(x)) or inner_products(q, x),
    )
    *_, (_, _, _, kth_score) = brute_force_top_k(rows, rows[:1], 10, False)
    query_block = {
        "query_ids": [0],
        "queries": np.array(rows[0][1]).tobytes(),
        "floors": [(0, kth_score)],
    }
    for segment in index.segments.toArrow().to_pylist():
        list(
            vector_search._search_segment(index.space, 10, False, query_block | segment)
        )
    assert 10 <= sum(comparison_counts) < len(rows) / 3


def test_search_handles_edge_case_vectors_and_empty_input(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, [3, 4, 5]),
        (3, []),
        (4, [2**62, 1]),
        (5, [-(2**62), 0]),
        (6, [2**30 + 1, -1]),
    ]
    vectors_df = create_df(
        spark,
        [
            *valid_rows,
            (1, [3, 4]),
            (2, [0, 0]),
            (None, [9, 9]),
            (7, None),
            (8, [1, None]),
        ],
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        search(build_index(vectors_df), vectors_df, skip_own_id=True),
        brute_force_top_k(valid_rows, valid_rows, 10, True),
    )
    assert (
        search(build_index(create_df(spark, [], VECTORS_SCHEMA)), vectors_df).collect()
        == []
    )
    assert (
        search(build_index(vectors_df), create_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
    ]
    quantized_df = create_df(spark, rows, "embedding array<float>").select(
        quantize(F.col("embedding"))
    )
    assert_same_rows(quantized_df, [([512, -1],), ([],), *[(None,)] * 4])
