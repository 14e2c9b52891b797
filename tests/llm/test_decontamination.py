from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clipworks.llm import queries, sql
from clipworks.llm.decontamination import benchmark_windows, mark_overlaps, winnow
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    tokenize_alphanumeric,
    create_df,
    generate_text,
    run_sql,
    uses_python_execution,
)
from tests.support import assert_same_rows, read_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(rows, items):
    ids_by_window = {}
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            ids_by_window.setdefault(tuple(words[i : i + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words, hits, matched_ids = tokenize_alphanumeric(text), set(), set()
        for size in set(map(len, ids_by_window)):
            for i in range(len(words) - size + 1):
                if item_ids := ids_by_window.get(tuple(words[i : i + size])):
                    hits.update(range(i, i + size))
                    matched_ids |= item_ids
        starts = sorted(i for i in hits if i - 1 not in hits)
        ends = sorted(i + 1 for i in hits if i + 1 not in hits)
        yield doc_id, len(words), len(hits), starts, ends, sorted(matched_ids - {None})


def test_sample_matches_sql_and_brute_force(spark, sample_dir):
    report_df = queries.benchmark_overlap(spark, sample_dir)
    assert_same_rows(report_df, run_sql(sql.BENCHMARK_OVERLAP, sample_dir))
    assert not uses_python_execution(report_df)

    rows, items = (
        [tuple(row.values())[:2] for row in read_rows(sample_dir, x)]
        for x in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, _, item_ids in brute_force_contamination(
            rows, items
        )
    ]
    assert_same_rows(report_df, expected)


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_finds_all_window_occurrences(spark, broadcast_limit):
    long_item = generate_text(1, 30).split()
    items = [
        (1, " ".join(long_item)),
        (1, " ".join(long_item)),
        (2, " ".join(long_item[5:20])),
        (None, "without an id"),
        (3, None),
    ]
    items += [(4, "?!"), (5, "ONE"), (6, "la " * 12), (7, "école")] + [
        (10 + n, generate_text(n, n, 2)) for n in range(3, 14)
    ]
    rows = [
        (
            i,
            f"{generate_text(i, i)} {', '.join(long_item[i : i + 9 + i % 3]).upper()} end",
        )
        for i in range(22)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (30, "la " * 9),
        (31, "la " * 40),
        *((40 + i, generate_text(50 + i, 150, 2)) for i in range(20)),
    ]
    docs = create_df(spark, rows, key=1, spans=2, row=3)
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA, passage=1)
    overlaps_df = mark_overlaps(docs, benchmark_df, broadcast_limit=broadcast_limit)
    actual_df = overlaps_df.select(
        "doc_id", "n_words", "n_hit", "spans.start", "spans.end", "item_ids"
    )
    assert_same_rows(actual_df, brute_force_contamination(rows, items))


def test_shared_windows_are_deduplicated_before_join(spark):
    instruction = generate_text(1, 12)
    items = [(i, f"{instruction} question{i}") for i in range(2000)]
    rows = [
        (1, f"{instruction} " * 500),
        (2, f"{instruction.split(maxsplit=3)[-1]} question7"),
        (3, generate_text(2, 50)),
    ]
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    assert benchmark_windows(benchmark_df, 10).count() == 3 + len(items)
    overlaps_df = mark_overlaps(create_df(spark, rows), benchmark_df)
    actual_df = overlaps_df.select(
        "doc_id", "n_words", "n_hit", "spans.start", "spans.end", "item_ids"
    )
    assert_same_rows(actual_df, brute_force_contamination(rows, items))


def test_winnowing_bounds_fingerprint_density_and_gaps(spark):
    words = F.split(F.lit(generate_text(0, 5000)), " ")
    positions = (
        spark.range(1)
        .select(F.explode(F.array(words)))
        .select(winnow(F.col("col"), 5, 10).position)
        .first()[0]
    )
    assert 0.25 < len(positions) / 5000 < 0.32
    assert max(b - a for a, b in zip([-1, *positions], [*positions, 4996])) <= 6


def test_handles_empty_input(spark):
    assert (
        mark_overlaps(
            create_df(spark, []), create_df(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert_same_rows(
        mark_overlaps(
            create_df(spark, [(1, "a b")]), create_df(spark, [], ITEMS_SCHEMA)
        ),
        [(1, "a b", 2, 0, [], [])],
    )
