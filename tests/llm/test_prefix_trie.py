"""Tests for the conversation prefix trie. All chat turns defined here are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipworks.llm import prefix_trie, queries, sql
from clipworks.llm.conversation_reports import prefix_report
from clipworks.llm.conversations import chunk_conversations
from clipworks.llm.prefix_trie import SparseTable, build_trie
from clipworks.llm.scratch import ScratchSpace
from tests.llm.corpora import create_df
from tests.llm.plain_conversations import (
    EDGE_CASE_TURNS,
    TURNS_SCHEMA,
    generate_branching_turns,
    group_by_conversation,
    sha256,
    build_trie_report,
    write_turns,
)
from tests.support import assert_same_rows, read_rows, run_sql, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_report(rows, empty_conv_ids=()):
    conversations = {
        c: [turn[1:] for turn in turns]
        for c, turns in group_by_conversation(rows).items()
    }
    return build_trie_report(dict.fromkeys(empty_conv_ids, []) | conversations)


def expected_members(rows):
    """Return (min member ID, depth, member count, member ID) for each member of each prefix, ordered by depth."""
    members = defaultdict(list)
    for conv_id, turns in group_by_conversation(rows).items():
        for depth in range(len(turns) + 1):
            members[depth, *(turn[1:] for turn in turns[:depth])].append(conv_id)
    return [
        (min(ids), depth, len(ids), member)
        for (depth, *_), ids in sorted(members.items())
        for member in ids
    ]


@given(st.lists(st.integers(-1, 4), max_size=40))
def test_sparse_table_matches_linear_scan(values):
    table = SparseTable(np.array(values, np.int64))
    n = len(values)
    starts, thresholds = (x.ravel() for x in np.indices((n + 1, 5)))
    left = [
        next((i + 1 for i in reversed(range(s)) if values[i] < t), 0)
        for s, t in zip(starts, thresholds)
    ]
    right = [
        next((i for i in range(s, n) if values[i] < t), n)
        for s, t in zip(starts, thresholds)
    ]
    assert (
        table.reach(starts, thresholds, -1).tolist(),
        table.reach(starts, thresholds, 1).tolist(),
    ) == (left, right)
    first, last = np.triu_indices(n)
    assert table.least(first, last).tolist() == [
        min(values[a : b + 1]) for a, b in zip(first, last)
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"band_turns": 3, "block_size": 7, "piece_turns": 5},
        {"band_turns": 1, "block_size": 1, "piece_turns": 1},
    ],
    ids=["as shipped", "small cuts", "smallest cuts"],
)
def test_trie_matches_reference_for_any_chunk_size(spark, sizes):
    rows = [
        *generate_branching_turns(0, 30 if sizes.get("block_size") == 1 else 200, 12),
        *EDGE_CASE_TURNS,
    ]
    turns = create_df(
        spark,
        rows,
        TURNS_SCHEMA,
        depth=1,
        key=2,
        position=3,
        digest=4,
        piece=5,
        _source=6,
    )
    conv_ids_df = create_df(
        spark, [(-9,), (-9,), (None,), (-5,), (10**6,)], "conv_id bigint"
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            prefix_report(turns, conv_ids_df, **sizes),
            expected_report(rows, [-9, 10**6]),
        )


def test_interval_members_match_reference_across_blocks_and_bands(spark, monkeypatch):
    rows = [*generate_branching_turns(1, 120, 9), *EDGE_CASE_TURNS]
    monkeypatch.setattr(prefix_trie, "_RANKS_AT_ONCE", 5)
    with ScratchSpace() as scratch:
        trie = build_trie(
            create_df(spark, rows, TURNS_SCHEMA, member=1, rank=2),
            scratch,
            band_turns=3,
            block_size=7,
        )
        assert_same_rows(trie.members(), expected_members(rows))
        assert trie.deepest_shared(1000).collect() == []


def test_finds_longest_shared_prefix_per_conversation(spark, tmp_path):
    rows = [*generate_branching_turns(2, 200, 12), *EDGE_CASE_TURNS]
    deepest_nodes = {
        member: (member, *node)
        for *node, member in expected_members(rows)
        if node[-1] >= 3
    }
    assert_same_rows(
        queries.prefix_groups(spark, write_turns(tmp_path, rows), 3),
        deepest_nodes.values(),
    )


def test_sql_matches_reference_trie(tmp_path):
    rows = [*generate_branching_turns(0, 200, 12), *EDGE_CASE_TURNS]
    assert_same_rows(
        run_sql(sql.SHARED_PREFIXES, write_turns(tmp_path, rows)), expected_report(rows)
    )


def test_small_trie_matches_hand_computed_nodes(spark):
    conversations = {1: ["Hi", "Yes"], 2: ["Hi", "No"], 3: ["Hi"], 4: ["Hi", "Yes"]}
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    with ScratchSpace() as scratch:
        trie = build_trie(create_df(spark, rows, TURNS_SCHEMA), scratch)
        assert (
            trie.nodes.columns[2:]
            == "parent_conv_id n_chars n_convs n_children n_leaves saved_chars".split()
        )
        internal_nodes = [(1, 0, None, 0, 4, 1, 2, 9), (1, 1, 1, 2, 4, 2, 2, 9)]
        assert_same_rows(
            trie.nodes,
            [*internal_nodes, (1, 2, 1, 3, 2, 0, 1, 3), (2, 2, 1, 2, 1, 0, 1, 0)],
        )
        assert_same_rows(
            trie.ends.drop("part", "whole"), [(1, 1, [3]), (1, 2, [1, 4]), (2, 2, [2])]
        )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    assert_same_rows(
        prefix_report(create_df(spark, rows, TURNS_SCHEMA)).select("depth", "n_convs"),
        [(0, 2), (1, 2), (2, 2)],
    )


def test_root_node_requires_at_least_one_conversation(spark):
    empty_df = create_df(spark, [], TURNS_SCHEMA)
    assert prefix_report(empty_df).collect() == []
    assert_same_rows(
        prefix_report(empty_df, spark.range(2).toDF("conv_id")),
        [(0, 0, None, 2, 0, 1, 0, sha256("0,1"))],
    )


def test_skewed_conversation_of_identical_rows_is_split_across_tasks(spark):
    turns = spark.range(6000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 7) AS conv_id", "0 AS turn"
    )
    with ScratchSpace() as scratch, settings(spark, NO_COALESCE_CONF):
        chunks = chunk_conversations(turns, scratch, piece_turns=200)
        task_stats = chunks.split.groupBy(F.shiftright("piece", 32)).agg(
            F.sum(F.size("turns")), F.max(F.size("turns"))
        )
        assert all(
            n_turns <= 1500 and max_chunk_size <= 200
            for _, n_turns, max_chunk_size in task_stats.collect()
        )
        assert_same_rows(
            chunks.numbered().filter("conv_id = 7").select("position"), zip(range(4000))
        )


def test_sample_data_matches_reference_and_sql(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    report = queries.shared_prefixes(spark, sample_dir)
    assert_same_rows(report, expected_report(rows))
    assert_same_rows(report, run_sql(sql.SHARED_PREFIXES, sample_dir))
