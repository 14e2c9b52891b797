"""Tests for conversation repair. All chat turns defined here are synthetic."""

from itertools import product

import pytest

from clipworks.llm import queries, sql
from clipworks.llm.conversation_reports import structure_report
from clipworks.llm.repair import repair_conversations, repaired_turns
from clipworks.llm.scratch import ScratchSpace
from tests.llm.corpora import create_df
from tests.llm.plain_conversations import (
    EDGE_CASE_TURNS,
    TURNS_SCHEMA,
    group_by_conversation,
    find_min_cost_repair,
    generate_invalid_turns,
    build_repair_row,
    sha256,
    write_turns,
)
from tests.support import assert_same_rows, read_rows, run_sql, settings


def expected_report(rows):
    return [
        build_repair_row(*conversation)
        for conversation in group_by_conversation(rows).items()
    ]


@pytest.mark.parametrize("piece_turns", [8192, 7, 1])
def test_repairs_match_reference_for_any_chunk_size(spark, piece_turns):
    rows = [
        *generate_invalid_turns(piece_turns, 60 if piece_turns == 1 else 300, 14),
        *EDGE_CASE_TURNS,
    ]
    rows += [
        (1000, turn, role, text)
        for turn, (_, _, role, text) in enumerate(generate_invalid_turns(0, 12, 14))
    ]
    turns = create_df(
        spark, rows, TURNS_SCHEMA, piece=1, turns=2, audit=3, cost=4, whole=5, _source=6
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            structure_report(turns, piece_turns=piece_turns), expected_report(rows)
        )


def test_all_short_conversations_match_reference(spark):
    turn_templates = list(
        product(("system", "user", "assistant", "tool"), ("Turn {}.", "Cut {}"))
    ) + [("user", " ")]
    conversations = [
        conv
        for n_turns in range(1, 5)
        for conv in product(turn_templates, repeat=n_turns)
    ]
    rows = [
        (c, n, role, text.format(n))
        for c, conv in enumerate(conversations)
        for n, (role, text) in enumerate(conv)
    ]
    assert_same_rows(
        structure_report(create_df(spark, rows, TURNS_SCHEMA)), expected_report(rows)
    )


def test_repair_matches_hand_computed_edits(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because."),
        ("user", "And th"),
    ]
    turns = create_df(
        spark, [(1, 2 * n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
    )
    transcript = "system:Be brief.\nuser:Why?\nassistant:Because."
    assert_same_rows(
        structure_report(turns), [(1, 4, 0, 1, 1, 3, 5, "KKDRD", sha256(transcript))]
    )
    with ScratchSpace() as scratch:
        repaired = repaired_turns(repair_conversations(turns, scratch)).select(
            "turn", "edit", "source_turn"
        )
        assert_same_rows(repaired, [(0, "K", 0), (1, "K", 2), (2, "R", 6)])


def test_repair_renumbers_across_chunks_and_inserts_missing_turns(spark):
    roles = ["user", "assistant"] * 5
    rows = generate_invalid_turns(1, 40, 20) + [
        (99, n, role, f"Turn {n}.") for n, role in enumerate([*roles, "user", *roles])
    ]
    rows += [(98, n, role, f"Turn {n}.") for n, role in enumerate([*roles, *roles[1:]])]
    expected = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in group_by_conversation(rows).items()
        for turn_index, turn in enumerate(find_min_cost_repair(turns)[2])
    ]
    with ScratchSpace() as scratch:
        repaired = repaired_turns(
            repair_conversations(
                create_df(spark, rows, TURNS_SCHEMA), scratch, piece_turns=4
            )
        )
        assert_same_rows(repaired.select("conv_id", "turn", "role", "text"), expected)


def test_repaired_conversations_query_matches_reference(spark, tmp_path):
    rows = [*generate_invalid_turns(2, 100, 14), *EDGE_CASE_TURNS]
    repairs = {
        conv_id: find_min_cost_repair(turns)[2]
        for conv_id, turns in group_by_conversation(rows).items()
    }
    repaired = queries.repaired_conversations(spark, write_turns(tmp_path, rows)).drop(
        "edit", "source_turn"
    )
    assert_same_rows(
        repaired,
        [(c, n, *turn) for c, turns in repairs.items() for n, turn in enumerate(turns)],
    )


def test_sql_matches_reference_repairs(tmp_path):
    rows = [*generate_invalid_turns(3, 300, 14), *EDGE_CASE_TURNS]
    assert_same_rows(
        run_sql(sql.CONVERSATION_REPAIRS, write_turns(tmp_path, rows)),
        expected_report(rows),
    )


def test_empty_conversations_need_no_edits(spark):
    empty_df = create_df(spark, [], TURNS_SCHEMA)
    assert structure_report(empty_df).collect() == []
    conv_ids_df = create_df(spark, [(3,), (3,), (None,)], "conv_id bigint")
    assert_same_rows(
        structure_report(empty_df, conv_ids_df), [(3, 0, 0, 0, 0, 0, 0, "", sha256(""))]
    )


def test_sample_data_matches_reference_and_sql(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    report = queries.conversation_repairs(spark, sample_dir)
    assert_same_rows(report, expected_report(rows))
    assert_same_rows(report, run_sql(sql.CONVERSATION_REPAIRS, sample_dir))
