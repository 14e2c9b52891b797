"""Synthetic conversations and pure-Python reference implementations of the conversation operators."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (None, 0, "user", "A turn of no conversation."),
    (-5, None, "assistant", "A turn without a number."),
    (-5, 7, None, "A turn without a role."),
    (-5, 9, "user", None),
    (-4, None, None, None),
    *[(-3, 2, "user", "The same row thrice.")] * 3,
    (-2, 0, "user", "Ünï 漢字 😀 \x00 ends in white space? \t\r\n\x0b\x0c"),
    (-2, 10**15, "assistant", "x" * 300_000 + "!"),
    (-1, 0, "user", "\xa0"),
    (-1, 1, "User", "\x1f"),
    (2**62, 0, "use", "r: and role run together."),
    (2**62 + 1, 0, "user", ": and role run together."),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_turns(data_dir, rows):
    columns = dict(zip(("conv_id", "turn", "role", "text"), zip(*rows)))
    pq.write_table(pa.table(columns), data_dir / "conversations.parquet")
    return str(data_dir)


def group_by_conversation(rows):
    """Map each conversation ID to its sorted (turn, role, text) tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        c: sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        for c, turns in conversations.items()
    }


def build_trie_report(conversations):
    """Return one row per prefix trie node. ``conversations`` maps each ID to its (role, text) pairs."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    chars_saved = defaultdict(int)
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            chars_saved[node[:depth]] += (len(ids) - 1) * len(
                node[-1][1] if node else ""
            )
    return [
        (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            leaf_counts[node],
        )
        + (
            chars_saved[node],
            sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node))),
        )
        for node, ids in ids_by_prefix.items()
    ]


def find_first_violations(turns):
    violations, seen = [], set()
    for _, role, text in turns:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        is_truncated = not stripped.endswith((".", "!", "?"))
        violations.append(
            "blank"
            if not stripped
            else "duplicate" if (role, text) in seen else is_truncated and "truncated"
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns):
    """Return the cost, audit string and repaired (role, text) pairs, using best-first search on (cost, audit)."""
    violations = find_first_violations(turns)
    heap = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, position, initials, repaired = heapq.heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:], len(audit)) in visited
        ):
            continue
        visited.add((position, initials[-1:], len(audit)))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            (_, role, text), penalty = turns[position], 5 * (
                violations[position] == "truncated"
            )
            edits.append((2, "D", 1, []))
            if violations[position] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + 1, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op_code, step, new_turns in edits:
            next_initials = initials + "".join(role[:1] or "?" for role, _ in new_turns)
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op_code,
                    position + step,
                    next_initials,
                    (*repaired, *new_turns),
                ),
            )


def build_repair_row(conv_id, turns):
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    violations = find_first_violations(turns)
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])
    )
    cost, audit, repaired = find_min_cost_repair(turns)
    counts = (
        violations.count(violation) for violation in ("blank", "duplicate", "truncated")
    )
    return (
        conv_id,
        n_gaps,
        *counts,
        n_invalid_transitions,
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired))),
    )


def generate_branching_turns(seed, n_conversations, max_turns):
    """Generate conversations from a few distinct turns, so that many share long prefixes or are identical."""
    rng = random.Random(seed)
    choices = [("user", "é")] * 6 + [("user", "long"), ("assistant", "é"), ("user", "")]
    conv_ids = rng.sample(range(10 * n_conversations), n_conversations)
    return [
        (c, 3 * turn, *rng.choice(choices))
        for c in conv_ids
        for turn in range(rng.randint(1, max_turns))
    ]


def generate_invalid_turns(seed, n_conversations, max_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "system", "tool", "agent"]
    return [
        (c, rng.randrange(2 * max_turns), rng.choice(roles), rng.choice(texts))
        for c in range(n_conversations)
        for texts in [
            ["", "cut", *(f"Text {n}." for n in range(rng.choice([2, 8, 40])))]
        ]
        for _ in range(rng.randint(1, max_turns))
    ]
