"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from tests.llm.samples import with_clashing_columns
from txrisk.llm.audit_paths import HASH_MODULUS, Prefix
from txrisk.llm.conversations import find_min_cost_repairs, repair_conversations

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")

EDGE_CASE_TURNS = [
    (-1, None, None, None),
    (-2, 0, "system", "Be brief."),
    (-3, None, "assistant", "Before everything."),
    (-3, 5, "user", "Same turn?"),
    (-3, 5, "user", "Same turn?"),
    (-3, 5, "agent", "Zażółć 😀! \x0b\n"),
    (-3, 9, "", "\xa0"),
    (-4, -(2**63), "user", "word " * 400_000),
    (-4, 2**63 - 1, "User", " \t\r\x0c"),
    (None, 1, "assistant", "Nobody's."),
    (None, 0, "user", "Whose?"),
]


def enumerate_repairs(encoded_turns: str, roles: str = "", n_inserted: int = 0):
    """Yield the cost and audit string of every repair that gives a valid conversation with at most three insertions."""
    if not encoded_turns and VALID_ROLE_SEQUENCE.fullmatch(roles):
        yield 0, ""
    transitions = [(2, "I", role, encoded_turns) for role in "ua" if n_inserted < 3]
    if encoded_turns:
        role, fault, remaining = encoded_turns[0], encoded_turns[1], encoded_turns[2:]
        transitions.append((3, "D", "", remaining))
        if fault in "t-":
            transitions += [
                (fault == "t", "K", role, remaining),
                *((2 + (fault == "t"), "R", new_role, remaining) for new_role in "ua"),
            ]
    for edit_cost, edit, role, remaining in transitions:
        if any(
            VALID_ROLE_SEQUENCE.fullmatch(roles + role + suffix)
            for suffix in ("", "a", "ua")
        ):
            for cost, audit in enumerate_repairs(
                remaining, roles + role, n_inserted + (edit == "I")
            ):
                yield edit_cost + cost, edit + audit


def reference_summary(turns: list[tuple]) -> tuple:
    """Compute one conversation's expected summary by dynamic programming over suffixes, copying full strings."""
    normalized_turns = [(turn, role or "", text or "") for turn, role, text in turns]
    rows = sorted(
        normalized_turns,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        ),
    )
    faults = []
    for i, (_, role, text) in enumerate(rows):
        last_char = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        is_duplicate = (role, text) in [row[1:] for row in rows[:i]]
        faults.append(
            "b"
            if not last_char
            else "d" if is_duplicate else "-" if last_char in ".!?" else "t"
        )

    @cache
    def find_best_repair(i: int, prev_role: str, n_inserted: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if i == len(rows) and prev_role in ("", "a")
            else [(10**9, "", ())]
        )
        transitions = [
            (2, "I", role, "") for role in ("user", "assistant") if n_inserted < 2
        ]
        if i < len(rows):
            cost, audit, lines = find_best_repair(i + 1, prev_role, 0)
            candidates.append((cost + 3, "D" + audit, lines))
            if faults[i] in "t-":
                _, role, text = rows[i]
                edits = [(0, "K", role), (2, "R", "user"), (2, "R", "assistant")]
                transitions += [
                    (edit_cost + (faults[i] == "t"), edit, new_role, text)
                    for edit_cost, edit, new_role in edits
                ]
        for edit_cost, edit, role, text in transitions:
            if role and prev_role + role[0] in ("s", "u", "su", "ua", "au"):
                cost, audit, lines = (
                    find_best_repair(i, role[0], n_inserted + 1)
                    if edit == "I"
                    else find_best_repair(i + 1, role[0], 0)
                )
                candidates.append(
                    (edit_cost + cost, edit + audit, (f"{role}:{text}", *lines))
                )
        return min(candidates)

    cost, audit, lines = find_best_repair(0, "", 0)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    n_missing_turns = (
        min(max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    checksum = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        n_missing_turns,
        *map(faults.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
        checksum,
    )


def reference_summaries(turns: list[tuple]) -> dict:
    return {
        conv_id: reference_summary([row[1:] for row in turns if row[0] == conv_id])
        for conv_id in {row[0] for row in turns}
    }


def make_random_turns(seed: int, sizes: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool"]
    endings = [".", "!", "? ", "", "."]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn + 1, None]),
            roles[turn % 2] if rng.random() < 0.6 else rng.choice(roles),
            (
                f"{rng.randrange(size)}{rng.choice(endings)}"
                if rng.random() < 0.9
                else " "
            ),
        )
        for conv_id, size in enumerate(sizes)
        for turn in range(size)
    ]


@pytest.mark.parametrize("modulus", [HASH_MODULUS, 3, 1])
def test_prefixes_sort_lexicographically_despite_hash_collisions(modulus):
    rng = random.Random(modulus)
    nodes = [Prefix(modulus)]
    for _ in range(600):
        nodes.append(rng.choice(nodes[-4:]).then(rng.randrange(2)))
    for a, b in (rng.sample(nodes, 2) for _ in range(3000)):
        assert (a < b) == (a.symbols() < b.symbols())


def test_prefix_comparison_visits_logarithmic_number_of_nodes():
    common_prefix = Prefix().then(5)
    left = common_prefix.then(0)
    right = common_prefix.then(1)
    for _ in range(2**12):
        left, right = left.then(9), right.then(9)
    # Clear each parent's ancestor pointers so that a linear traversal fails but the longest jump still works.
    for node in (left, right):
        node.ancestors[0].ancestors = None
    assert left < right and not right < left


@pytest.mark.parametrize("modulus", [HASH_MODULUS, 2])
def test_min_cost_ties_resolve_to_lexicographically_smallest_audit(modulus):
    turn_codes = ["s-", "st", "u-", "ut", "a-", "at", "?-", "ub"]
    for codes in (
        codes for size in range(4) for codes in product(turn_codes, repeat=size)
    ):
        encoded_turns = "".join(codes)
        assert find_min_cost_repairs(encoded_turns, modulus=modulus)[0][1:] == min(
            enumerate_repairs(encoded_turns)
        ), encoded_turns


@pytest.mark.parametrize(
    "limits", [{}, {"segment_rows": 1}, {"segment_rows": 7, "segment_bytes": 1000}]
)
def test_summaries_match_reference_regardless_of_segment_limits(spark, limits):
    turns = (
        make_random_turns(1, [1, 2, 3, 4, 5, 6, 7, 8, 9] * 12 + [90]) + EDGE_CASE_TURNS
    )
    repairs = repair_conversations(
        with_clashing_columns(spark.createDataFrame(turns, TURN_SCHEMA)), **limits
    )
    assert {
        row[0]: row[1:] for row in repairs.summaries.collect()
    } == reference_summaries(turns)


def test_summaries_match_reference_with_multi_level_segment_merge(spark, monkeypatch):
    monkeypatch.setattr("txrisk.llm.conversations._PARTS_PER_JOIN", 6)
    # A single-role conversation has many equal-cost repairs, which exercises tie-breaking.
    single_role_turns = [(-99, turn, "user", f"{turn}.") for turn in range(61)]
    turns = make_random_turns(2, [3, 5, 40, 150]) + single_role_turns + EDGE_CASE_TURNS
    repairs = repair_conversations(
        spark.createDataFrame(turns, TURN_SCHEMA), segment_rows=2
    )
    assert {
        row[0]: row[1:] for row in repairs.summaries.collect()
    } == reference_summaries(turns)


def test_repair_produces_expected_edits_and_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 2, "assistant", "Hello!"),
        (1, 3, "user", "Why is the"),
        (1, 4, "user", " "),
        (1, 5, "user", "Because."),
    ]
    repairs = repair_conversations(spark.createDataFrame(turns, TURN_SCHEMA))
    assert list(
        map(
            tuple,
            repairs.edits.orderBy("step")
            .select("edit", "cost", "turn", "fault")
            .collect(),
        )
    ) == [
        ("K", 0, 0, None),
        ("I", 2, None, None),
        ("K", 0, 2, None),
        ("K", 1, 3, "truncated"),
        ("D", 3, 4, "blank"),
        ("R", 2, 5, None),
    ]
    repaired_turns = [
        f"{row.role}:{row.text}" for row in repairs.turns.orderBy("step").collect()
    ]
    assert repaired_turns == [
        "system:Be kind.",
        "user:",
        "assistant:Hello!",
        "user:Why is the",
        "assistant:Because.",
    ]


def test_short_conversation_plan_shuffles_once_and_handles_empty_input(spark):
    summaries_df = repair_conversations(
        spark.createDataFrame([], TURN_SCHEMA)
    ).summaries
    assert (
        summaries_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert summaries_df.isEmpty() and summaries_df.columns[-3:] == [
        "cost",
        "audit",
        "repaired_sha256",
    ]
