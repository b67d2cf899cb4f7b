"""Tests comparing conversation repair with a reference search over all edits. All turns are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest

from meterlake.llm.conversations import COUNT_COLUMNS, EditCosts, repair_conversations
from meterlake.llm.viterbi import Decoder
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS
from tests.support import make_df, get_physical_plan

TURN_TYPES = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
ROLES = ["user", "assistant"]


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        truncated = (
            "truncated" if non_whitespace and non_whitespace[-1] not in ".!?" else None
        )
        violations.append(
            "blank"
            if not non_whitespace
            else "duplicate" if (role, text) in seen else truncated
        )
        seen.add((role, text))
    return violations


def find_min_cost_edits(
    rows: list[tuple], costs: EditCosts, exhaustive: bool
) -> tuple[int, str, list[tuple]]:
    """Search edits in (cost, audit) order, visiting each (row, last role) once unless ``exhaustive``."""
    violations = find_violations(rows)
    queue = [(0, "", "", 0, [])]
    visited = set()
    while True:
        cost, audit, role_codes, index, messages = heapq.heappop(queue)
        state = (
            index,
            role_codes if exhaustive else role_codes[-1:],
            exhaustive and audit,
        )
        if state in visited or not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        visited.add(state)
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, messages
        edits = [(costs.insert, "I", 0, [(None, role, "")]) for role in ROLES]
        if index < len(rows):
            edits.append((costs.delete, "D", 1, []))
        if index < len(rows) and violations[index] in (None, "truncated"):
            (turn, _, text), penalty = rows[index], (
                costs.truncated if violations[index] else 0
            )
            edits.append((penalty, "K", 1, [rows[index]]))
            edits += [
                (costs.rerole + penalty, "R", 1, [(turn, role, text)]) for role in ROLES
            ]
        for edit_cost, edit, consumed, added in edits:
            next_role_codes = role_codes + "".join(
                role[:1] or "?" for _, role, _ in added
            )
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    next_role_codes,
                    index + consumed,
                    messages + added,
                ),
            )


def reference_repairs(turns: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    """Compute the expected counts, audit string and messages for each conversation."""
    conversations, repairs = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        turn_numbers = {turn for turn, _, _ in rows if turn is not None}
        violations = find_violations(rows)
        repairs[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(violations.count, ("blank", "duplicate", "truncated")),
            sum(
                prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
                for prev, curr in pairwise(rows)
            ),
            *find_min_cost_edits(rows, costs, exhaustive=len(rows) <= 4),
        )
    return repairs


def collect_repairs(parts: list) -> dict:
    """Combine the operator's output rows into the format returned by ``reference_repairs``."""
    conversations = defaultdict(list)
    for part in sorted(parts, key=lambda part: part.number):
        conversations[part.conv_id].append(part)
    for conv_parts in conversations.values():
        assert [part.number for part in conv_parts] == list(range(len(conv_parts)))
        assert [part for part in conv_parts if part.is_last] == conv_parts[-1:]
    return {
        conv_id: (
            *(sum(part[name] for part in conv_parts) for name in COUNT_COLUMNS),
            "".join(part.audit for part in conv_parts),
            [tuple(message) for part in conv_parts for message in part.messages],
        )
        for conv_id, conv_parts in conversations.items()
    }


def generate_random_turns(lengths: list[int], seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id or None,
            rng.choice([None, *range(2 * length)]),
            rng.choice([*ROLES * 3, "system", "system", "tool", None]),
            rng.choice(
                [
                    None,
                    " \n",
                    "Again.",
                    "cut",
                    *(f"Said {rng.random()}{suffix}" for suffix in ".!? "),
                ]
            ),
        )
        for conv_id, length in enumerate(lengths)
        for _ in range(length)
    ]


def test_applies_expected_edit_for_each_violation_type(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi! "),
        (1, 5, "user", "And now"),
    ]
    result_df = repair_conversations(make_df(spark, TURN_TYPES, turns))
    prefix = [turns[0][1:], turns[1][1:]]
    assert collect_repairs(result_df.collect()) == {
        1: (2, 0, 1, 1, 3, 11, "KKDRD", [*prefix, (2, "assistant", "Hi! ")])
    }
    # "KKDRKI" has the same cost here but loses the lexicographic tie-break.
    no_penalty_df = repair_conversations(
        make_df(spark, TURN_TYPES, turns), EditCosts(truncated=0)
    )
    suffix = [(None, "assistant", ""), (2, "user", "Hi! "), (5, "assistant", "And now")]
    assert collect_repairs(no_penalty_df.collect()) == {
        1: (2, 0, 1, 1, 3, 10, "KKDIKR", prefix + suffix)
    }
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("Exchange") == 1
    )


@pytest.mark.parametrize(
    ("part_rows", "costs"),
    [
        (5_000, EditCosts()),
        (1, EditCosts()),
        (3, EditCosts(1, 2, 1, 1)),
        (7, EditCosts(9, 5, 2, 0)),
    ],
)
def test_repairs_match_reference_for_any_part_size(spark, part_rows, costs):
    turns = generate_random_turns([40, *list(range(1, 10)) * 40, 300], seed=part_rows)
    result_df = repair_conversations(
        make_df(spark, TURN_TYPES, turns), costs, part_rows
    )
    assert collect_repairs(result_df.collect()) == reference_repairs(turns, costs)


def test_tie_at_first_turn_is_resolved_by_last_turn(spark):
    turns = [
        (length, i, "user", f"Line {i}.")
        for length in (600, 601)
        for i in range(length)
    ]
    for part_rows in (50, 5_000):
        repairs = collect_repairs(
            repair_conversations(
                make_df(spark, TURN_TYPES, turns), part_rows=part_rows
            ).collect()
        )
        assert [repairs[length][-2] for length in (600, 601)] == [
            "KR" * 300,
            "KI" + "KR" * 300,
        ]


def test_splits_conversation_of_duplicate_turns_into_parts(spark):
    turns = [(1, 0, "user", "Same.")] * 3_000 + generate_random_turns([3, 0, 5])
    parts = repair_conversations(
        make_df(spark, TURN_TYPES, turns), part_rows=100
    ).collect()
    assert max(len(part.audit.replace("I", "")) for part in parts) <= 100
    assert collect_repairs(parts) == reference_repairs(turns)


def test_decoder_retains_only_unresolved_suffix():
    rng = random.Random(0)
    decoder = Decoder(0, slack=9)
    num_decoded = 0
    peak_nodes = 0
    for _ in range(20_000):
        # State 0 has a self-loop but is unreachable from other states; the slack exists to prune it.
        transitions = {
            state: [(target, rng.randint(0, 9), target) for target in (1, 2, 3)]
            for state in range(4)
        }
        transitions[0].append((0, 9, 0))
        num_decoded += len(decoder.step(transitions))
        peak_nodes = max(peak_nodes, decoder.nodes)
    assert peak_nodes < 60 and num_decoded > 19_950
    assert num_decoded + len(decoder.end_in(1)) == 20_000 and decoder.nodes == 1


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


@pytest.mark.parametrize("part_rows", [4, 5_000])
def test_handles_edge_case_rows_and_empty_input(spark, part_rows):
    turns = [
        (i % 2 or None, i, ROLES[i % 3 % 2], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns += [(None,) * 4] * 2
    extra_cols = (
        f"'own' AS `{name}`"
        for name in (*CONFLICTING_COLUMNS, "place", "part", "fault", "number", "cost")
    )
    turns_df = make_df(spark, TURN_TYPES, turns).selectExpr("*", *extra_cols)
    assert collect_repairs(
        repair_conversations(turns_df, part_rows=part_rows).collect()
    ) == reference_repairs(turns)
    assert repair_conversations(turns_df.limit(0), part_rows=part_rows).collect() == []
