"""All chat turns in this module are synthetic test data."""

import random
from itertools import pairwise, product

import pytest

from cabtrace.llm.hirschberg import Transition, compose_steps, find_min_cost_path
from cabtrace.llm.queries import compute_repair_digests
from cabtrace.llm.repair import EditCosts, plan_repair, repair_conversations
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.repair_by_search import find_min_cost_repair, build_expected_report
from tests.llm.test_chat import make_turns_df
from tests.llm.texts import EDGE_CASE_TEXTS, session_without_broadcasts


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_path_breaks_ties_by_label_for_plain_and_composed_steps(seed):
    rng = random.Random(seed)
    state_pairs = list(product(range(3), repeat=2))
    steps = [
        {
            pair: Transition(rng.randrange(2), n)
            for n, pair in enumerate(rng.sample(state_pairs, len(state_pairs)))
        }
        for _ in range(6)
    ]

    def get_cost_and_labels(path: list[int]) -> tuple:
        costs, labels = zip(
            *(step[edge] for step, edge in zip(steps, pairwise([0, *path])))
        )
        return sum(costs), labels

    expected_path = min(
        ([*inner_states, 2] for inner_states in product(range(3), repeat=5)),
        key=get_cost_and_labels,
    )
    assert find_min_cost_path(steps, 0, 2) == expected_path
    composed_steps = [compose_steps(steps[i : i + 2], range(3)) for i in (0, 2, 4)]
    assert find_min_cost_path(composed_steps, 0, 2) == expected_path[1::2]


def test_repair_plans_match_reference_search():
    rng, turn_codes = random.Random(5), "suaoSUAx"
    short_sequences = [
        "".join(sequence)
        for length in range(5)
        for sequence in product(turn_codes, repeat=length)
    ]
    for sequence in [
        *short_sequences,
        *("".join(rng.choices(turn_codes, k=length)) for length in range(5, 90)),
    ]:
        texts = (
            "" if c == "x" else f"{n}{'.' * c.islower()}"
            for n, c in enumerate(sequence)
        )
        assert (
            plan_repair(sequence)[:2]
            == find_min_cost_repair(list(zip(sequence.lower(), texts)))[:2]
        )


def test_edit_costs_determine_repair_plan():
    assert plan_repair("uua").audit == "KIKK"
    assert plan_repair("uua", costs=EditCosts(delete=2)).audit == "DKK"


@pytest.mark.side_by_side
def test_repairs_example_conversation(spark):
    turns = [
        (0, "assistant", "Hi."),
        *[(1, "user", "Yes?")] * 2,
        (4, "user", "And then"),
    ]
    repaired_df = repair_conversations(
        make_turns_df(spark, [(7, *turn) for turn in turns])
    )
    assert get_physical_plan(repaired_df).count("Exchange hash") == 1
    ((*summary, repaired_turns),) = collect_rows(repaired_df)
    assert summary == [7, None, 2, 0, 1, 1, 2, 13, "IKKDR"]
    assert [tuple(turn.values()) for turn in repaired_turns] == [
        (None, "user", ""),
        (0, "assistant", "Hi."),
        (1, "user", "Yes?"),
        (4, "assistant", "And then"),
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("part_bytes", [1 << 30, 150])
def test_edge_case_repairs_match_reference_with_and_without_splitting(
    spark, part_bytes
):
    rng = random.Random(6)
    roles = ["user", "assistant"] * 3 + ["system", "User", "agent", "", None]
    texts = [*EDGE_CASE_TEXTS, "Fine. \n", "No! ", *(f"Turn {n}." for n in range(40))]
    rows = [
        (
            rng.choice([1, None, n // 20]),
            rng.choice([n, n, 7, None]),
            rng.choice(roles),
            text,
        )
        for n, text in enumerate([*rng.choices(texts, k=400), "long " * 400_000])
    ]
    rows += [*rows[:30], (-1, None, None, None), (-2, 0, "system", "Be brief.")]
    expected = [
        (
            conv_id,
            *build_expected_report([row[1:] for row in rows if row[0] == conv_id]),
        )
        for conv_id in {row[0] for row in rows}
    ]
    repaired_df = repair_conversations(
        make_turns_df(session_without_broadcasts(spark), rows), part_bytes=part_bytes
    )
    assert_rows_equal(compute_repair_digests(repaired_df), expected)
    assert (repaired_df.filter("conv_id = 1").count() > 10) == (part_bytes == 150)


@pytest.mark.side_by_side
def test_no_turns(spark):
    assert (
        collect_rows(
            compute_repair_digests(repair_conversations(make_turns_df(spark, [])))
        )
        == []
    )
