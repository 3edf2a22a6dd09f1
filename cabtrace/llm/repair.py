"""Mending conversations by the cheapest edits that make their roles alternate.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn; a role counts by its first letter. The edits are Keep, Rerole, Delete and Insert,
and the *audit* is their initials in order. Of equally cheap repairs the one with the least audit
is made. It is found by Hirschberg's divide and conquer over the four states of that grammar.

Only a letter for each turn reaches Python. A long conversation is mended in parts: each is summed
up as one step, the same search fixes the states between them, and each is then solved on its own.
"""

from collections.abc import Callable, Sequence
from functools import cache, lru_cache, partial
from itertools import pairwise, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    right,
    row_number,
    rtrim,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from cabtrace.functions.columns import digest
from cabtrace.llm.blocks import WHITE_SPACE
from cabtrace.llm.hirschberg import Transition, Step, compose_steps, find_min_cost_path
from cabtrace.llm.turns import TURN_ORDER, PART_BYTES, split_conversations
from cabtrace.operators.skew import size_aware_join
from cabtrace.sources.scratch import materialize

STATES = OUTSIDE, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FAULTS = ("blank", "duplicate", "truncated")

_NEXT_STATE = {
    (OUTSIDE, "s"): AFTER_SYSTEM,
    (OUTSIDE, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
}
_PART_KEY = ["conv_key", "part"]

# A turn's letter is its role's initial, or "o" for any other, and a capital if it is truncated.
_UNUSABLE_TURN_CODE = "x"


class EditCosts(NamedTuple):
    """The positive cost of each edit, and what a truncated turn adds unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class RepairPlan(NamedTuple):
    """A repair. Each of its `turns` names a given turn or none, and a new role or none."""

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Find the faults in rows of (conv_id, turn, role, text), and mend each conversation.

    Returns conv_id, part, the counts below, cost, audit, and `turns`: the repaired (turn, role,
    text) in order, where an inserted one has no number and an empty text. A turn has at most one
    fault, the first of these three:

    - blank: only white space. It must be deleted.
    - duplicate: an earlier turn has the same role and text. It must be deleted.
    - truncated: it does not end in a full stop, question mark or exclamation mark.
    - illegal counts neighbours other than system-user, user-assistant and assistant-user.
    - gaps counts the numbers that are missing between the lowest turn and the highest.

    A conversation is one row with a null `part`. One of over `part_bytes` is several, ordered by
    `part`, whose counts add up and whose audits and turns join to those of the whole. A null role
    or text is empty. Null turn numbers come first, and ties go by role and then text. Rows without
    a conv_id form one conversation. One turn has to fit in a task's memory.
    """
    whole, long = split_conversations(turns, part_bytes, nulls_first=True)
    alone = _detect_faults(
        whole.withColumn("first_part", col("part")), ["conv_key"]
    ).selectExpr(
        "*",
        f"{OUTSIDE} AS entry",
        "int(NULL) AS exit",
        "bigint(NULL) AS turn_before",
        "string(NULL) AS initial_before",
    )
    if long is None:
        return _apply_repairs(alone, costs)
    parts = materialize(_detect_faults(_with_first_part(long), _PART_KEY), "chat-parts")
    borders = materialize(_compute_boundary_states(parts, costs), "chat-borders")
    return _apply_repairs(alone, costs).union(
        _apply_repairs(size_aware_join(parts, borders, _PART_KEY), costs)
    )


@lru_cache(maxsize=256)
def plan_repair(
    letters: str,
    entry: int = OUTSIDE,
    exit: int | None = None,
    costs: EditCosts = EditCosts(),
) -> RepairPlan:
    """The best edits for turns with these letters. Without an `exit` they end the conversation."""
    steps = [_build_turn_step(letter, costs) for letter in letters]
    if exit is None:
        steps, exit = [*steps, _build_closing_step(costs)], OUTSIDE
    states = pairwise([entry, *find_min_cost_path(steps, entry, exit)])
    moves = [step[ends] for step, ends in zip(steps, states)]
    audit = "".join(move.label for move in moves)

    turns = []
    given = iter(range(len(letters)))
    state = entry
    for edit in audit:
        source = None if edit == "I" else next(given)
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            state = _NEXT_STATE[state, role[0] if role else letters[source].lower()]
            turns.append((source, role))
    return RepairPlan(sum(move.cost for move in moves), audit, turns)


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _advance_state(state: int, turns: int = 1) -> int:
    for _ in range(turns):
        state = _NEXT_STATE[state, _expected_role(state)[0]]
    return state


@cache
def _build_turn_step(letter: str, costs: EditCosts) -> Step:
    """The ways to deal with one turn, after up to two inserts; a third would only close a loop."""
    step = {}
    kept_cost = costs.truncated * letter.isupper()
    for source, inserts in product(STATES, range(3)):
        state = _advance_state(source, inserts)
        edits = [("D", state, costs.delete)]
        if letter != _UNUSABLE_TURN_CODE:
            edits.append(("R", _advance_state(state), costs.rerole + kept_cost))
        if (state, letter.lower()) in _NEXT_STATE:
            edits.append(("K", _NEXT_STATE[state, letter.lower()], kept_cost))
        for edit, target, cost in edits:
            move = Transition(inserts * costs.insert + cost, "I" * inserts + edit)
            step[source, target] = min(move, step.get((source, target), move))
    return step


def _build_closing_step(costs: EditCosts) -> Step:
    missing = {OUTSIDE: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return {
        (state, OUTSIDE): Transition(n * costs.insert, "I" * n)
        for state, n in missing.items()
    }


def _with_first_part(turns: DataFrame) -> DataFrame:
    """Add the `first_part` with a turn's role and text, where several parts have them."""
    key = ["conv_key", "digest"]
    hashed = turns.withColumn("digest", digest(["role", "text"]))
    ends = hashed.groupBy(key).agg(
        F.min("part").alias("first_part"), F.max("part").alias("last")
    )
    firsts = materialize(ends.where("first_part < last").drop("last"), "first-parts")
    return size_aware_join(hashed, firsts, key, "left", spread_by=["part"])


def _detect_faults(turns: DataFrame, part_key: Sequence[str]) -> DataFrame:
    """A row for each part: its `given` turns in order, each with any fault, and their `letters`."""
    copy = row_number().over(
        Window.partitionBy(*part_key, "role", "text").orderBy("place")
    )
    ending = right(rtrim("text", lit(WHITE_SPACE.decode())), lit(1))
    fault = (
        when(ending == "", "blank")
        .when((copy > 1) | (col("first_part") < col("part")), "duplicate")
        .when(~ending.isin(".", "!", "?"), "truncated")
    )
    initial = expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')")
    letter = f"decode(t.fault, NULL, t.initial, 'truncated', upper(t.initial), '{_UNUSABLE_TURN_CODE}')"
    collected = collect_list(struct(*TURN_ORDER, "copy", "turn", "fault", "initial"))
    return (
        turns.repartition(*part_key)
        .withColumns({"copy": copy, "fault": fault, "initial": initial})
        .groupBy("conv_id", *_PART_KEY)
        .agg(sort_array(collected).alias("given"))
        .withColumn("letters", expr(f"array_join(transform(given, t -> {letter}), '')"))
    )


def _compute_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """The states in which the best repair enters and leaves each part, and the turn before it."""

    def summarise(letters: str) -> list[list[int]]:
        step = compose_steps(
            [_build_turn_step(letter, costs) for letter in letters], STATES
        )
        return [[*ends, *move] for ends, move in step.items()]

    def crossings(summaries: list[list[list[int]]]) -> list[int]:
        steps = [
            {(a, b): Transition(*move) for a, b, *move in moves} for moves in summaries
        ]
        return [
            OUTSIDE,
            *find_min_cost_path([*steps, _build_closing_step(costs)], OUTSIDE, OUTSIDE)[
                :-2
            ],
        ]

    moves = _apply_row_udf(summarise, "array<array<long>>", ["letters"])
    last = element_at("given", -1)
    summary = struct("part", moves.alias("moves"), last["turn"], last["initial"])
    border = """struct(p.part, entries[i] AS entry, get(entries, i + 1) AS exit,
        get(parts, i - 1).turn AS turn_before, get(parts, i - 1).initial AS initial_before)"""
    named = "struct<part: long, moves: array<array<long>>, turn: long, initial: string>"
    return (
        parts.select("conv_key", summary.cast(named).alias("summary"))
        .groupBy("conv_key")
        .agg(sort_array(collect_list("summary")).alias("parts"))
        .withColumn("entries", _apply_row_udf(crossings, "array<int>", ["parts.moves"]))
        .selectExpr("conv_key", f"inline(transform(parts, (p, i) -> {border}))")
    )


def _apply_repairs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    layout = "cost long, audit string, turns array<struct<source: int, role: string>>"
    plan = _apply_row_udf(
        partial(plan_repair, costs=costs), layout, ["letters", "entry", "exit"]
    )
    before = "if(i = 0, {0}_before, get(given, i - 1).{0})".format
    skipped = f"greatest(cast(t.turn AS decimal(20)) - {before('turn')} - 1, 0)"
    gaps = f"transform(given, (t, i) -> try_cast({skipped} AS long))"
    illegal = f"filter(given, (t, i) -> {before('initial')} || t.initial NOT IN ('su', 'ua', 'au'))"
    repaired = """struct(get(given, t.source).turn AS turn,
        coalesce(t.role, get(given, t.source).role) AS role,
        coalesce(get(given, t.source).text, '') AS text)"""
    return parts.withColumn("plan", plan).selectExpr(
        "conv_id",
        "part",
        f"aggregate({gaps}, 0L, (total, gap) -> try_add(total, gap)) AS gaps",
        *(
            f"bigint(size(filter(given, t -> t.fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ),
        f"bigint(size({illegal})) AS illegal",
        "plan.cost",
        "plan.audit",
        f"transform(plan.turns, t -> {repaired}) AS turns",
    )


def _apply_row_udf(compute: Callable, result: str, columns: Sequence[str]) -> Column:
    """A small Python function of a few short columns, called on Arrow batches."""
    declared = DataType.fromDDL(result)
    layout = to_arrow_type(declared)

    @arrow_udf(declared)
    def on_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(map(compute, *(array.to_pylist() for array in arrays)), layout)

    return on_batch(*columns)
