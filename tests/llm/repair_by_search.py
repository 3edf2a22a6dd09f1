"""Reference implementation of conversation repair using uniform-cost search."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def find_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    def classify_fault(index: int, text: str) -> str | None:
        if not text:
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if text[-1] in ".!?" else "truncated"

    return [
        classify_fault(index, text.rstrip(WHITESPACE))
        for index, (_, text) in enumerate(turns)
    ]


def find_min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the cheapest repair as (cost, audit, turns), breaking ties by audit string."""
    faults = find_turn_faults(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (index, initials[-1:]) in visited:
            continue
        visited.add((index, initials[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((4, "D", 1, []))
        if index < len(turns) and faults[index] in (None, "truncated"):
            penalty, text = 3 * bool(faults[index]), turns[index][1]
            edits.append((penalty, "K", 1, [turns[index]]))
            edits += [
                (3 + penalty, "R", 1, [(role, text)]) for role in ("user", "assistant")
            ]
        for op_cost, op, consumed, added in edits:
            heapq.heappush(
                queue,
                (cost + op_cost, audit + op, index + consumed, (*repaired, *added)),
            )


def build_expected_report(rows: list[tuple]) -> tuple:
    """Return the counts, cost, audit and digest for one conversation's (turn, role, text) rows."""
    sorted_rows = sorted(
        (n is not None, n or 0, role or "", text or "") for n, role, text in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        find_turn_faults(turns).count, ("blank", "duplicate", "truncated")
    )
    illegal_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns)
    transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
