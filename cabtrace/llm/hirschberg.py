"""Find the minimum-cost path through a sequence of steps in linear space (Hirschberg, 1975).

Each step defines transitions between a few states, each with a cost and a label. Ties are broken by
the lexicographic order of the labels. Instead of storing backpointers, the algorithm propagates
cost vectors from both ends to the midpoint, picks the best state there, and recurses on each half.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    cost: int
    label: str | int


# Maps each connected (source, target) state pair to its best transition.
Step = Mapping[tuple[int, int], Transition]


def find_min_cost_path(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """Return the state after each step on the best path from `start` to `end`; one must exist."""
    if len(steps) <= 1:
        return [end] * len(steps)
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    forward = _forward(left, start)
    backward = _backward(right, end)
    mid_state = min(
        forward.keys() & backward.keys(),
        key=lambda state: (forward[state].cost + backward[state], forward[state].label),
    )
    return find_min_cost_path(left, start, mid_state) + find_min_cost_path(
        right, mid_state, end
    )


def compose_steps(steps: Sequence[Step], states: Sequence[int]) -> Step:
    """Compose `steps` into a single equivalent step that preserves the best paths."""
    return {
        (source, target): transition
        for source in states
        for target, transition in _forward(steps, source).items()
    }


def _forward(steps: Sequence[Step], start: int) -> dict[int, Transition]:
    """Return the cost and lexicographic label rank of the best path to each state.

    The rank is enough to break any later tie, so the labels themselves are not stored.
    """
    best = {start: Transition(0, 0)}
    for step in steps:
        paths = {}
        for (source, target), transition in step.items():
            if source in best:
                path = (
                    best[source].cost + transition.cost,
                    best[source].label,
                    transition.label,
                )
                paths[target] = min(path, paths.get(target, path))
        ranked = sorted(paths.items(), key=lambda entry: entry[1][1:])
        best = {
            state: Transition(path[0], rank)
            for rank, (state, path) in enumerate(ranked)
        }
    return best


def _backward(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Return the minimum cost from each state to `end`."""
    best = {end: 0}
    for step in reversed(steps):
        costs = {}
        for (source, target), transition in step.items():
            if target in best:
                cost = transition.cost + best[target]
                costs[source] = min(cost, costs.get(source, cost))
        best = costs
    return best
