"""Shortest-path search over the lattice of edits that repair a conversation's role order.

A node is a (position, state) pair: the number of steps consumed and the state of the role-order state machine.
A step is a row, the end of the conversation, or a summary of consecutive steps. Its edges are its state transitions.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
# Step codes. A usable row is encoded as its role's initial or as OTHER_ROLE, in uppercase if the row is truncated.
ROLE_INITIALS = "sua"
OTHER_ROLE = "o"
UNUSABLE = "-"
CLOSE = "$"

_OPEN_STATES = range(END)


@dataclass(frozen=True)
class Costs:
    """Cost of each edit operation. Keeping a row is free; a truncated row adds ``truncated`` unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and no cost may be negative."
            )


class Edge(NamedTuple):
    """A state transition for one step. ``label`` sorts edges from the same state in the order of their audit trails."""

    label: str
    entry: int
    exit: int
    cost: int


def next_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


class Lattice:
    """Finds minimum-cost edit paths through sequences of steps, given the edit ``costs``.

    A row's edges are labelled with the initials of their edits: zero or more Inserts, then Keep, Rerole or Delete.
    """

    def __init__(self, costs: Costs) -> None:
        role_codes = ROLE_INITIALS + OTHER_ROLE
        self._edges = {
            step: _build_edges(step, costs)
            for step in (*role_codes, *role_codes.upper(), UNUSABLE, CLOSE)
        }

    def cheapest_path(
        self, steps: Sequence[str], entry_state: int, exit_state: int
    ) -> list[Edge] | None:
        """Return the minimum-cost path as one edge per step, or None if there is no path.

        Ties are broken by the lexicographically smallest audit trail.
        """
        layers = [
            self._edges.get(step) or [Edge(*edge) for edge in json.loads(step)]
            for step in steps
        ]
        forward = _DijkstraSearch(layers, (0, entry_state), 1)
        reverse = _DijkstraSearch(layers, (len(layers), exit_state), -1)
        best_cost = math.inf
        # Standard bidirectional Dijkstra stops on reaching the best cost. Continue through it to find all tied paths.
        while (
            forward.heap
            and reverse.heap
            and forward.heap[0][0] + reverse.heap[0][0] <= best_cost
        ):
            active, opposite = sorted(
                (forward, reverse),
                key=lambda search: (search.heap[0][0], len(search.costs)),
            )
            for node in active.settle_next():
                best_cost = min(
                    best_cost, active.costs[node] + opposite.costs.get(node, math.inf)
                )
        if best_cost == math.inf:
            return None
        meeting_nodes = [
            node
            for node, cost in forward.costs.items()
            if cost + reverse.costs.get(node, math.inf) == best_cost
        ]
        remaining_costs = reverse.costs | {
            node: best_cost - forward.costs[node]
            for node in forward.leading_to(meeting_nodes)
        }

        # Labels from a node are prefix-free, so greedily taking the smallest label gives the smallest audit trail.
        path, state = [], entry_state
        for position, layer in enumerate(layers, start=1):
            out_edges = (edge for edge in layer if edge.entry == state)
            path.append(
                min(
                    edge
                    for edge in out_edges
                    if edge.cost + remaining_costs.get((position, edge.exit), math.inf)
                    == best_cost
                )
            )
            state, best_cost = path[-1].exit, best_cost - path[-1].cost
        return path

    def summary(self, steps: Sequence[str]) -> str:
        """Collapse ``steps`` into one step whose edges are their minimum-cost paths, labelled by audit trail rank."""
        edges = []
        for entry_state in _OPEN_STATES:
            paths = sorted(
                filter(
                    None,
                    (
                        self.cheapest_path(steps, entry_state, exit_state)
                        for exit_state in range(END + 1)
                    ),
                )
            )
            for rank, path in enumerate(paths):
                edges.append(
                    Edge(
                        str(rank),
                        entry_state,
                        path[-1].exit,
                        sum(edge.cost for edge in path),
                    )
                )
        return json.dumps(edges)


_Node = tuple[int, int]


class _DijkstraSearch:
    """Dijkstra's algorithm from one end of the lattice, running forward (``direction`` 1) or backward (-1)."""

    def __init__(self, layers: list[list[Edge]], origin: _Node, direction: int) -> None:
        self._layers, self._direction = layers, direction
        self.costs, self.heap = {origin: 0}, [(0, origin)]

    def settle_next(self) -> Iterator[_Node]:
        """Pop the lowest-cost node, relax its edges and yield the neighbours whose cost improved."""
        cost, node = heapq.heappop(self.heap)
        if cost == self.costs[node]:
            for neighbour, edge_cost in self._neighbours(node, self._direction):
                if cost + edge_cost < self.costs.get(neighbour, math.inf):
                    self.costs[neighbour] = cost + edge_cost
                    heapq.heappush(self.heap, (cost + edge_cost, neighbour))
                    yield neighbour

    def leading_to(self, targets: list[_Node]) -> set[_Node]:
        """Return every node on a minimum-cost path from the origin to any of ``targets``."""
        visited, stack = set(targets), list(targets)
        while stack:
            node = stack.pop()
            for predecessor, edge_cost in self._neighbours(node, -self._direction):
                if (
                    predecessor not in visited
                    and self.costs.get(predecessor, math.inf) + edge_cost
                    == self.costs[node]
                ):
                    visited.add(predecessor)
                    stack.append(predecessor)
        return visited

    def _neighbours(self, node: _Node, direction: int) -> list[tuple[_Node, int]]:
        position, state = node
        if not 0 <= position + direction <= len(self._layers):
            return []
        if direction > 0:
            return [
                ((position + 1, edge.exit), edge.cost)
                for edge in self._layers[position]
                if edge.entry == state
            ]
        return [
            ((position - 1, edge.entry), edge.cost)
            for edge in self._layers[position - 1]
            if edge.exit == state
        ]


def _build_edges(step: str, costs: Costs) -> list[Edge]:
    """Build the minimum-cost edge between each pair of states for a row or CLOSE step, breaking ties by label.

    At most two inserts are tried, because three are never optimal.
    """
    edges = []
    for entry_state, num_inserts in product(_OPEN_STATES, range(3)):
        state = entry_state
        for _ in range(num_inserts):
            state = next_expected_turn(state)[1]
        for edit, exit_state, cost in _enumerate_edits(step, state, costs):
            edges.append(
                Edge(
                    "I" * num_inserts + edit,
                    entry_state,
                    exit_state,
                    num_inserts * costs.insert + cost,
                )
            )
    edges.sort(key=lambda edge: (edge.cost, edge.label), reverse=True)
    return list({(edge.entry, edge.exit): edge for edge in edges}.values())


def _enumerate_edits(
    step: str, state: int, costs: Costs
) -> Iterator[tuple[str, int, int]]:
    if step == CLOSE:
        if state in (START, AFTER_ASSISTANT):
            yield "", END, 0
        return
    yield "D", state, costs.delete
    if step != UNUSABLE:
        (expected_role, next_state), truncation_penalty = (
            next_expected_turn(state),
            costs.truncated * step.isupper(),
        )
        yield "R", next_state, costs.rerole + truncation_penalty
        if step.lower() == expected_role[0]:
            yield "K", next_state, truncation_penalty
        elif step.lower() == "s" and state == START:
            yield "K", AFTER_SYSTEM, truncation_penalty
