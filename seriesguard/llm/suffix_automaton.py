"""The cheapest way to turn any row of turns into a proper conversation.

A conversation's signature has one symbol for each turn: the role's initial ``s``,
``u`` or ``a``, or ``o`` for another role; a capital if the text is cut short; ``-`` if the
turn must go. Signatures are read from their end, and equal endings share their nodes, so
what a node costs and how its turns are best edited is worked out once for all
conversations, for each state of the grammar ``(s?(ua)+)?``.

Edits are Delete, Insert, Keep and Rerole. In any state an initial leads to one next
state only. So of equally cheap edits the one whose initial comes first gives the list that
comes first, and lists needn't be compared.
"""

from __future__ import annotations

from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
AFTER = (USER, USER, ASSISTANT, USER)  # the state after the next turn that isn't the system's
DELETE, INSERT, REROLE, CUT_SHORT = 4, 3, 3, 3  # costs
SEGMENT = 64  # symbols; longer signatures are solved in segments
MOST_NODES = 100_000  # in memory; then the automaton is begun anew


class Node(NamedTuple):
    """For each state before the node's ending: its cost, its edits up to the segment's end, the state there."""

    costs: tuple[int, ...]
    audits: tuple[str, ...]
    exits: tuple[int, ...]


def _with_inserts(options: list[list[tuple[int, str, str, int]]]) -> Node:
    """The best of each state's options (cost, edit, later edits, exit) and of inserting turns first."""
    best = [min((o[0] for o in state), default=10**9) for state in options]
    costs = [min(best[s], best[AFTER[s]] + INSERT, best[AFTER[AFTER[s]]] + 2 * INSERT) for s in STATES]
    solved: dict[int, tuple[str, int]] = {}
    for s in sorted(STATES, key=lambda s: costs[s]):  # an insert leads to a cheaper state, which is solved
        cheapest = [(edit, edit + later, leave) for cost, edit, later, leave in options[s] if cost == costs[s]]
        if costs[AFTER[s]] + INSERT == costs[s]:
            later, leave = solved[AFTER[s]]
            cheapest.append(("I", "I" + later, leave))
        solved[s] = min(cheapest)[1:]
    return Node(tuple(costs), *zip(*(solved[s] for s in STATES)))


def _before(symbol: str, node: Node) -> Node:
    """The node for ``symbol`` and then ``node``'s ending."""
    options = []
    for s in STATES:
        ways = [(DELETE, "D", s)]
        if symbol != "-":
            extra = CUT_SHORT if symbol.isupper() else 0
            role = symbol.lower()
            ways.append((REROLE + extra, "R", AFTER[s]))
            if role == "s" and s == START:
                ways.append((extra, "K", SYSTEM))
            elif role == "ua"[AFTER[s] == ASSISTANT]:
                ways.append((extra, "K", AFTER[s]))
        options.append([(cost + node.costs[to], edit, node.audits[to], node.exits[to]) for cost, edit, to in ways])
    return _with_inserts(options)


class Automaton:
    """Solves signatures; equal endings are solved once."""

    def __init__(self) -> None:
        self.end = _with_inserts([[(0, "", "", s)] if s in (START, ASSISTANT) else [] for s in STATES])
        self.nodes: dict[tuple, tuple[int, Node]] = {}  # by symbol and number of the ending
        self.made = 0

    def _extend(self, symbol: str, number: int | tuple[int, ...], node: Node) -> tuple[int, Node]:
        key = symbol, number
        if key not in self.nodes:
            self.nodes[key] = self.made, _before(symbol, node)
            self.made += 1
        return self.nodes[key]

    def solve(self, signature: str) -> tuple[int, str]:
        """The least cost, and the initials of the edits."""
        if len(self.nodes) > MOST_NODES:
            self.nodes.clear()
        cost, segments, tail = 0, [], self.end
        number: int | tuple[int, ...] = ()
        for done, symbol in enumerate(reversed(signature)):
            if done and done % SEGMENT == 0:
                # The segment before only needs to know what each state costs from here on.
                segments.append(tail)
                least = min(tail.costs)
                cost, number = cost + least, tuple(c - least for c in tail.costs)
                tail = Node(number, ("",) * 4, tuple(STATES))
                if len(self.nodes) > MOST_NODES:
                    self.nodes.clear()
            number, tail = self._extend(symbol, number, tail)
        segments.append(tail)
        state, audit = START, []
        for node in reversed(segments):
            audit.append(node.audits[state])
            state = node.exits[state]
        return cost + tail.costs[START], "".join(audit)
