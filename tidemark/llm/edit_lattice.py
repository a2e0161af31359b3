"""The cheapest edits that give a conversation an accepted order of roles.

A lattice has a column of nodes before every turn and one after the last: what
the repaired conversation ends with so far. An edge takes one turn, or a run of
turns that was solved before, from one column to the next. A search starts at both ends,
always goes on from the node that costs least, and ends once no cheaper or
equally cheap way is open.

An audit names the edits in order: K keep, R change the role, D delete, I insert an empty turn.
"""

import heapq
import json
from functools import lru_cache

# Nothing yet, or the role of the last turn; END closes a conversation.
START, END = "-", "."
STATES = (START, "s", "u", "a")
# The role that an inserted or changed turn takes after each of them.
NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
INSERT, RENAME, DELETE, TRUNCATED = 3, 3, 4, 3
# Turns inserted where a conversation ends, by its last role.
TAIL = {START: "", "a": "", "s": "II", "u": "I"}

# A layer: from each node, the ways (next node, cost, audit) to the next column. The audit of a way ends with the edit
# of its turn, so no audit of a node is the beginning of another one, and their order holds whatever follows.
Layer = dict[str, list[tuple[str, int, str]]]
CLOSING: Layer = {state: [(END, INSERT * len(tail), tail)] for state, tail in TAIL.items()}


def _least(ways: list[tuple[str, int, str]]) -> list[tuple[str, int, str]]:
    best: dict[str, tuple[int, str]] = {}
    for to, cost, audit in ways:
        best[to] = min(best.get(to, (cost, audit)), (cost, audit))
    return [(to, *way) for to, way in best.items()]


@lru_cache(maxsize=None)
def turn_layer(role: str, fault: str) -> Layer:
    """Ways past one turn, by the initial of its role and its fault: b blank, d duplicate, t truncated, or - for none."""
    layer = {}
    for state in STATES:
        ways, at = [], state
        for inserted in range(3):
            before, cost = "I" * inserted, INSERT * inserted
            ways.append((at, cost + DELETE, before + "D"))
            if fault not in ("b", "d"):
                cost += TRUNCATED if fault == "t" else 0
                if role == NEXT[at] or (role == "s" and at == START):
                    ways.append((role, cost, before + "K"))
                ways.append((NEXT[at], cost + RENAME, before + "R"))
            at = NEXT[at]
        layer[state] = _least(ways)
    return layer


@lru_cache(maxsize=4096)
def layer_of(text: str) -> Layer:
    """A layer from its text: a turn's role and fault, or what ``run_layer`` gave for a run of turns."""
    if len(text) == 2:
        return turn_layer(*text)
    return {state: [tuple(way) for way in ways] for state, ways in json.loads(text).items()}


def cheapest(layers: list[Layer], start: str, goal: str) -> tuple[int, list[tuple[str, str]]] | None:
    """Cost of the best way through all layers, and per layer its audit and the node after it.

    Of equally cheap ways it is the one whose whole audit comes first in ASCII order. None if the goal is out of reach.
    """
    n = len(layers)
    back: list[dict] = [{} for _ in layers]
    for reverse, layer in zip(back, layers):
        for state, ways in layer.items():
            for to, cost, audit in ways:
                reverse.setdefault(to, []).append((state, cost, audit))
    # Entries: cost, columns passed, audit, node, steps. By column among equal costs, since keeping a turn costs nothing.
    heaps = [[(0, 0, "", start, None)], [(0, 0, "", goal, None)]]
    settled: list[dict] = [{}, {}]
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = 0 if heaps[0][0][:2] <= heaps[1][0][:2] else 1
        cost, passed, audit, state, steps = heapq.heappop(heaps[side])
        column = n - passed if side else passed
        if (column, state) in settled[side]:
            continue
        settled[side][column, state] = cost, audit, steps
        if passed == n:
            continue
        for to, more, edit in (back[column - 1] if side else layers[column]).get(state, ()):
            longer = edit + audit if side else audit + edit
            after = (edit, state if side else to)
            heapq.heappush(heaps[side], (cost + more, passed + 1, longer, to, (after, steps)))
            # The searches cross on this edge if the other one has been at its end.
            other = settled[1 - side].get((column - 1 if side else column + 1, to))
            if other:
                whole = (cost + more + other[0], other[1] + longer if side else longer + other[1])
                if best is None or whole < best[:2]:
                    best = (*whole, other[2], (after, steps)) if side else (*whole, (after, steps), other[2])
    if best is None:
        return None
    return best[0], _list(best[2])[::-1] + _list(best[3])


def _list(steps) -> list[tuple[str, str]]:
    found = []
    while steps:
        step, steps = steps
        found.append(step)
    return found


@lru_cache(maxsize=4096)
def run_layer(texts: tuple[str, ...]) -> str:
    """A run of layers as one: the cost between any two nodes, with the rank of its audit among those from the same node."""
    layers = list(map(layer_of, texts))
    whole = {}
    for state in STATES:
        ways = [(to, cost, "".join(edit for edit, _ in steps)) for to in STATES
                for cost, steps in filter(None, [cheapest(layers, state, to)])]
        order = sorted(audit for _, _, audit in ways)
        whole[state] = [(to, cost, str(order.index(audit))) for to, cost, audit in ways]
    return json.dumps(whole)


@lru_cache(maxsize=65536)
def solve(texts: tuple[str, ...], start: str, goal: str) -> tuple[tuple[str, str], ...]:
    """Per layer the audit and the node after it. END as the goal accepts what CLOSING can complete."""
    layers = list(map(layer_of, texts))
    if goal == END:
        return tuple(cheapest(layers + [CLOSING], start, goal)[1][:-1])
    return tuple(cheapest(layers, start, goal)[1])


def edits(texts: tuple[str, ...], start: str, goal: str) -> list[str]:
    """Per turn its edits as letters: u or a for an inserted role, U or A for a changed one, k kept, d deleted.

    With END as the goal, the last turn also gets what is inserted after it.
    """
    found, at = [], start
    steps = solve(texts, start, goal)
    for i, (audit, after) in enumerate(steps):
        if goal == END and i == len(steps) - 1:
            audit += TAIL[after]
        letters = ""
        for edit in audit:
            if edit in "IR":
                at = NEXT[at]
                letters += at if edit == "I" else at.upper()
            else:
                letters += edit.lower()
                at = texts[i][0] if edit == "K" else at
        found.append(letters)
    return found
