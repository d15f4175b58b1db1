"""Many patterns as one minimal deterministic automaton, held in transition arrays over bytes."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np


class Automaton(NamedTuple):
    """``moves[state * kinds + kind_of[byte]]`` is the next state times ``kinds``; state 0 is the start.

    ``found`` has, at the same index, a bit for each pattern of which a match ends in that state. No
    match can follow ``dead``, which is -1 if there is no such state.
    """

    kind_of: np.ndarray
    kinds: int
    moves: np.ndarray
    found: np.ndarray
    dead: int


class Row(NamedTuple):
    """Parts that follow each other."""

    parts: list


class Choice(NamedTuple):
    """One of several rows."""

    rows: list[Row]


class Repeat(NamedTuple):
    """A part at least ``least`` times, at most once more, or any number of times more if ``endless``."""

    part: object
    least: int
    endless: bool


TOKEN = re.compile(r"\[(?:\\.|[^\]\\])+\]|\(\?i:|\\x[0-9A-Fa-f]{2}|\\.|\{\d+,\}|.", re.DOTALL)
REPEATS = {"?": (0, False), "*": (0, True), "+": (1, True)}


def parse(pattern: str) -> Choice:
    """The parts of a pattern; a single byte is the set of those that match there.

    Patterns are made of literals, classes, groups, ``(?i:...)``, ``|``, ``?``, ``*``, ``+`` and ``{n,}``.
    """
    tokens = TOKEN.findall(pattern)[::-1]

    def choice(flags: int) -> Choice:
        rows = [Row([])]
        while tokens and tokens[-1] != ")":
            token = tokens.pop()
            if token == "|":
                rows.append(Row([]))
                continue
            if token in ("(", "(?i:"):
                part = choice(flags | re.IGNORECASE * (token != "("))
                tokens.pop()
            else:
                part = frozenset(b for b in range(256) if re.fullmatch(token.encode(), bytes([b]), flags | re.DOTALL))
            after = tokens[-1] if tokens else ""
            if after in REPEATS or after.startswith("{") and len(after) > 1:
                part = Repeat(part, *(REPEATS.get(tokens.pop()) or (int(after[1:-2]), True)))
            rows[-1].parts.append(part)
        return Choice(rows)

    return choice(0)


class _Graph:
    """A nondeterministic automaton: per node, free moves and moves on sets of bytes."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.free: list[list[int]] = []
        self.on: list[list[tuple[frozenset[int], int]]] = []

    def node(self, *before: int) -> int:
        """A new node that the nodes ``before`` move to freely."""
        self.free.append([])
        self.on.append([])
        for k in before:
            self.free[k].append(len(self.free) - 1)
        return len(self.free) - 1

    def add(self, part, at: int) -> int:
        """Append a part behind node ``at``; returns its last node."""
        if isinstance(part, Row):
            for each in part.parts[::-1] if self.backwards else part.parts:
                at = self.add(each, at)
            return at
        if isinstance(part, Choice):
            return self.node(*[self.add(row, at) for row in part.rows])
        if isinstance(part, Repeat):
            for _ in range(part.least):
                at = self.add(part.part, at)
            at = self.node(at)
            end = self.add(part.part, at)
            if not part.endless:
                return self.node(at, end)
            self.free[end].append(at)
            return at
        to = self.node()
        self.on[at].append((part, to))
        return to

    def closure(self, nodes: set[int]) -> frozenset[int]:
        waiting, seen = list(nodes), set(nodes)
        while waiting:
            for to in self.free[waiting.pop()]:
                if to not in seen:
                    seen.add(to)
                    waiting.append(to)
        return frozenset(seen)


def compile_patterns(patterns: list[str], backwards: bool = False) -> Automaton:
    """Subset construction over all patterns, then minimisation.

    The automaton finds matches anywhere in a text. One that goes ``backwards`` is for a text read from a
    match's last byte to its first, and finds only matches that end at the byte it starts with.
    """
    graph, ends = _Graph(backwards), []
    start = graph.node()
    for pattern in patterns:
        ends.append(graph.add(parse(pattern), graph.node(start)))
    sets = {s for moves in graph.on for s, _ in moves}
    groups: dict[tuple[bool, ...], int] = {}
    kind_of = np.array([groups.setdefault(tuple(b in s for s in sets), len(groups)) for b in range(256)], np.uint8)
    sample = [int(np.flatnonzero(kind_of == k)[0]) for k in range(len(groups))]

    steps = [[graph.closure({to for s, to in moves if byte in s}) for byte in sample] for moves in graph.on]
    first = graph.closure({start})
    again = frozenset() if backwards else first
    states, moves = {first: 0}, []
    waiting = [first]
    for nodes in waiting:
        row = []
        for kind in range(len(groups)):
            after = again.union(*(steps[n][kind] for n in nodes))
            if after not in states:
                states[after] = len(states)
                waiting.append(after)
            row.append(states[after])
        moves.append(row)
    table = np.array(moves)
    found = np.array([sum(1 << k for k, end in enumerate(ends) if end in nodes) for nodes in waiting])

    block = np.unique(found, return_inverse=True)[1]
    while True:  # split states until those of one block move alike
        finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    order = np.unique(block, return_index=True)[1]
    rank = np.argsort(np.argsort(np.where(order == order[block[0]], -1, order)))  # the start becomes state 0
    order = order[np.argsort(rank)]
    kinds = len(groups)
    dead = int(rank[block[states[frozenset()]]]) * kinds if frozenset() in states else -1
    return Automaton(kind_of, kinds, (rank[block[table[order]]] * kinds).astype(np.int32).ravel(),
                     np.repeat(found[order], kinds).astype(np.int32), dead)


def scan(machine: Automaton, data: np.ndarray, lanes: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the bytes with which matches end or go on, and the bits of their patterns.

    The buffer is cut into lanes that advance together, each from the start state. Where the lane before
    ends in another state, the lane is run again from that state until both runs agree.
    """
    steps = max(1, -(-len(data) // lanes))
    padded = np.zeros(steps * lanes, np.uint8)
    padded[:len(data)] = data
    kinds = np.ascontiguousarray(machine.kind_of[padded].reshape(lanes, steps).T)
    states = np.empty((steps, lanes), np.int32)
    state = np.zeros(lanes, np.int32)
    for t in range(steps):
        state = machine.moves[state + kinds[t]]
        states[t] = state
    redo, entry = np.arange(1, lanes), np.zeros(lanes, np.int32)
    while len(redo):
        state = states[-1, redo - 1]
        changed = state != entry[redo]
        redo, state = redo[changed], state[changed]
        entry[redo] = state
        live = redo
        for t in range(steps):
            if not len(live):
                break
            state = machine.moves[state + kinds[t, live]]
            differs = state != states[t, live]
            live, state = live[differs], state[differs]
            states[t, live] = state
        after = live + 1  # these lanes now end in another state
        redo = after[after < lanes]
    hits = machine.found[states.T.ravel()[:len(data)]]
    where = np.flatnonzero(hits)
    return where, hits[where]


def first_byte(machine: Automaton, data: np.ndarray, low: int, end: int) -> int | None:
    """Start of the longest match in data[low:end] that reaches its end, by an automaton that goes backwards."""
    state, start = 0, None
    for at in range(end - 1, low - 1, -1):
        state = machine.moves[state + machine.kind_of[data[at]]]
        if state == machine.dead:
            break
        if machine.found[state]:
            start = at
    return start
