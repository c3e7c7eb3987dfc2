"""Many byte patterns as one minimal deterministic automaton, run over large buffers.

Patterns are regular expressions over bytes with literals, escapes, classes, groups,
``|``, ``?``, ``*``, ``+`` and ``{m,}``. They are joined into one automaton by subset
construction, reduced to the fewest states and stored as a transition array. A buffer
is cut into lanes that numpy steps through side by side, one byte of each at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

#: Stands between texts in a buffer; UTF-8 never has it, and no pattern matches it.
END_OF_TEXT = 0xFF
LANE = 512


class _Nfa:
    """States with empty moves and moves on sets of bytes, built from a pattern."""

    def __init__(self) -> None:
        self.empty: dict[int, list[int]] = defaultdict(list)
        self.moves: dict[int, tuple[frozenset[int], int]] = {}
        self.size = 0

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, pattern: str, ignore_case: bool) -> tuple[int, int]:
        """Add a pattern; its first and last state."""
        parts = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\{\d+,\}|.", pattern, re.S)
        at = 0

        def either() -> tuple[int, int]:
            nonlocal at
            first, last = self.state(), self.state()
            while True:
                a, b = row()
                self.empty[first].append(a)
                self.empty[b].append(last)
                if at == len(parts) or parts[at] != "|":
                    return first, last
                at += 1

        def row() -> tuple[int, int]:
            nonlocal at
            first = last = self.state()
            while at < len(parts) and parts[at] not in ("|", ")"):
                begin = at
                a, b = item()
                mark = parts[at] if at < len(parts) else ""
                if m := re.fullmatch(r"\{(\d+),\}", mark):
                    for _ in range(int(m[1]) - 1):  # the part again, once for each needed time
                        self.empty[last].append(a)
                        last, end = b, at
                        at = begin
                        a, b = item()
                        at = end
                    mark = "+"
                if mark and mark in "?*+" or m:
                    at += 1
                    if mark in "*+":
                        self.empty[b].append(a)
                    if mark in "?*":
                        self.empty[a].append(b)
                self.empty[last].append(a)
                last = b
            return first, last

        def item() -> tuple[int, int]:
            nonlocal at
            part = parts[at]
            at += 1
            if part == "(":
                found = either()
                at += 1
                return found
            found = frozenset(b for b in range(255) if re.fullmatch(part.encode(), bytes([b]), re.S | re.I * ignore_case))
            first, last = self.state(), self.state()
            self.moves[first] = (found, last)
            return first, last

        return either()

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass
class Automaton:
    """``moves``: the next state by state and byte; ``ends``: a bit for each pattern that ends in a state.

    State 0 is the start. Of an anchored automaton, ``dead`` is the state without a way on, else -1.
    """

    moves: np.ndarray
    ends: np.ndarray
    dead: int


def compile_patterns(patterns: list[tuple[str, bool]], anchored: bool = False) -> Automaton:
    """The minimal automaton of ``(pattern, ignore_case)`` pairs.

    Unless ``anchored``, a match may begin anywhere: the start is added to every set.
    """
    nfa = _Nfa()
    spans = [nfa.add(*p) for p in patterns]
    start = nfa.closure({a for a, _ in spans})
    kinds = [tuple(b in found for found, _ in nfa.moves.values()) for b in range(256)]
    classes = {kind: i for i, kind in enumerate(dict.fromkeys(kinds))}
    class_of = np.array([classes[kind] for kind in kinds])
    sample = [int(np.flatnonzero(class_of == i)[0]) for i in range(len(classes))]
    order, index, table = [start], {start: 0}, []
    for states in order:
        row = []
        for b in sample:
            after = {nfa.moves[s][1] for s in states if s in nfa.moves and b in nfa.moves[s][0]}
            target = nfa.closure(after) | (frozenset() if anchored else start)
            if target not in index:
                index[target] = len(order)
                order.append(target)
            row.append(index[target])
        table.append(row)
    moves = np.array(table)
    ends = np.array([sum(1 << i for i, (_, last) in enumerate(spans) if last in states) for states in order])
    # Merge states that end the same patterns and lead to the same groups, until none split.
    group = np.unique(ends, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    group = np.where(group == group[0], 0, np.where(group == 0, group[0], group))  # the start comes first
    first = np.array([np.flatnonzero(group == g)[0] for g in range(group.max() + 1)])
    moves, ends = group[moves[first]][:, class_of], ends[first]
    stuck = np.flatnonzero((moves == np.arange(len(moves))[:, None]).all(axis=1) & (ends == 0)) if anchored else []
    return Automaton(moves.astype(np.int32), ends, int(stuck[0]) if len(stuck) else -1)


def run(automaton: Automaton, data: np.ndarray) -> np.ndarray:
    """The state after each byte of ``data``, from the start state on.

    Each lane is first taken to begin in the start state, which is nearly always so. The
    others are run again from the state in which the lane before them ended, until no
    lane changes.
    """
    lanes = -(-len(data) // LANE)
    padded = np.full(lanes * LANE, END_OF_TEXT, np.uint8)
    padded[: len(data)] = data
    columns = np.ascontiguousarray(padded.reshape(lanes, LANE).T).astype(np.int32)
    table = (automaton.moves * 256).reshape(-1)
    states = np.empty((LANE, lanes), np.int32)
    now = np.zeros(lanes, np.int32)
    for i in range(LANE):
        now = table[now + columns[i]]
        states[i] = now
    begun, todo = np.zeros(lanes, np.int32), np.arange(lanes)
    while True:
        before = np.concatenate(([0], states[-1, :-1]))
        todo = np.flatnonzero(before != begun)
        if not len(todo):
            break
        now = begun[todo] = before[todo]
        for i in range(LANE):
            now = table[now + columns[i, todo]]
            if (states[i, todo] == now).all():
                break
            states[i, todo] = now
    return (states.T.reshape(-1)[: len(data)] // 256).astype(np.int32)


def longest_matches(automaton: Automaton, data: bytes, at: int = 0, stop: int | None = None) -> list[tuple[int, int]]:
    """Leftmost, longest, non-overlapping matches of an anchored automaton in ``data``.

    They begin from ``at`` on and before ``stop``, and may end behind it.
    """
    found, moves, ends = [], automaton.moves, automaton.ends
    stop = len(data) if stop is None else stop
    while at < stop:
        state, end = 0, at
        for i in range(at, len(data)):
            state = moves[state, data[i]]
            if state == automaton.dead:
                break
            if ends[state]:
                end = i + 1
        if end > at:
            found.append((at, end))
        at = max(end, at + 1)
    return found
