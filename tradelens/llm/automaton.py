"""Compile several regular expressions into one minimal deterministic automaton.

The expressions may use literal characters, escapes such as \\x20, classes,
groups, alternatives and the repeats ?, *, +, {n}, {n,} and {n,m}.  They work
on bytes and may match anywhere.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np


@dataclass
class _Nfa:
    """Nondeterministic automaton: per state, (byte set, next state) or next states without input."""

    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1


_ESCAPED = {"n": "\n", "t": "\t", "r": "\r"}


class _Parser:
    """Adds an expression to an automaton by recursive descent."""

    def __init__(self, nfa: _Nfa, pattern: str):
        self.nfa, self.pattern, self.at = nfa, pattern, 0

    def _next(self, wanted: str) -> bool:
        if self.pattern[self.at:self.at + 1] in tuple(wanted):
            self.at += 1
            return True
        return False

    def alternatives(self, start: int) -> int:
        end = self.nfa.state()
        while True:
            self.nfa.free[self._sequence(start)].append(end)
            if not self._next("|"):
                return end

    def _sequence(self, start: int) -> int:
        while self.at < len(self.pattern) and self.pattern[self.at] not in "|)":
            item = self.at
            low, high, after = self._repeats(item)
            for k in range(max(low, 1) if high is None else high):
                self.at = item
                before = self.nfa.state()
                self.nfa.free[start].append(before)
                end = self._item(before)
                if k >= low:
                    self.nfa.free[before].append(end)
                start = end
            if high is None:
                self.nfa.free[end].append(before)
            self.at = after
        return start

    def _repeats(self, item: int) -> tuple[int, int | None, int]:
        """Least and most repeats of the item at ``item``, and where the expression goes on."""
        scratch = _Parser(_Nfa(), self.pattern)
        scratch.at = item
        scratch._item(scratch.nfa.state())
        found = re.compile(r"\?|\*|\+|\{(\d+)(,?)(\d*)\}").match(self.pattern, scratch.at)
        if not found:
            return 1, 1, scratch.at
        if found[0] in "?*+":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[found[0]] + (found.end(),)
        low = int(found[1])
        return low, int(found[3]) if found[3] else None if found[2] else low, found.end()

    def _item(self, start: int) -> int:
        if self._next("("):
            end = self.alternatives(start)
            self.at += 1
            return end
        end = self.nfa.state()
        self.nfa.moves[start].append((self._class() if self._next("[") else frozenset([self._byte()]), end))
        return end

    def _byte(self) -> int:
        char = self.pattern[self.at]
        self.at += 1
        if char == "\\":
            char = self.pattern[self.at]
            self.at += 1
            if char == "x":
                self.at += 2
                return int(self.pattern[self.at - 2:self.at], 16)
            char = _ESCAPED.get(char, char)
        return ord(char)

    def _class(self) -> frozenset[int]:
        outside, members = self._next("^"), set()
        while not self._next("]"):
            low = high = self._byte()
            if self.pattern[self.at] == "-" and self.pattern[self.at + 1] != "]":
                self.at += 1
                high = self._byte()
            members |= set(range(low, high + 1))
        return frozenset(set(range(256)) - members if outside else members)


@dataclass
class Automaton:
    """``after[state, byte]`` is the next state; state 0 has no match under way.

    ``found[state]`` has bit k set if a match of expression k ends here.
    """

    after: np.ndarray
    found: np.ndarray

    @property
    def resets(self) -> np.ndarray:
        """Flags for the bytes that lead to state 0 from everywhere."""
        return (self.after == 0).all(axis=0)


def compile_patterns(patterns: list[str]) -> Automaton:
    """Subset construction over all expressions at once, then minimisation."""
    nfa = _Nfa()
    start = nfa.state()
    accepting: dict[int, int] = {}
    for k, pattern in enumerate(patterns):
        accepting[_Parser(nfa, pattern).alternatives(start)] = 1 << k

    def closure(states: set[int]) -> frozenset[int]:
        waiting, seen = list(states), set(states)
        while waiting:
            for state in nfa.free[waiting.pop()]:
                if state not in seen:
                    seen.add(state)
                    waiting.append(state)
        return frozenset(seen)

    first = closure({start})
    numbers, rows, waiting = {first: 0}, [], [first]
    for subset in waiting:
        targets: list[set[int]] = [set() for _ in range(256)]
        for state in subset:
            for members, target in nfa.moves[state]:
                for byte in members:
                    targets[byte].add(target)
        row, known = [], {}
        for target in map(frozenset, targets):
            if target not in known:
                whole = closure(set(target)) | first
                if whole not in numbers:
                    numbers[whole] = len(numbers)
                    waiting.append(whole)
                known[target] = numbers[whole]
            row.append(known[target])
        rows.append(row)
    after = np.array(rows)
    found = np.array([sum({accepting[s] for s in subset if s in accepting}) for subset in waiting])
    return _minimal(after, found)


def _minimal(after: np.ndarray, found: np.ndarray) -> Automaton:
    """Merge states that no input can tell apart, by refining their partition until it is stable.

    The start state keeps number 0, and no other state is merged with it, so
    that state 0 still says that no match is under way.
    """
    _, part = np.unique(np.column_stack([np.arange(len(found)) != 0, found]), axis=0, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([part[:, None], part[after]]), axis=0, return_inverse=True)
        if finer.max() == part.max():
            break
        part = finer
    _, members, part = np.unique(part, return_index=True, return_inverse=True)
    order = np.argsort(members)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return Automaton(rank[part[after[members[order]]]].astype(np.uint16), found[members[order]].astype(np.int64))
