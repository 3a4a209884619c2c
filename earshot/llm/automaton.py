"""One deterministic automaton over bytes for many search rules.

A rule is a regular expression of literals, ``[...]`` sets, groups, ``|``, ``? + *`` and
``{m,}``.  Its characters are numbered, and a state of the automaton has, for every rule, the
characters that may have been read last, by the start of the attempt, earliest first.  Subset
construction gives all states that occur, and minimisation merges those that nothing tells apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


@dataclass
class Part:
    """A piece of a rule: its possible first and last characters, and whether it can be empty."""

    first: frozenset[int]
    last: frozenset[int]
    empty: bool


class Rule:
    """Numbered characters of a regular expression, and which may follow which."""

    def __init__(self, pattern: str, ignore_case: bool = False):
        self.pattern, self.at, self.ignore_case = pattern, 0, ignore_case
        self.bytes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        whole = self._choice()
        if self.at != len(pattern) or whole.empty:
            raise ValueError(f"can't search for {pattern!r}")
        self.first, self.last = whole.first, whole.last

    def _next(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def _peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def _choice(self) -> Part:
        found = self._sequence()
        while self._peek() == "|":
            self._next()
            other = self._sequence()
            found = Part(found.first | other.first, found.last | other.last, found.empty or other.empty)
        return found

    def _sequence(self) -> Part:
        found = Part(frozenset(), frozenset(), True)
        while self._peek() not in ("", "|", ")"):
            found = self._join(found, self._repeated())
        return found

    def _join(self, a: Part, b: Part) -> Part:
        for p in a.last:
            self.follow[p] |= b.first
        return Part(a.first | b.first if a.empty else a.first, a.last | b.last if b.empty else b.last, a.empty and b.empty)

    def _repeated(self) -> Part:
        begin = self.at
        part = self._single()
        sign = self._peek()
        if sign in ("?", "+", "*") and sign:
            self._next()
            if sign != "?":
                self._join(part, part)
            return Part(part.first, part.last, part.empty or sign != "+")
        if sign == "{":
            end = self.pattern.index("}", self.at)
            count, after = int(self.pattern[self.at + 1 : end - 1]), end + 1
            for _ in range(count - 1):
                self.at = begin
                last = self._single()
                part = self._join(part, last)
            self._join(last, last) if count > 1 else self._join(part, part)
            self.at = after
        return part

    def _single(self) -> Part:
        c = self._next()
        if c == "(":
            part = self._choice()
            self._next()
            return part
        allowed = set(self._set()) if c == "[" else {self._escaped() if c == "\\" else c}
        if self.ignore_case:
            allowed |= {x.swapcase() for x in allowed if x.isascii()}
        self.bytes.append(frozenset(map(ord, allowed)))
        self.follow.append(set())
        one = frozenset([len(self.bytes) - 1])
        return Part(one, one, False)

    def _escaped(self) -> str:
        c = self._next()
        if c == "x":
            self.at += 2
            return chr(int(self.pattern[self.at - 2 : self.at], 16))
        return ESCAPES.get(c, c)

    def _set(self) -> list[str]:
        found: list[str] = []
        while (c := self._next()) != "]":
            c = self._escaped() if c == "\\" else c
            if c == "-" and found and self._peek() != "]":
                end = self._next()
                found += map(chr, range(ord(found[-1]), ord(end) + 1))
            else:
                found.append(c)
        return found

    def reversed(self) -> Rule:
        """The rule that reads the same matches from their ends."""
        other = object.__new__(Rule)
        other.bytes, other.first, other.last = self.bytes, self.last, self.first
        other.follow = [{p for p in range(len(self.bytes)) if q in self.follow[p]} for q in range(len(self.bytes))]
        return other


class Automaton:
    """Transition arrays: ``table[state + classes[byte]]`` is the next state.

    ``matches`` has, for each state from ``quiet`` on, the rules of which a match may end there.
    With ``anywhere``, a match may start at any byte and the leftmost one holds until it ends;
    otherwise it starts at the first byte read.
    """

    def __init__(self, rules: list[Rule], anywhere: bool = True):
        kinds: dict[tuple[bool, ...], int] = {}
        sets = [s for rule in rules for s in rule.bytes]
        of_byte = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
        example = [of_byte.index(k) for k in range(len(kinds))]
        begin = tuple(() for _ in rules) if anywhere else tuple((frozenset([-1]),) for _ in rules)
        states, rows = {begin: 0}, []
        step = cache(lambda r, tries, byte: self._step(rules[r], tries, byte, anywhere))
        for state in (todo := [begin]):
            row = []
            for byte in example:
                after = tuple(step(r, tries, byte) for r, tries in enumerate(state))
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                row.append(states[after])
            rows.append(row)
        found = [sum(1 << r for r, tries in enumerate(state) if tries and tries[-1] & rules[r].last) for state in states]
        dead = [not anywhere and not any(state) for state in states]
        self._minimise(np.array(rows), np.array(found), np.array(dead), len(kinds))
        self.classes = bytes(of_byte)

    @staticmethod
    def _step(rule: Rule, tries: tuple[frozenset[int], ...], byte: int, anywhere: bool) -> tuple[frozenset[int], ...]:
        after, seen = [], set()
        for one in tries:
            own = {q for p in one for q in (rule.follow[p] if p >= 0 else rule.first) if byte in rule.bytes[q]} - seen
            if own:
                after.append(frozenset(own))
                seen |= own
            if own & rule.last and anywhere:
                if len(after) > 1:
                    raise ValueError("a rule's matches may not start inside an unfinished match")
                return tuple(after)
            if anywhere and one & rule.last and own:
                raise ValueError("a match that can end must go on matching or end")
        fresh = {q for q in rule.first if byte in rule.bytes[q]} - seen if anywhere else None
        return (*after, frozenset(fresh)) if fresh else tuple(after)

    def _minimise(self, rows: np.ndarray, found: np.ndarray, dead: np.ndarray, kinds: int) -> None:
        label = np.unique(np.stack([found, dead]), axis=1, return_inverse=True)[1].ravel()
        while True:
            _, first, finer = np.unique(np.column_stack([label, label[rows]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.ravel()
            if len(first) == label.max() + 1:
                break
            label = finer
        # States without a match come first, so that one comparison finds the others.
        order = np.argsort(found[first] > 0, kind="stable")
        place = np.argsort(order)
        self.table = (place[finer[rows[first[order]]]] * kinds).ravel().tolist()
        self.start = int(place[finer[0]]) * kinds
        self.quiet = int((found[first] == 0).sum()) * kinds
        self.matches = {int(i) * kinds: int(found[first[order[i]]]) for i in range(len(order))}
        self.dead = {int(place[finer[i]]) * kinds for i in np.flatnonzero(dead)}

    def ends(self, data: bytes) -> list[tuple[int, int]]:
        """(place after the last byte read, rules) wherever a match may end, in one pass."""
        table, quiet, state, found = self.table, self.quiet, self.start, []
        for at, kind in enumerate(data.translate(self.classes), 1):
            state = table[state + kind]
            if state >= quiet:
                found.append((at, self.matches[state]))
        return found

    def longest(self, data: bytes) -> int:
        """Length of the longest match that starts at the first byte."""
        state, length = self.start, 0
        for at, byte in enumerate(data, 1):
            state = self.table[state + self.classes[byte]]
            if state >= self.quiet:
                length = at
            elif state in self.dead:
                break
        return length
