"""Several regular expressions as one minimal deterministic automaton over bytes.

Python's own parser reads the expressions; subset construction and minimisation turn
them into transition arrays. A state is an array of 257 entries: the next state for each
byte, and last the rules that match up to here. Since each entry is the next array
itself, a text is scanned by ``itertools.accumulate`` alone, one lookup for each byte
however many rules there are.
"""

from __future__ import annotations

import re
from itertools import accumulate, compress, tee
from operator import getitem, itemgetter
from re import _constants as op
from re import _parser


class _Graph:
    """A non-deterministic automaton: per state, (bytes, target) moves and free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, start: int, fold: bool) -> int:
        """Append parsed ``items`` behind ``start`` and return the state they end in."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.moves[start].append((_bytes(kind, value, fold), end))
            elif kind is op.SUBPATTERN:
                _, flags, _, inner = value
                end = self.add(inner, start, fold or bool(flags & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for inner in value[1]:
                    self.free[self.add(inner, start, fold)].append(end)
            elif kind is op.MAX_REPEAT:
                low, high, inner = value
                end = start
                for _ in range(low):
                    end = self.add(inner, end, fold)
                if high is op.MAXREPEAT:
                    loop = self.state()
                    self.free[end].append(loop)
                    self.free[self.add(inner, loop, fold)].append(loop)
                    end = loop
                else:
                    last = self.state()
                    for _ in range(high - low):
                        self.free[end].append(last)
                        end = self.add(inner, end, fold)
                    self.free[end].append(last)
                    end = last
            else:
                raise ValueError(f"not supported in a scanned rule: {kind}")
            start = end
        return start

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _bytes(kind, value, fold: bool) -> frozenset[int]:
    found, negated = set(), False
    for k, v in [(kind, value)] if kind is op.LITERAL else value:
        if k is op.NEGATE:
            negated = True
        elif k is op.LITERAL:
            found.add(v)
        elif k is op.RANGE:
            found.update(range(v[0], v[1] + 1))
        else:
            raise ValueError(f"not supported in a scanned rule: {k}")
    if fold:
        found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
    return frozenset(set(range(256)) - found if negated else found)


def compile_rules(patterns: dict[str, bytes]) -> tuple[list[list[int]], list[tuple[str, ...]]]:
    """(next state per state and byte, rules matched per state) of the minimal automaton.

    It reports a rule at each position where some match of the rule ends, wherever that
    match began. State 0 is the start.
    """
    graph = _Graph()
    start, ends = graph.state(), {}
    for name, pattern in patterns.items():
        first = graph.state()
        graph.free[start].append(first)
        ends[graph.add(_parser.parse(pattern), first, False)] = name
    begin = graph.closure([start])
    groups: dict[tuple, int] = {}  # bytes that no rule tells apart share a column
    sets = {chars for moves in graph.moves for chars, _ in moves}
    column = [groups.setdefault(tuple(b in chars for chars in sets), len(groups)) for b in range(256)]
    example = {c: b for b, c in enumerate(column)}

    numbers, todo, table = {begin: 0}, [begin], []
    while todo:
        states, row = todo.pop(0), []
        for c in range(len(groups)):
            hit = {t for s in states for chars, t in graph.moves[s] if example[c] in chars}
            target = graph.closure(hit) | begin
            if target not in numbers:
                numbers[target] = len(numbers)
                todo.append(target)
            row.append(numbers[target])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in numbers]

    # states stay together as long as nothing read after them tells them apart
    block = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
    part, size = [block[a] for a in accepts], len(block)
    while True:
        block = {}
        part = [block.setdefault((part[i], *(part[t] for t in row)), len(block)) for i, row in enumerate(table)]
        if len(block) == size:
            break
        size = len(block)
    merged: dict[int, int] = {}
    for i, p in enumerate(part):
        merged.setdefault(p, i)
    return [[part[table[merged[p]][column[b]]] for b in range(256)] for p in range(size)], \
        [accepts[merged[p]] for p in range(size)]


class Scanner:
    """Runs the automaton of :func:`compile_rules` over byte strings."""

    def __init__(self, table: list[list[int]], accepts: list[tuple[str, ...]]):
        rows: list[list] = [[] for _ in table]
        for row, targets, names in zip(rows, table, accepts):
            row.extend(rows[t] for t in targets)
            row.append(names)
        self.start = rows[0]

    def ends(self, data: bytes) -> list[tuple[int, tuple[str, ...]]]:
        """(end, rules) for each position where a match of a rule ends."""
        read = lambda: map(itemgetter(256), accumulate(data, getitem, initial=self.start))
        if not any(read()):  # nearly every text; the positions are only worked out for the others
            return []
        names, found = tee(read())
        return list(compress(enumerate(names), found))
