"""One deterministic automaton for several regular expressions over bytes.

The patterns are read into one nondeterministic automaton, made deterministic by
subset construction, and minimised.  The result is a pair of arrays: the next
state by state and byte class, and for each state the set of patterns (as bits)
that end there.  A text runs through it once, whatever the number of patterns.
Bytes that no match can contain cut it into stretches, and all stretches of a batch
advance side by side.  A ``Matcher`` then finds where the matches of one pattern start
and end in a stretch: it walks backwards for the starts and forwards for the ends.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from re import _constants as K
from re import _parser

import numpy as np

NEW_LINE = 10


class _Paths:
    """A nondeterministic automaton: edges by byte set and edges without a byte."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, tree, start: int, flags: int) -> int:
        """Append a parsed pattern after ``start``; returns its end state."""
        for kind, value in tree:
            start = self._item(kind, value, start, flags)
        return start

    def _item(self, kind, value, start: int, flags: int) -> int:
        if kind in (K.LITERAL, K.NOT_LITERAL, K.IN, K.ANY):
            end = self.state()
            self.edges[start].append((_bytes(kind, value, flags), end))
            return end
        if kind is K.SUBPATTERN:
            _, on, off, tree = value
            return self.add(tree, start, (flags | on) & ~off)
        if kind is K.BRANCH:
            end = self.state()
            for tree in value[1]:
                self.free[self.add(tree, start, flags)].append(end)
            return end
        if kind in (K.MAX_REPEAT, K.MIN_REPEAT):
            least, most, tree = value
            for _ in range(least):
                start = self.add(tree, start, flags)
            if most is K.MAXREPEAT:
                loop = self.state()
                self.free[start].append(loop)
                self.free[self.add(tree, loop, flags)].append(loop)
                return loop
            end = self.state()
            self.free[start].append(end)
            for _ in range(most - least):
                start = self.add(tree, start, flags)
                self.free[start].append(end)
            return end
        raise ValueError(f"unsupported in a byte pattern: {kind}")

    def turned(self) -> _Paths:
        """The same automaton with every edge reversed, for reading backwards."""
        other = _Paths()
        for _ in self.edges:
            other.state()
        for state, (edges, free) in enumerate(zip(self.edges, self.free, strict=True)):
            for accepted, nxt in edges:
                other.edges[nxt].append((accepted, state))
            for nxt in free:
                other.free[nxt].append(state)
        return other

    def closure(self, states) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in found:
                    found.add(nxt)
                    todo.append(nxt)
        return frozenset(found)


def _bytes(kind, value, flags: int) -> frozenset:
    """The ASCII bytes that one pattern item accepts; a new line never matches."""
    if kind is K.ANY:
        found = set(range(128))
    elif kind is K.IN:
        found, negate = set(), False
        for part, x in value:
            if part is K.NEGATE:
                negate = True
            elif part is K.RANGE:
                found |= set(range(x[0], x[1] + 1))
            elif part is K.LITERAL:
                found.add(x)
            else:
                raise ValueError(f"unsupported in a byte set: {part}")
        if negate:
            found = set(range(256)) - found
    else:
        found = {value} if kind is K.LITERAL else set(range(256)) - {value}
    if flags & re.IGNORECASE:
        found |= {ord(chr(b).swapcase()) for b in found if b < 128 and chr(b).isalpha()}
    return frozenset(found - {NEW_LINE})


class Automaton:
    """Tells which of several patterns occur in a text, in one pass over its bytes.

    A match may start at any byte, or with ``anchored`` only at the first.  With
    ``backwards`` a text's bytes are expected in reverse order.
    """

    def __init__(self, patterns: list[str], anchored: bool = False, backwards: bool = False):
        paths = _Paths()
        begin = paths.state()
        ends = []
        for pattern in patterns:
            first = paths.state()
            paths.free[begin].append(first)
            ends.append(paths.add(_parser.parse(pattern), first, 0))
        if backwards:
            # One state before all ends; the pattern is then no longer told by its end.
            last = paths.state()
            for end in ends:
                paths.free[end].append(last)
            paths, begin, ends = paths.turned(), last, [begin]
        table, accepts = _determine(paths, begin, ends, anchored)
        table, accepts = _minimise(table, accepts)
        # Bytes that every state treats alike share a column.
        columns, self.byte_class = np.unique(table, axis=1, return_inverse=True)
        self.byte_class = self.byte_class.reshape(-1).astype(np.int32)
        width = columns.shape[1]
        self.next = (columns * width).astype(np.int32).reshape(-1)
        # States are numbered in steps of ``width``, so that adding a column gives the arc.
        self.accepts = np.zeros(len(self.next), accepts.dtype)
        self.accepts[::width] = accepts
        #: No match contains these bytes: they lead back to the start from every state.
        self.separates = (table == 0).all(axis=0)
        self.shortest = _shortest(table, accepts)
        # A state that no byte leaves and that accepts nothing: no match can follow.
        stuck = np.flatnonzero((table == np.arange(len(table))[:, None]).all(axis=1) & (accepts == 0))
        self.dead = int(stuck[0]) * width if len(stuck) else -1

    def walker(self) -> Callable[[Iterable[int]], Iterator[int]]:
        """A function that gives the bits of the patterns ending at each byte of one short text.

        It takes byte classes (``columns``) and stops early where no match can follow.
        """
        arcs, marks, dead = self.next.tolist(), self.accepts.tolist(), self.dead

        def walk(columns):
            state = 0
            for column in columns:
                state = arcs[state + column]
                if state == dead:
                    return
                yield marks[state]

        return walk

    def columns(self, data: bytes) -> bytes:
        """The class of every byte."""
        return data.translate(self.byte_class.astype(np.uint8).tobytes())

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each separated stretch of ``data`` starts, its length, and the bits of the patterns in it.

        Stretches too short for any match are left out.
        """
        buffer = np.frombuffer(data, np.uint8)
        breaks = np.flatnonzero(self.separates[buffer])
        starts = np.concatenate([[0], breaks + 1])
        lengths = np.concatenate([breaks, [len(buffer)]]) - starts
        long = lengths >= self.shortest
        starts, lengths = starts[long], lengths[long]
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        columns = self.byte_class[buffer]
        state = np.zeros(len(starts), np.int32)
        found = np.zeros(len(starts), self.accepts.dtype)
        longest = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(longest), side="left")
        for step, n in enumerate(active.tolist()):
            now = self.next[state[:n] + columns[starts[:n] + step]]
            state[:n] = now
            found[:n] |= self.accepts[now]
        return starts, lengths, found


class Matcher:
    """Finds the matches of one pattern: leftmost, longest and without overlap.

    ``valid`` is a narrower pattern that a match must also fit as a whole.  Those that
    don't are left out, but the text that they take isn't searched again.
    """

    def __init__(self, pattern: str, valid: str):
        self.forwards = Automaton([pattern, valid], anchored=True)
        self.backwards = Automaton([pattern], backwards=True)
        self.to_ends, self.to_starts = self.forwards.walker(), self.backwards.walker()

    def spans(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Start and end (exclusive) of each match, in order; takes time in proportion to the length."""
        last = len(data) - 1
        starts = [last - i for i, bits in enumerate(self.to_starts(self.backwards.columns(data[::-1]))) if bits]
        columns, free = memoryview(self.forwards.columns(data)), 0
        while starts:
            start = starts.pop()
            if start < free:
                continue
            valid = 0
            for end, bits in enumerate(self.to_ends(columns[start:]), start + 1):
                if bits & 1:
                    free, valid = end, bits & 2
            if valid:
                yield start, free


def _shortest(table: np.ndarray, accepts: np.ndarray) -> int:
    """The length of the shortest match: steps from the start to an accepting state."""
    reached, steps = np.array([0]), 0
    while not accepts[reached].any():
        reached, steps = np.unique(table[reached]), steps + 1
    return steps


def _determine(paths: _Paths, begin: int, ends: list[int], anchored: bool) -> tuple[np.ndarray, np.ndarray]:
    """Subset construction of the automaton; unless anchored, it may start a match at any byte."""
    first = paths.closure([begin])
    again = frozenset() if anchored else first
    number, rows, accepts, todo = {first: 0}, [], [], [first]
    if anchored:
        number[again] = 1
        todo.append(again)
    while todo:
        states = todo.pop(0)
        accepts.append(sum(1 << i for i, end in enumerate(ends) if end in states))
        moves = defaultdict(set)
        for state in states:
            for accepted, nxt in paths.edges[state]:
                for byte in accepted:
                    moves[byte].add(nxt)
        row, known = [number[again]] * 256, {}
        for byte, targets in moves.items():
            key = frozenset(targets)
            if key not in known:
                known[key] = paths.closure(key) | again
            target = known[key]
            if target not in number:
                number[target] = len(number)
                todo.append(target)
            row[byte] = number[target]
        rows.append(row)
    return np.array(rows), np.array(accepts, np.uint16)


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that accept the same from here on, splitting until nothing changes."""
    block = np.unique(accepts, return_inverse=True)[1].reshape(-1)
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    # The start state stays state 0.
    order = np.argsort(np.unique(block, return_index=True)[1], kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    block = rank[block]
    one = np.unique(block, return_index=True)[1]
    return block[table[one]], accepts[one]
