"""One deterministic automaton for many regular expressions.

The expressions are parsed into a nondeterministic automaton, made deterministic
by subset construction and minimised by partition refinement. The result is a
flat transition array over classes of bytes that no expression tells apart.

Understood: literals, escapes (\\xhh, \\d and escaped punctuation), classes,
groups (plain, (?:...) and (?i:...)), alternatives and the repeats ? * + {m} {m,} {m,n}.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

DIGITS = frozenset(b"0123456789")


@dataclass
class Graph:
    """Nondeterministic: ``steps[state]`` lists (bytes, next), ``free[state]`` the states reached without a byte."""

    steps: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1


class Parser:
    """Adds one expression to a graph; each method returns a function that builds its part from a start state."""

    def __init__(self, pattern: str, graph: Graph):
        self.pattern, self.graph, self.at, self.fold = pattern, graph, 0, False

    def build(self, start: int) -> int:
        part = self.choice()
        if self.at < len(self.pattern):
            raise ValueError(f"not understood at {self.at}: {self.pattern}")
        return part(start)

    def peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def take(self, expected: str = "") -> str:
        char = self.peek()
        if not char or expected and char != expected:
            raise ValueError(f"not understood at {self.at}: {self.pattern}")
        self.at += 1
        return char

    def choice(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())

        def build(start: int) -> int:
            end = self.graph.state()
            for option in options:
                self.graph.free[option(start)].append(end)
            return end

        return build if len(options) > 1 else options[0]

    def sequence(self):
        parts = []
        while self.peek() and self.peek() not in "|)":
            parts.append(self.repeated(self.atom()))

        def build(start: int) -> int:
            for part in parts:
                start = part(start)
            return start

        return build

    def repeated(self, part):
        sign = self.peek()
        if not sign or sign not in "?*+{":
            return part
        self.take()
        if sign == "{":
            bounds = self.pattern[self.at : self.pattern.index("}", self.at)]
            self.at += len(bounds) + 1
            low, _, high = bounds.partition(",")
            least, most = int(low), int(high or (0 if "," in bounds else low)) or None
        else:
            least, most = int(sign == "+"), 1 if sign == "?" else None

        def build(start: int) -> int:
            for _ in range(least):
                start = part(start)
            if most is None:
                loop = self.graph.state()
                self.graph.free[start].append(loop)
                self.graph.free[part(loop)].append(loop)
                return loop
            for _ in range(most - least):
                after = part(start)
                self.graph.free[start].append(after)
                start = after
            return start

        return build

    def atom(self):
        char = self.take()
        if char == "(":
            outer = self.fold
            if self.pattern.startswith("?i:", self.at):
                self.fold, self.at = True, self.at + 3
            elif self.pattern.startswith("?:", self.at):
                self.at += 2
            inner = self.choice()
            self.take(")")
            self.fold = outer
            return inner
        return self.single(self.char_class() if char == "[" else self.escaped() if char == "\\" else frozenset(char.encode()))

    def single(self, accepted: frozenset[int]):
        if self.fold:
            accepted = accepted | frozenset(b for x in accepted for b in (bytes([x]).lower() + bytes([x]).upper()))

        def build(start: int) -> int:
            end = self.graph.state()
            self.graph.steps[start].append((accepted, end))
            return end

        return build

    def escaped(self) -> frozenset[int]:
        char = self.take()
        if char == "x":
            return frozenset([int(self.take() + self.take(), 16)])
        if char == "d":
            return DIGITS
        if char.isalnum():
            raise ValueError(f"not understood: \\{char}")
        return frozenset(char.encode())

    def char_class(self) -> frozenset[int]:
        accepted: set[int] = set()
        while self.peek() != "]":
            low = self.escaped() if self.take() == "\\" else frozenset(self.pattern[self.at - 1].encode())
            if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                self.take()
                accepted.update(range(min(low), ord(self.take()) + 1))
            else:
                accepted |= low
        self.take("]")
        return frozenset(accepted)


@dataclass(frozen=True)
class Automaton:
    """``moves[state + column]`` is the next state, where ``columns`` maps bytes to columns.

    States are offsets into ``moves``; the first is 0. States from ``accepting``
    on complete expressions: ``completes[state]`` has their numbers.
    """

    moves: list[int]
    columns: bytes
    accepting: int
    completes: dict[int, tuple[int, ...]]


def compile_all(patterns: list[str]) -> Automaton:
    """An automaton that tells, after every byte, which of the patterns end there, wherever they began."""
    graph = Graph()
    start = graph.state()
    ends = {}
    for number, pattern in enumerate(patterns):
        entry = graph.state()
        graph.free[start].append(entry)
        ends[Parser(pattern, graph).build(entry)] = number

    def closed(states: set[int]) -> frozenset[int]:
        found, open_states = set(states), list(states)
        while open_states:
            new = [s for s in graph.free[open_states.pop()] if s not in found]
            found.update(new)
            open_states += new
        return frozenset(found)

    classes: dict[frozenset[int], list[int]] = defaultdict(list)
    sets = {accepted: number for number, accepted in enumerate({a for steps in graph.steps for a, _ in steps})}
    for byte in range(256):
        classes[frozenset(number for accepted, number in sets.items() if byte in accepted)].append(byte)
    samples = [members[0] for members in classes.values()]
    columns = bytearray(256)
    for column, members in enumerate(classes.values()):
        for byte in members:
            columns[byte] = column

    first = closed({start})
    numbers, table, queue = {first: 0}, [], [first]
    for states in queue:
        row = []
        for byte in samples:
            after = closed({start} | {end for s in states for accepted, end in graph.steps[s] if byte in accepted})
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row.append(numbers[after])
        table.append(row)
    labels = [tuple(sorted(ends[s] for s in states if s in ends)) for states in queue]
    return _minimised(table, labels, bytes(columns))


def _minimised(table: list[list[int]], labels: list[tuple[int, ...]], columns: bytes) -> Automaton:
    """Merges states that no continuation tells apart, and puts those that complete nothing first."""
    kinds: dict = {label: number for number, label in enumerate(dict.fromkeys(labels))}
    block = [kinds[label] for label in labels]
    while True:
        seen: dict[tuple, int] = {}
        refined = [seen.setdefault((block[s], *(block[t] for t in row)), len(seen)) for s, row in enumerate(table)]
        if len(seen) == len(set(block)):
            break
        block = refined
    members = dict(reversed([(b, s) for s, b in enumerate(block)]))
    order = sorted(members, key=lambda b: (bool(labels[members[b]]), members[b]))
    width = len(table[0])
    offset = {b: at * width for at, b in enumerate(order)}
    moves = [offset[block[t]] for b in order for t in table[members[b]]]
    completes = {offset[b]: labels[members[b]] for b in order if labels[members[b]]}
    return Automaton(moves, columns, min(completes, default=len(moves)), completes)
