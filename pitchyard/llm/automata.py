"""Deterministic automata for regular expressions over bytes.

Rules are compiled by subset construction and made minimal by partition
refinement.  A compiled automaton is a transition array, so a text is read
with one array access per byte however many rules there are.

Understood are literals, ``.`` (any byte but a line feed), ``[...]`` with
ranges and ``^``, ``(...)``, ``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,}``,
``{m,n}``, ``\\xNN`` and a backslash before a literal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pattern as nested tuples: ("set", bytes), ("seq", parts), ("alt", parts), ("star", part).
Node = tuple


def parse(pattern: str) -> Node:
    """The syntax tree of ``pattern``."""
    at = 0

    def peek() -> str:
        return pattern[at : at + 1]

    def take() -> str:
        nonlocal at
        at += 1
        if at > len(pattern):
            raise ValueError(f"pattern ends too early: {pattern}")
        return pattern[at - 1]

    def byte() -> int:
        nonlocal at
        char = take()
        if char == "\\":
            char = take()
            if char == "x":
                at += 2
                return int(pattern[at - 2 : at], 16)
            if char.isalnum():
                raise ValueError(f"unknown escape \\{char}")
        return ord(char)

    def choice() -> Node:
        parts = [sequence()]
        while peek() == "|":
            take()
            parts.append(sequence())
        return ("alt", parts)

    def sequence() -> Node:
        parts = []
        while peek() not in ("", "|", ")"):
            parts.append(repeated(atom()))
        return ("seq", parts)

    def atom() -> Node:
        char = peek()
        if char == "(":
            take()
            inner = choice()
            if take() != ")":
                raise ValueError("a group is not closed")
            return inner
        if char == "[":
            take()
            negated = peek() == "^" and bool(take())
            members: set[int] = set()
            while peek() != "]" or not members:
                low = high = byte()
                if peek() == "-" and pattern[at + 1 : at + 2] != "]":
                    take()
                    high = byte()
                members |= set(range(low, high + 1))
            take()
            return ("set", frozenset(range(256)) - members if negated else frozenset(members))
        if char == ".":
            take()
            return ("set", frozenset(range(256)) - {10})
        return ("set", frozenset({byte()}))

    def repeated(part: Node) -> Node:
        while peek() and peek() in "?*+{":
            mark = take()
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[mark]
            if mark == "{":
                inside = ""
                while peek() != "}":
                    inside += take()
                take()
                first, comma, last = inside.partition(",")
                low, high = int(first), (int(last) if last else None) if comma else int(first)
            more = [("star", part)] if high is None else [("alt", [part, ("seq", [])])] * (high - low)
            part = ("seq", [part] * low + more)
        return part

    tree = choice()
    if at < len(pattern):
        raise ValueError(f"unexpected {peek()}")
    return tree


def mirrored(node: Node) -> Node:
    """The tree that matches the same bytes read backwards."""
    kind, inner = node
    if kind == "set":
        return node
    if kind == "star":
        return (kind, mirrored(inner))
    parts = [mirrored(part) for part in inner]
    return (kind, parts[::-1] if kind == "seq" else parts)


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte]`` is the next state; ``accepts[state]`` has a bit for each rule that matches there.

    State 0 is the start.  ``dead`` is the state that nothing leads out of, or -1.
    """

    table: np.ndarray
    accepts: np.ndarray
    dead: int


def compile_rules(trees: list[Node], anywhere: bool) -> Automaton:
    """One minimal automaton for all ``trees``; with ``anywhere``, matches may begin at any byte."""
    moves: list[list[tuple[frozenset, int]]] = []
    jumps: list[list[int]] = []

    def state() -> int:
        moves.append([])
        jumps.append([])
        return len(moves) - 1

    def build(node: Node, start: int) -> int:
        kind, inner = node
        if kind == "seq":
            for part in inner:
                start = build(part, start)
            return start
        end = state()
        if kind == "set":
            moves[start].append((inner, end))
        elif kind == "alt":
            for part in inner:
                jumps[build(part, start)].append(end)
        else:
            jumps[start].append(end)
            jumps[build(inner, end)].append(end)
        return end

    starts, ends = [], {}
    for rule, tree in enumerate(trees):
        starts.append(state())
        ends[build(tree, starts[-1])] = 1 << rule

    def closure(states: set[int]) -> frozenset:
        todo, seen = list(states), set(states)
        while todo:
            for other in jumps[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)

    sets = {chars for out in moves for chars, _ in out}
    alike: dict[tuple, list[int]] = {}
    for value in range(256):
        alike.setdefault(tuple(value in chars for chars in sets), []).append(value)
    first = closure(set(starts))
    numbers, order, rows = {first: 0}, [first], []
    for current in order:  # grows while it is read
        row = np.zeros(256, dtype=np.int64)
        for values in alike.values():
            reached = {end for at in current for chars, end in moves[at] if values[0] in chars}
            target = closure(reached | set(starts)) if anywhere else closure(reached)
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
            row[values] = numbers[target]
        rows.append(row)
    accepts = np.array([sum(ends.get(at, 0) for at in current) for current in order])
    return _minimal(np.array(rows), accepts)


def _minimal(table: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge the states that no input can tell apart."""
    _, part = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)
        if finer.max() == part.max():
            break
        part = finer
    _, examples = np.unique(part, return_index=True)
    order = np.argsort(examples)  # keeps the start at 0
    name = np.empty_like(order)
    name[order] = np.arange(len(order))
    examples = examples[order]
    table, accepts = name[part[table[examples]]].astype(np.int32), accepts[examples]
    stuck = np.flatnonzero((table == np.arange(len(table))[:, None]).all(axis=1) & (accepts == 0))
    return Automaton(table, accepts, int(stuck[0]) if len(stuck) else -1)
