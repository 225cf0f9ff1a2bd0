"""Weighted finite-state transducers over small alphabets, and their composition.

A transducer reads a sequence of symbols and writes another of the same length. Each arc has a
weight, and where a sequence has several paths, the one of the greatest total weight counts.
Composing two transducers gives one that does the work of both, one after the other, in a single pass.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass

Symbol = Hashable


@dataclass(frozen=True)
class Transducer:
    """``arcs`` leads from a state and the symbol it reads to (written symbol, next state, weight)."""

    starts: tuple[int, ...]
    final: frozenset[int]
    arcs: dict[tuple[int, Symbol], list[tuple[Symbol, int, float]]]

    def rewrite(self, symbols: Iterable[Symbol]) -> list[Symbol] | None:
        """What the heaviest accepted path writes; None if no path is accepted. Of equal paths, the first found counts."""
        reached = {state: (0.0, None) for state in self.starts}
        for symbol in symbols:
            following: dict[int, tuple] = {}
            for state, (total, path) in reached.items():
                for written, after, weight in self.arcs.get((state, symbol), ()):
                    if after not in following or total + weight > following[after][0]:
                        following[after] = (total + weight, (path, written))
            reached = following
        accepted = [found for state, found in reached.items() if state in self.final]
        if not accepted:
            return None
        path, out = max(accepted, key=lambda found: found[0])[1], []
        while path:
            path, written = path
            out.append(written)
        return out[::-1]


def from_rules(rules: Sequence[tuple], alphabet: Sequence[Symbol], starts: Sequence[int] = (0,), final: Sequence[int] | None = None) -> Transducer:
    """A transducer from rules (state, read, written, next state[, weight]).

    Symbols without a rule in a state are written as they are and keep the state. All states accept, unless ``final`` names those that do.
    """
    states = sorted({*starts, *(rule[0] for rule in rules), *(rule[3] for rule in rules)})
    arcs: dict = {}
    for state, read, written, after, *weight in rules:
        arcs.setdefault((state, read), []).append((written, after, float(sum(weight))))
    for state in states:
        for symbol in alphabet:
            arcs.setdefault((state, symbol), [(symbol, state, 0.0)])
    return Transducer(tuple(starts), frozenset(states if final is None else final), arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that rewrites with ``first`` and then with ``second``. Only states that can be reached are made."""
    numbers = {pair: i for i, pair in enumerate((a, b) for a in first.starts for b in second.starts)}
    starts, open_pairs, arcs = tuple(numbers.values()), list(numbers), {}
    by_state: dict = {}
    for (state, read), own in first.arcs.items():
        by_state.setdefault(state, []).append((read, own))
    while open_pairs:
        a, b = pair = open_pairs.pop()
        for read, own in by_state.get(a, ()):
            for between, next_a, weight_a in own:
                for written, next_b, weight_b in second.arcs.get((b, between), ()):
                    after = (next_a, next_b)
                    if after not in numbers:
                        numbers[after] = len(numbers)
                        open_pairs.append(after)
                    arcs.setdefault((numbers[pair], read), []).append((written, numbers[after], weight_a + weight_b))
    final = frozenset(i for (a, b), i in numbers.items() if a in first.final and b in second.final)
    return Transducer(starts, final, arcs)
