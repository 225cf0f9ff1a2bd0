"""Transducers against a listing of all their paths. All machines are made up."""

import itertools
import random

from cairn.llm.toxicity import SYMBOLS, read_clause
from cairn.llm.transducers import Transducer, compose


def all_paths(machine: Transducer, symbols) -> dict:
    """Every output of the accepted paths, with its greatest weight."""
    paths = [(state, (), 0.0) for state in machine.starts]
    for symbol in symbols:
        paths = [(after, (*out, written), total + w) for state, out, total in paths for written, after, w in machine.arcs.get((state, symbol), ())]
    found = {}
    for state, out, total in paths:
        if state in machine.final:
            found[out] = max(total, found.get(out, total))
    return found


def test_composition_equals_both_one_after_the_other():
    dice = random.Random(5)

    def machine() -> Transducer:
        arcs = {}
        for _ in range(12):
            arcs.setdefault((dice.randrange(3), dice.choice("abc")), []).append((dice.choice("abc"), dice.randrange(3), dice.randrange(9)))
        return Transducer((0, 1), frozenset({1, 2}), arcs)

    accepted = 0
    for _ in range(40):
        first, second = machine(), machine()
        both = compose(first, second)
        for symbols in itertools.product("abc", repeat=3):
            expected = {}
            for between, weight in all_paths(first, symbols).items():
                for out, more in all_paths(second, between).items():
                    expected[out] = max(weight + more, expected.get(out, 0))
            assert all_paths(both, symbols) == expected
            best = both.rewrite(symbols)
            assert best is None if not expected else expected[tuple(best)] == max(expected.values())
            accepted += bool(expected)
    assert accepted > 100


def read(clause: str) -> list[str]:
    return [SYMBOLS[i] for i in read_clause(bytes(SYMBOLS.index(x) for x in clause.split(", ")))]


def test_readings_of_clauses():
    assert read("insult") == ["insult"]
    assert read("insult, target, threat") == ["aimed insult", "target", "aimed threat"]
    assert read("target, negation, insult, threat") == ["target", "negation", "negated insult", "harmless"]
    assert read("insult, report, negation, insult") == ["insult", "report", "negation", "reported insult"]
    assert read(", ".join(["insult"] * 50_000 + ["target"])) == ["aimed insult"] * 50_000 + ["target"]
