"""Hard negatives against a search through all pairs."""

import random

import numpy as np
import pytest

from cairn.llm.hard_negatives import mine_hard_negatives
from cairn.llm.vector_groups import best_columns, inner_products

SCHEMA = "vec_id bigint, label int, vector array<bigint>, anchor_id string"


def brute_force(rows, anchors, positives, negatives, low, high):
    out = set()
    for anchor, label, a in anchors:
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [(n, i) for n, i, other in ranked if other != label and low * -p <= 100 * -n <= high * -p]
            out |= {(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(inside[:negatives])}
    return out


def mine(spark, rows, anchors, **how):
    frame = lambda own: spark.createDataFrame([(*r, "x") for r in own], SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(frame(rows), frame(anchors), **how).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_matches_all_pairs_with_ties_and_copies(spark):
    dice = random.Random(3)
    rows = [(i, dice.choice([1, 1, 1, 2, 3]), [dice.randint(-3, 9) for _ in range(4)]) for i in range(400)]
    rows += [(400 + i, 4, rows[i % 2][2]) for i in range(150)]
    anchors = rows[::40]
    assert mine(spark, rows, anchors) == brute_force(rows, anchors, 5, 10, 30, 90)
    how = {"positives": 3, "negatives": 2, "window": (0, 100)}
    assert mine(spark, rows, anchors, **how) == brute_force(rows, anchors, 3, 2, 0, 100)


def test_odd_rows(spark):
    good = [(1, 1, [10, 0]), (2, 1, [10]), (3, 2, [5, 5]), (4, 2, []), (5, 2, [9])]
    bad = [(6, None, [6]), (7, 2, None), (8, 2, [6, None]), (None, 2, [6])]
    expected = {(1, 2, 1, 5, 100, 90), (1, 2, 2, 3, 100, 50)}
    assert mine(spark, good + bad + good, [good[0], good[0], *bad]) == expected
    assert mine(spark, good, [(4, 2, [])]) == {(4, p, r, n, 0, 0) for p in (3, 5) for r, n in ((1, 1), (2, 2))}
    assert mine(spark, [], []) == set() == mine(spark, [good[0]], [good[0]])


def test_products_are_exact_beyond_doubles():
    a, b = np.array([[2**40, 3], [1, 1]]), np.array([[2**21, 1], [5, 7], [2**20 + 1, 2**50]])
    assert inner_products(a, b).tolist() == [[int(x) * int(u) + int(y) * int(v) for u, v in b] for x, y in a]
    with pytest.raises(OverflowError):
        inner_products(np.array([[2**40]]), np.array([[2**40]]))


def test_best_columns_takes_ties_from_the_left():
    rows, columns = best_columns(np.array([[1, 5, 5, 5], [9, 2, 9, 3]]), 2)
    assert list(zip(rows.tolist(), columns.tolist())) == [(0, 1), (0, 2), (1, 0), (1, 2)]
