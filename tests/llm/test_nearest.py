"""Exact top-k search against comparing all pairs."""

import random

import pytest

import cairn.llm.nearest as nearest

SCHEMA = "vec_id bigint, vector array<bigint>, score string"


def brute_force(rows, queries, k):
    out = {}
    for query, q in queries:
        scores = [(-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != query]
        out[query] = [(i, -s) for s, i in sorted(scores)[:k]]
    return {q: own for q, own in out.items() if own}


def search(spark, rows, queries, **how):
    frame = lambda own: spark.createDataFrame([(i, v, "x") for i, v in own], SCHEMA)
    out = {}
    for r in sorted(nearest.top_products(frame(rows), frame(queries), **how).collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_random_vectors_with_ties_and_repeats(spark):
    dice = random.Random(5)
    rows = [(i, [dice.randint(-9, 9) for _ in range(4)]) for i in range(700)]
    rows += [(700 + i, rows[i % 3][1]) for i in range(200)]
    for how in ({}, {"block_queries": 10}):
        assert search(spark, rows, rows[::25], k=5, **how) == brute_force(rows, rows[::25], 5)


def test_clustered_vectors_in_a_deep_tree(spark):
    dice = random.Random(6)
    centres = [[dice.randint(-200, 200) for _ in range(8)] for _ in range(12)]
    rows = [(i, [c + dice.randint(-5, 5) for c in dice.choice(centres)]) for i in range(3000)]
    assert search(spark, rows, rows[::300], k=7) == brute_force(rows, rows[::300], 7)


def test_large_components_are_exact(spark):
    dice = random.Random(8)
    rows = [(i, [dice.randint(-9, 9) * 10 ** dice.choice((0, 3, 6)) for _ in range(3)]) for i in range(300)]
    rows += [(300, [40_000 * 256, 1, 2]), (301, [0, 2**55, 1]), (302, [0, 2**55, 2]), (303, [0, 2**55, 2])]
    queries = [rows[300], (1000, [0, 3, 1]), (1001, [5, 0, -7]), (1002, [1, 100, 3])]
    assert search(spark, rows[:301], queries, k=5) == brute_force(rows[:301], queries, 5)
    assert search(spark, rows, queries[1:], k=5) == brute_force(rows, queries[1:], 5)
    with pytest.raises(OverflowError):
        search(spark, [(1, [2**40]), (2, [2**40])], [(1, [2**40])], k=1)


def test_odd_rows(spark):
    good = [(1, [1, 2]), (2, [3]), (3, []), (1, [1, 2])]
    bad = [(4, None), (5, [1, None]), (None, [9, 9])]
    assert search(spark, good + bad, [(1, [1, 2]), (4, None)], k=5) == {1: [(2, 3), (3, 0)]}
    assert search(spark, [], [], k=5) == {} == search(spark, [(1, [1])], [(1, [1])], k=5)


def test_embeddings_match_brute_force(spark, sf001):
    vectors = nearest.quantised(spark.read.parquet(f"{sf001}/embeddings.parquet")).collect()
    rows = [(r.vec_id, r.vector) for r in vectors]
    found = {}
    for r in sorted(nearest.nearest_embeddings(spark, sf001).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == brute_force(rows, [r for r in rows if r[0] % 50 == 0], 5)
