"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import cairn.llm.ranked_search as ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    bags = [(i, Counter(words(t))) for i, t in docs if i is not None]
    bags = [(i, bag) for i, bag in bags if bag]
    total = sum(sum(bag.values()) for _, bag in bags)
    df = Counter(w for _, bag in bags for w in bag)
    queries = {}
    for item, text in items:
        if item is not None:
            queries.setdefault(item, set()).update(words(text))
    out = []
    for item, own in queries.items():
        scores = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * len(bags) // total
            gain = lambda w: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m))
            scores.append((-sum(gain(w) for w in own if w in bag), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out)


def search(spark, docs, items, k=10):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, doc_id int")
    return sorted(tuple(r) for r in ranked_search.rank_documents(docs, items, k).collect())


def test_matches_scoring_all_documents(spark, monkeypatch):
    dice = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(300)]
    text = lambda n: " ".join(dice.choice(vocabulary[: dice.choice([5, 40, 300])]).upper() for _ in range(n))
    docs = [(i, text(dice.choice([1, 5, 30, 200]))) for i in range(600)]
    docs += [(600 + i, docs[i % 2][1]) for i in range(60)] + docs[:3]
    items = [(i, text(12)) for i in range(40)]
    assert search(spark, docs, items) == brute_force(docs, items, 10)
    for name, value in (("SHARD_BYTES", 2000), ("BUNDLE_ITEMS", 7), ("BROADCAST_TERMS", 0), ("FILTER_BITS", 6)):
        monkeypatch.setattr(ranked_search, name, value)
    assert search(spark, docs, items, 3) == brute_force(docs, items, 3)


def test_odd_rows(spark):
    docs = [(1, "a b"), (2, None), (3, ""), (None, "a b"), (4, "-- !"), (5, "a, B; c"), (6, "c " * 30_000 + "b"), (7, "x" * 100_000)]
    items = [(1, "b x"), (1, "A"), (2, None), (None, "a"), (3, "unknown"), (4, "")]
    assert search(spark, docs, items) == brute_force(docs, items, 10)
    assert search(spark, [], items) == [] == search(spark, docs, []) == search(spark, [(1, None)], items)


def test_benchmark_items_match_brute_force(spark, tiny):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{tiny}/{name}.parquet").collect()]
    found = sorted(tuple(r) for r in ranked_search.benchmark_matches(spark, tiny).collect())
    assert found == brute_force(read("documents"), read("benchmark"), 10)
