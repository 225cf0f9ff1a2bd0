"""The similarity join against comparing all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest

from cairn.llm.shingle_join import Similarity, allocate, link_similar, similar_documents

SCHEMA = "doc_id bigint, text string, node string, size int"


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    holders = {}
    for i, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(i)
    for i, own in sets.items():
        both = {}
        for s in own:
            for j in holders[s]:
                both[j] = both.get(j, 0) + (j > i)
        for j, k in both.items():
            if k and 100 * k >= percent * (len(own) + len(sets[j]) - k):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(own), root(i)) for i, own in sets.items()}


def edited_texts(seed):
    """Families of texts with up to a few words changed, added or removed, of very different lengths."""
    dice = random.Random(seed)
    word = lambda: "".join(dice.choices("abcdefghijklmnop", k=dice.choice((1, 3, 5))))
    rows, passage = [], [word() for _ in range(60)]
    for _ in range(45):
        base = [word() for _ in range(dice.choice((1, 2, 4, 8, 15, 30, 60, 150, 400)))]
        if dice.random() < 0.3:
            base += passage
        for _ in range(dice.choice((1, 2, 12))):
            text = list(base)
            for _ in range(dice.choice((0, 1, 2, 3, len(base) // 40))):
                at = dice.randrange(len(text) + 1)
                text[at : at + dice.choice((0, 1))] = [word()] if dice.random() < 0.8 else []
            rows.append(" ".join(text).title() if dice.random() < 0.2 else "  ".join(text))
    dice.shuffle(rows)
    return list(enumerate(rows, 5))


@pytest.mark.parametrize(("words", "percent", "deletions"), [(3, 90, None), (5, 80, None), (3, 80, 1), (2, 60, 1)])
def test_edited_texts_match_brute_force(spark, words, percent, deletions):
    rows = edited_texts(percent + words) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "Á b"), (1004, "á b"), (1005, "x y"), (1006, "X\ty")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows] + [(None, "x y", "x", 1), (1005, "x y", "x", 1)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(frame, words, percent, deletions).collect()}
    assert found == brute_force(rows, words, percent)


@pytest.mark.parametrize(("percent", "deletions", "block"), [(80, None, 2048), (60, 1, 4)])
def test_links_match_brute_force(spark, monkeypatch, percent, deletions, block):
    monkeypatch.setattr("cairn.llm.shingle_join.BLOCK", block)
    rows = [*edited_texts(7), (1000, "x y"), (1001, "X  y"), (1002, "")]
    sets = {i: frozenset(shingles(t, 3)) for i, t in rows}
    different = set(sets.values()) - {frozenset()}
    alike = lambda a, b: a != b and 100 * len(a & b) >= percent * len(a | b)
    expected = {i: sum(alike(own, other) for other in different) if own else 0 for i, own in sets.items()}
    found = link_similar(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA), 3, percent, deletions).collect()
    assert {r.doc_id: r.n_links for r in found} == expected and max(expected.values()) > 2
    for r in found:
        copies = sum(own == sets[r.doc_id] for own in sets.values()) if sets[r.doc_id] else 1
        assert (r.similar_id is None) == (r.n_links == 0 and copies == 1)
        if r.similar_id is not None:
            assert r.similar_id != r.doc_id
            assert sets[r.similar_id] == sets[r.doc_id] or alike(sets[r.similar_id], sets[r.doc_id])


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbourhoods_are_used_where_they_pay():
    few, many = (allocate(Similarity(5, 80), {100: n}) for n in (1000, 10**10))
    band = np.searchsorted(few.starts, 100, "right") - 1
    assert few.deletions[band] == 0 and many.deletions[band] == 1 and many.segments[band] < few.segments[band]


def test_documents_match_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark, sf001).collect()}
    assert found == brute_force(rows, 3, 90)
