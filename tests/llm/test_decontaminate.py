"""Benchmark passages: the index against a plain search, and odd rows."""

import hashlib
import re

from cairn.llm.decontaminate import benchmark_overlap, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id bigint, text string, extra string, items string"
ITEMS = "item_id bigint, text string, doc_id bigint"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, window):
    """Every window compared at every place."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    out = {}
    for doc, text in documents:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit |= {*range(i, i + size)}
                    found |= own
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def found_by(spark, documents, items, **how):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in documents], DOCUMENTS)
    rows = find_passages(docs, spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS), **how).collect()
    return rows, {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows}


def test_small_rows_match_a_plain_search(spark):
    items = [(1, "a b c d e"), (2, "c D, e!"), (3, "é É"), (4, ""), (5, None), (10, "b b"), (11, "b b")]
    documents = [
        (1, "x a b c d e a b c"), (2, None), (3, ""), (4, "É é É"), (5, "b b b b B"), (6, "a b"), (7, "c\nd-e" * 300), (8, "..."), (9, "a b c d"), (10, "e a b c d e"),
    ]
    for how in ({}, {"block_bytes": 4}):
        rows, found = found_by(spark, documents + documents[:2] + [(1, "other a b c")], items, window=3, **how)
        assert len(rows) == len(documents) + 3 and sum(r.doc_id == 1 and r.n_words == 9 for r in rows) == 2
        _, found = found_by(spark, documents, items, window=3, **how)
        assert found == plain_search(documents, items, 3)


def test_spans_cover_the_passage(spark):
    rows, _ = found_by(spark, [(1, "Ünd so: one two, THREE four! end")], [(7, "one two three"), (8, "two three four")], window=3)
    span = rows[0].spans[0]
    assert "Ünd so: one two, THREE four! end"[span.start : span.end] == "one two, THREE four"
    assert (span.word, span.word_end) == (2, 6)


def test_empty_tables(spark):
    assert found_by(spark, [], [(1, "a b")])[0] == []
    assert found_by(spark, [(1, "a b")], [])[1] == {1: (2, 0, [])}


def test_documents_match_a_plain_search(spark, sf001):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(*columns).collect()]
    expected = plain_search(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 13)
    found = {r.doc_id: r for r in benchmark_overlap(spark, sf001).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items) for i, r in found.items()} == {i: (n, hit, len(own)) for i, (n, hit, own) in expected.items()}
    for i, r in found.items():
        n, hit, own = expected[i]
        assert r.items_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
    assert sum(r.contaminated for r in found.values()) > 0
