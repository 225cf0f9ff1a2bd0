"""Language identification and toxicity: held-out accuracy and odd rows. All texts are made up."""

import random

from cairn.llm import language, toxicity

ODD = "doc_id bigint, text string, score string, toxicity int"


def test_languages_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in found.where("held_out").join(truth, "doc_id").collect()]
    assert len(right) > 100 and sum(right) / len(right) > 0.98
    assert found.where("score < 0 or score > 1").count() == 0


def test_language_of_odd_rows(spark):
    known = [(i, t, lang) for i in range(4) for t, lang in (("the cat and the dog", "en"), ("der Hund und die Katze", "de"))]
    known = [(i, t, lang) for i, (_, t, lang) in enumerate(known)] + [(90, None, "en"), (91, "x", None)]
    model = language.learn_languages(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    rows = [(1, "the dog", "a", 1), (1, "the dog", "a", 1), (2, None, None, 1), (3, "12 34 !", "a", 1), (4, "", "a", 1), (None, "die Katze " * 50_000, "a", 1), (6, "Ж 1", "a", 1)]
    found = language.identify_languages(spark.createDataFrame(rows, ODD), model).collect()
    assert [r.lang_pred for r in found[:6]] == ["en", "en", "und", "und", "und", "de"]
    assert found[6].lang_pred in ("en", "de") and 0 <= found[6].score <= 1
    broken = spark.sql("select 1L as doc_id, cast(X'31FF' as string) as text union all select 2L, cast(X'FFD096' as string)")
    assert [r.lang_pred == "und" for r in language.identify_languages(broken, model).orderBy("doc_id").collect()] == [True, False]
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert {r.lang_pred for r in language.identify_languages(spark.createDataFrame(rows, ODD), language.learn_languages(empty)).collect()} == {"und"}
    assert language.identify_languages(spark.createDataFrame([], ODD), model).count() == 0


def test_filter_returns_every_language_of_an_ngram():
    import numpy as np

    model = language.LanguageFilter([f"l{i:02}" for i in range(70)])
    model.add(np.array([5, 5, 9], np.uint64), np.array([1, 69, 3]))
    masks = model.masks(np.array([5, 9], np.uint64))
    assert masks.tolist() == [[1 << 1, 1 << 5], [1 << 3, 0]]


def test_toxicity_of_held_out_documents(spark, sf001):
    found = toxicity.document_toxicity(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.94
    assert all(r.predicted == (r.score >= 0.5) for r in rows)


def test_grammar_weighs_clauses(spark):
    dice = random.Random(3)
    filler = lambda: " ".join("".join(dice.choices("aeioubdgklmnprst", k=6)) for _ in range(8))
    plain = [filler() for _ in range(60)]
    rude = [f"{filler()} a blockhead {filler()}" for _ in range(30)]
    quoted = [f"{filler()} said {filler()} a blockhead {filler()}" for _ in range(3)]
    rows = [(t, 0) for t in plain + quoted] + [(t, 1) for t in rude]
    labelled = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(rows)], "doc_id bigint, text string, toxic int")
    grammar = toxicity.learn_grammar(labelled)
    odd = [(1, "what a blockhead", "x", 1), (2, "they said: what. He said he is a blockhead", "x", 1), (3, None, "x", 1), (4, "", "x", 1), (1, "what a blockhead", "x", 1), (5, "the road " * 50_000, "x", 1)]
    found = [r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame(odd, ODD), grammar).collect()]
    assert found[0] == found[4] > 0.5 > found[1] and found[2] == found[3] == found[5] < 0.5
    nothing = toxicity.learn_grammar(labelled.where("toxic = 0"))
    assert toxicity.score_toxicity(spark.createDataFrame(odd, ODD), nothing).where("toxicity >= 0.5").count() == 0
    assert toxicity.score_toxicity(spark.createDataFrame([], ODD), grammar).count() == 0
