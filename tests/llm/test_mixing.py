"""Raking: margins meet their targets, samples follow, odd rows have a defined place."""

from pyspark.sql import functions as F

from cairn.llm.mixing import document_mix, mix_sources

SCHEMA = "doc_id bigint, text string, source string, lang string, tokens string, _lang int"


def test_margins_meet_given_targets(spark):
    rows = [(i, "word " * (1 + i % 11) + ("password" if i % 7 == 0 else ""), "big" if i % 10 else "small", "en" if i % 3 else None, "x", 1) for i in range(6000)]
    odd = [(7000, None, "big", "en", "x", 1), (7001, "", "big", "en", "x", 1), (None, "a b", None, "en", "x", 1), (1, rows[1][1], "big", "en", "x", 1)]
    share = lambda values: spark.createDataFrame(values, "value string, target double")
    targets = {
        "source": share([("big", 0.5), ("small", 0.5)]),
        "lang": share([("en", 0.6), (None, 0.4)]),
        "topic": share([("general", 0.7), ("credentials", 0.3)]),
    }
    found = mix_sources(spark.createDataFrame(rows + odd, SCHEMA), targets).cache()
    weight = F.sum(F.col("tokens") * F.col("probability"))
    total = found.agg(weight).first()[0]
    for margin, expected in (("source", {"big": 0.5, "small": 0.5, None: 0}), ("lang", {"en": 0.6, None: 0.4}), ("topic", {"general": 0.7, "credentials": 0.3})):
        assert all(abs(r[1] / total - expected[r[0]]) < 0.002 for r in found.groupBy(margin).agg(weight).collect())
    assert found.agg(F.max("probability")).first()[0] == 1.0
    taken = found.where("sampled").agg(F.sum("tokens")).first()[0]
    assert abs(taken / total - 1) < 0.1
    odd = {r.doc_id: r.probability for r in found.where("doc_id >= 7000 or doc_id is null").collect()}
    assert odd == {7000: 0.0, 7001: 0.0, None: 0.0}
    assert found.where("doc_id = 1").select("probability", "sampled").distinct().count() == 1
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_are_sampled_to_tempered_shares(spark, sf001):
    found = document_mix(spark, sf001)
    today, expected = (found.groupBy("source").agg(F.sum(x).alias("n")) for x in (F.col("tokens"), F.col("tokens") * F.col("probability")))
    largest = lambda rows: max(r.n for r in rows) / sum(r.n for r in rows)
    assert largest(expected.collect()) < largest(today.collect())
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_a_tiny_source_does_not_shrink_the_sample(spark):
    rows = [(i, "word " * 50, "big" if i % 4 else "small", "en" if i % 3 else "de", "x", 1) for i in range(6000)]
    tiny = (7000, "word " * 20, "tiny", "en", "x", 1)
    kept = {}
    for name, own in (("without", rows), ("with", [*rows, tiny])):
        found = mix_sources(spark.createDataFrame(own, SCHEMA)).cache()
        kept[name] = found.agg(F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")).first()[0]
    assert abs(kept["without"] - 0.5) < 0.002 and abs(kept["with"] - 0.5) < 0.002
    assert found.where("doc_id = 7000").first().probability > 0.999
    share = {r.source: r.p for r in found.groupBy("source").agg(F.avg("probability").alias("p")).collect()}
    assert share["big"] < share["small"] < 1
