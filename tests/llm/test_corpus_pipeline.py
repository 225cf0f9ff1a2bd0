"""The corpus pipeline: every stage's decisions take effect and clean documents stay."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_filter_and_keep_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        after = docs.count()
        assert (after == before if name == "secrets" else 0.5 * before < after < before), name
        assert docs.select("doc_id").distinct().count() == after
        before = after


def test_whole_run_and_odd_documents(spark, odd):
    made = corpus_pipeline.run(spark, odd)
    assert 0 < made.count() < spark.read.parquet(f"{odd}/documents.parquet").count()
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0, name
    clean = docs.where(F.lit(False)).union(spark.createDataFrame([(1, "some clean words", None, None, 16), (None, None, None, None, None)], docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, clean, odd).count() == 2, name


def test_columns_that_stages_add_themselves(spark, odd):
    # Ids that no label names.
    docs = spark.createDataFrame([(10**12 + i, f"some clean words {i} " * 9, "a", "en") for i in range(40)], "doc_id bigint, text string, source string, lang string")
    docs = docs.selectExpr("*", "7 as toxicity", "8 as Topic", "9 as tokens", "2 as probability", "5 as path", "6 as component_id")
    for name, stage in corpus_pipeline.STAGES[:1] + corpus_pipeline.STAGES[3:]:
        found = stage(spark, docs, odd)
        assert sorted(found.columns) == sorted(docs.columns), name
        rows = found.collect()
        assert rows and all((r.toxicity, r.Topic, r.tokens, r.path, r.component_id) == (7, 8, 9, 5, 6) for r in rows), name
    assert all(0 < r.probability <= 1 for r in rows)
