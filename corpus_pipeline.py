"""Turns raw documents into a training corpus, in five stages.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark passages go, secrets are blacked out, and the rest is sampled to balanced weights
of sources, languages and topics. Every stage takes (spark, docs, sf_dir) and returns the
columns of documents; the last adds the sampling probability. Stages are written to the shared checkpoint folder
and read again, so that a lost executor never costs more than one stage.

Rows with a null doc_id can't be told apart: they pass the stages that go by doc_id. Rows of one doc_id are
one document and stay or go together. Null and empty texts are clean, and go in the last stage, as they weigh nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import decontaminate, mixing, secrets, shingle_join, toxicity
from cairn.session import durable, work_dir

#: Ids that are sent to all executors to filter documents; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids``."""
    ids = durable(ids.select(F.col("doc_id").alias("_gone")))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.join(ids, docs["doc_id"] == ids["_gone"], "left_anti")


def free_name(docs: DataFrame, name: str) -> str:
    """A name that no column has, as it is longer than all of theirs."""
    return "_" * max(map(len, docs.columns)) + name


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score 0.5 or more. A column toxicity of the input stays as it is."""
    grammar = toxicity.learn_grammar(toxicity.labelled_documents(spark, docs, sf_dir))
    name = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, grammar, name).where(F.col(name) < 0.5).drop(name)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of the smallest doc_id of each group with a similarity of 0.8 in five-word runs."""
    found = shingle_join.link_similar(docs, words=5, percent=80, count_links=False)
    return without(docs, found.where("doc_id <> component_id"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages are a twentieth of the words or more."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.where(decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words"))))


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; every document stays."""
    return secrets.redact(docs, secrets.find_secrets(docs.withColumn("path", F.col("source"))))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents by source, language and topic. Their probability replaces an earlier column of that name."""
    hidden = {c: free_name(docs, c) for c in docs.columns if c.lower() in ("topic", "tokens", "sampled")}
    sample = mixing.mix_sources(docs.withColumnsRenamed(hidden)).where("sampled")
    return sample.select(*(F.col(hidden.get(c, c)).alias(c) for c in docs.columns if c.lower() != "probability"), "probability")


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", black_out_secrets),
    ("source weights", balance_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the training corpus."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
