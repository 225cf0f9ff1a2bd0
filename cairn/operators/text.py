"""Corpus statistics: tokens with positions, word counts and character counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.text import DOC_WHITESPACE_RUN, tokens


def tokenize(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per token ``(key, position, token)``; tokens keep case and
    punctuation, and a whole document is split however long it is."""
    return docs.select(
        key, F.posexplode(tokens(text, DOC_WHITESPACE_RUN)).alias("position", "token")
    ).withColumn("position", F.col("position").cast("bigint"))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every token over all rows (repeated texts each count)."""
    words = docs.select(F.explode(tokens(text, DOC_WHITESPACE_RUN)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def letter_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Total code points other than U+0020 and the number of rows."""
    chars = F.length(F.replace(F.col(text), F.lit(" "), F.lit("")))
    return docs.agg(
        F.coalesce(F.sum(chars), F.lit(0)).cast("bigint").alias("n_chars"),
        F.count(F.lit(1)).alias("n_docs"),
    )
