"""Finds known licence texts by canonical digests, with DataFrame functions only.

A text's canonical form has no case, punctuation, copyright lines or spelling variants, so
that all renderings of a licence share one digest. Documents that hold a licence's first words anywhere are
brought into that form once, line by line. Where a line begins with those words, as much of the document
as the licence is long is digested and hash-joined with the digests of known licences.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.license_digests import DIGESTS

#: Spellings that licence texts use for the same word, as patterns over the canonical form.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub ?licen[cs]e": "sublicense",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "acknowledgement": "acknowledgment",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    r"neither the name of(?: \S+){1,12}? nor": "neither the name of the copyright holder nor",
}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)(?=.*\d{4})[^\n]*$|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$"

#: The first words of a text, which tell where it may begin; a shorter text has fewer.
HEAD_WORDS = 4
GAP = r"[^\p{L}\p{N}]++"

#: Short notices, as they stand alone in a file, by licence identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}

#: Full texts of short licences, by licence identifier.
MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
FULL_TEXTS = {"MIT": [MIT, MIT.removeprefix("MIT License")], "ISC": [ISC, ISC.removeprefix("ISC License")]}


def has_notice(text: Column) -> Column:
    return text.contains("copyright") | text.contains("(c)") | text.contains("©") | text.contains("rights")


def marked_words(text: Column) -> Column:
    """The words of a lower-case text without punctuation and copyright lines, with a line break between two where the
    text has one or more, else a blank."""
    text = F.when(has_notice(text), F.regexp_replace(text, COPYRIGHT_LINE, " ")).otherwise(text)
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]*+\n[^\p{L}\p{N}]*+", "\n")
    return F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", " "), F.lit(" \n"))


def usual_spelling(words: Column) -> Column:
    """One spelling for words that licence texts write in several ways."""
    for variant, word in EQUIVALENT_SPELLINGS.items():
        words = F.regexp_replace(words, rf"\b{variant}\b".replace(" ", r"[\x20\n]"), word)
    return words


def first_words(words: Column, count: int = HEAD_WORDS) -> Column:
    return F.regexp_extract(words, rf"^\S+(?: \S+){{0,{count - 1}}}", 0)


def known_licenses(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """license_id, digest, length and head (the first words) of the canonical forms of licence texts, by default
    of the built-in ones."""
    builtin = texts is None
    if builtin:
        texts = {name: NOTICES.get(name, []) + FULL_TEXTS.get(name, []) for name in {**NOTICES, **FULL_TEXTS}}
    rows = spark.createDataFrame([(name, text) for name, own in texts.items() for text in own], "license_id string, text string")
    words = F.translate(usual_spelling(marked_words(F.lower("text"))), "\n", " ")
    known = rows.select("license_id", F.sha2(words, 256).alias("digest"), F.length(words).alias("length"), first_words(words).alias("head"))
    known = known.where("length > 0")
    return known.union(spark.createDataFrame([(name, own, length, head) for name, head, length, own in DIGESTS], known.schema)) if builtin else known


def find_texts(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """doc_id, whole and license_id of the licence texts in documents, from the start of a line to the end of one."""
    known = licenses.groupBy("digest", "length", "head").agg(F.min("license_id").alias("license_id"))
    heads = sorted((row["head"], row["length"]) for row in known.groupBy("head").agg(F.max("length").alias("length")).collect())
    starts = "|".join(head for head, _ in heads).replace(" ", "[ \n]") or "(?!)"
    # In the text as written, a head's words may have another spelling.
    written = "|".join(head for head, _ in heads)
    for variant, word in EQUIVALENT_SPELLINGS.items():
        written = re.sub(rf"\b{word}\b", lambda _, both=f"(?:{word}|{variant})": both, written)
    written = written.replace(" ?", f"(?:{GAP})?").replace(" ", GAP) or "(?!)"
    rows = documents.select("doc_id", F.lower("text").alias("text")).where(F.col("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{written})"))
    rows = rows.select("doc_id", usual_spelling(marked_words(F.col("text"))).alias("words"))
    rows = rows.select("doc_id", F.split("words", rf"(?<![^\n])(?=(?:{starts})\b)", -1).alias("parts"))
    rows = rows.select("doc_id", "parts", F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("at"))
    # Every part but the first begins with a head, so the longest text has no more parts than this.
    most = max((length for _, length in heads), default=0) // min((len(head) for head, _ in heads), default=1) + 2
    rest, last = F.array_join(F.slice("parts", F.col("at"), most), ""), F.col("at") + most > F.size("parts")
    rows = rows.select("doc_id", "at", rest.alias("rest"), last.alias("last"))
    begin = F.translate(F.substring("rest", 1, 400), "\n", " ")
    counts = sorted({len(head.split()) for head, _ in heads}) or [HEAD_WORDS]
    rows = rows.withColumn("head", F.explode(F.array_distinct(F.array(*[first_words(begin, n) for n in counts]))))
    own = F.translate(F.expr("left(rest, length)"), "\n", " ")
    return (
        rows.join(known, "head")
        .where(F.expr("substring(rest, length + 1, 1) in ('', '\n')") & (F.sha2(own, 256) == F.col("digest")))
        .select("doc_id", ((F.col("at") == 1) & F.col("last") & (F.length("rest") == F.col("length"))).alias("whole"), "license_id")
    )


def scan_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Every document with the known licences whose entire text it is, or has as lines of its own.

    documents: doc_id, text; licenses: the columns of ``known_licenses``; other columns are ignored.
    Returns per input row doc_id, licenses (the sorted ids found) and whole_text, the licence
    that makes up the whole document, or null. Null, empty and unmatched texts have no
    licences. Rows of one doc_id, or of a null one, get the licences of them all. Of
    licences with one text the first id counts. No known licences, no findings.
    """
    found = (
        find_texts(documents, licenses)
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.sort_array(F.collect_set("license_id")).alias("licenses"), F.min(F.when(F.col("whole"), F.col("license_id"))).alias("whole_text"))
    )
    nothing = F.array().cast("array<string>")
    return documents.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", F.coalesce("licenses", nothing).alias("licenses"), "whole_text"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The known licences that each document states in full."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_licenses(spark))
