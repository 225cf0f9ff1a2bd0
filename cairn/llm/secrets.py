"""Finds secrets such as access keys and passwords, with a random forest against false positives.

Every long token with a digit, or all in capitals, is a candidate, and so is every value that a
credential's name assigns, however short and of whatever characters. Its length, the transitions between its
characters, how much of it the document's other words cover, its document's path and the
words before it are the features. A forest trained on labelled findings tells secrets from
identifiers, checksums and numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.sampling import labelled_sample
from cairn.llm.tokens import pieces, word_bytes
from cairn.session import durable

#: Bytes of a token, its least length, and how much text before it is looked at.
TOKEN_BYTES = ~word_bytes([*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"])
LEAST_LENGTH, CONTEXT = 12, 40
#: Labelled findings of either kind that the forest is trained on, about; its trees and their depth.
FINDINGS_PER_KIND, TREES, DEPTH = 10_000, 20, 6
#: Findings that are sent to all executors to mark documents; more are joined by a shuffle.
BROADCAST_FINDINGS = 1_000_000

#: Words of a lower-case text that stand alone.
WORD = re.compile(rb"(?<![\w+/-])[a-z]{3,}(?![\w+/-])")
NAMED = re.compile(r"(?i)(?:key|token|secret|passw(?:or)?d|pwd|auth|bearer|credentials?)\W{0,4}$")
#: A credential's name with = or : and its value, in quotes or up to white space; in lower case.
ASSIGNED = re.compile(
    rb"(?:key|token|secret|passw(?:or)?d|passphrase|pwd|auth|bearer|credentials?)[\"']?[ \t]{0,4}[=:]{1,2}>?[ \t]{0,4}"
    rb"(?:\"([^\"\n]+)\"|'([^'\n]+)'|[\"']?([^\s\"']\S*))"
)
#: What ends a value without quotes but belongs to the text around it.
CLOSING = b".,;:)]}>\"'`"
PASSWORD = re.compile(r"(?i)(?:passw(?:or)?d|passphrase|pwd)[\"']?\s{0,4}[=:]{1,2}>?[\s\"']{0,5}$")
#: Values that rather speak of others: variables, calls, placeholders, masks and single plain words.
REFERENCE = re.compile(r"^[$<{%*\[]|^[A-Za-z_][\w.]*[(\[]|^[A-Za-z][a-z]*$")
HARMLESS = re.compile(r"(?i)(?:sha\d*|md5|commit|checksum|digest|uuid|order|invoice|isbn|example|dummy)\W{0,4}$")
TEST_PATH = re.compile(r"(?i)test|example|sample|mock|fixture|\.lock|docs?/")
#: Forms that services give their keys: AWS, GitHub, Slack, Google, Stripe.
ISSUED = r"^(?:A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|[sr]k_live_[A-Za-z0-9]{16,})$"
FEATURES = ("length", "digits", "capitals", "transitions", "variety", "hexadecimal", "coverage", "named", "harmless", "test_path", "issued", "password", "reference")
CANDIDATE = "doc_id bigint, start bigint, end bigint, value string, before string, " + ", ".join(f"{x} double" for x in FEATURES)


def features_of(value: str, before: str, path: str, words: Counter[bytes]) -> tuple[float, ...]:
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in value]
    lower = value.lower().encode()
    runs, own = re.findall(rb"[a-z]{3,}", lower), Counter(WORD.findall(lower))
    return (
        len(value),
        kinds.count("d") / len(value),
        kinds.count("u") / len(value),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(value),
        len(set(value)) / min(len(value), 36),
        float(all(c in "0123456789abcdefABCDEF" for c in value)),
        sum(len(run) for run in runs if words[run] > own[run]) / len(value),
        float(bool(NAMED.search(before))),
        float(bool(HARMLESS.search(before))),
        float(bool(TEST_PATH.search(path))),
        float(bool(re.match(ISSUED, value))),
        float(bool(PASSWORD.search(before))),
        float(bool(REFERENCE.search(value))),
    )


def assigned_values(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The start and end bytes of the values that credentials' names assign, as rows."""
    raw, found = data.tobytes().lower(), []
    for first, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        for match in ASSIGNED.finditer(raw, first, end):
            start, stop = match.span(match.lastindex)
            if match.lastindex == 3:
                stop = start + len(match[3].rstrip(CLOSING))
            if stop > start:
                found.append((start, stop))
    return np.array(found, np.int64).reshape(-1, 2)


def find_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text, path -> the candidates with their features; places are code points."""
    names = [x.split()[0] for x in CANDIDATE.split(", ")]
    for batch in batches:
        for begin, _, data, offsets in pieces(batch.column(1)):
            inside = np.concatenate(([False], TOKEN_BYTES[data], [False]))
            edges = np.zeros(len(data) + 1, bool)
            edges[offsets] = True
            starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
            ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edges))
            digits = np.concatenate(([0], np.cumsum((data >= 48) & (data < 58))))
            capitals = np.concatenate(([0], np.cumsum((data >= 65) & (data < 91))))
            shout = (capitals[ends] - capitals[starts] == ends - starts) & (ends - starts >= 16)
            long = (ends - starts >= LEAST_LENGTH) & (shout | (digits[ends] > digits[starts]))
            tokens = np.stack((starts[long], ends[long]), axis=1)
            starts, ends = np.unique(np.concatenate((tokens, assigned_values(data, offsets))), axis=0).T
            docs = np.searchsorted(offsets, starts, "right") - 1
            rows, last, words, raw, characters = [], -1, Counter(), b"", None
            for doc, start, end in zip(docs.tolist(), starts.tolist(), ends.tolist(), strict=True):
                first = int(offsets[doc])
                if doc != last:
                    last, raw = doc, data[first : offsets[doc + 1]].tobytes()
                    words = Counter(WORD.findall(raw.lower()))
                    characters = np.concatenate(([0], np.cumsum((data[first : offsets[doc + 1]] & 0xC0) != 0x80)))
                value = raw[start - first : end - first].decode()
                before = raw[max(0, start - first - CONTEXT) : start - first].decode(errors="ignore")
                path = batch.column(2)[begin + doc].as_py() or ""
                place = (int(characters[start - first]), int(characters[end - first]))
                rows.append((batch.column(0)[begin + doc].as_py(), *place, value, before, *map(float, features_of(value, before, path, words))))
            if rows:
                yield pa.record_batch([pa.array(x) if i else pa.array(x, pa.int64()) for i, x in enumerate(zip(*rows, strict=True))], names=names)


def candidates(documents: DataFrame) -> DataFrame:
    """All candidates of documents (doc_id, text, path)."""
    text, path = F.make_valid_utf8("text"), F.make_valid_utf8(F.col("path").cast("string"))
    return documents.select(F.col("doc_id").cast("bigint"), text.alias("text"), path.alias("path")).mapInArrow(find_tokens, CANDIDATE)


def label_findings(found: DataFrame) -> DataFrame:
    """Labels findings that need no reviewer: keys in the form of their service, mixed values given a
    credential's name and passwords of more than letters are secrets (1); plain numbers, references and values
    of a harmless name are not (0). The others stay unlabelled."""
    mixed = (F.col("digits") < 1) & (F.col("transitions") > 0.2) & (F.col("coverage") < 0.3)
    password = (F.col("password") == 1) & F.col("value").rlike("[^A-Za-z]") & (F.col("coverage") < 0.3)
    secret = (F.col("issued") == 1) | ((F.col("reference") == 0) & (password | ((F.col("named") == 1) & mixed)))
    harmless = (F.col("digits") == 1) | (F.col("harmless") == 1) | (F.col("coverage") >= 0.6) | ~F.col("value").rlike("[0-9].*[0-9]")
    return found.withColumn("secret", F.when(secret, 1).when(harmless, 0))


def confirm(found: DataFrame, findings: DataFrame) -> DataFrame:
    """Adds to candidates the probability that they are secrets, learned from labelled findings.

    findings: the features, value and secret (1, 0, or null for not labelled). With labels of one
    kind only every candidate gets that label; without any, none is a secret.
    """
    known = labelled_sample(findings, "secret", "value", FINDINGS_PER_KIND).select("secret", *FEATURES)
    kinds = [row.secret for row in known.select("secret").distinct().collect()]
    if len(kinds) < 2:
        return found.withColumn("probability", F.lit(float(sum(kinds))))
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=1, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted"
    )
    scored = forest.fit(gather.transform(known)).transform(gather.transform(found))
    return scored.withColumn("probability", vector_to_array("_probability")[1]).select(*found.columns, "probability")


def find_secrets(documents: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """All secrets in whole texts.

    documents: doc_id, text, path; other columns are ignored. findings: labelled findings to learn from,
    by default those of these documents that need no reviewer. Returns doc_id, start, end (code
    points, exclusive end), value and probability (0.5 or more). Null and empty texts have none;
    repeated rows and values are found each time; an empty table gives an empty result. A key inside a
    longer value that is a secret too is a finding of its own. Bytes that are not UTF-8 count as replacement characters.
    """
    found = durable(candidates(documents))
    scored = confirm(found, label_findings(found) if findings is None else findings)
    return scored.where("probability >= 0.5").select("doc_id", "start", "end", "value", "probability")


def redact(documents: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replaces secrets (doc_id, start, end) in the texts; all columns and other rows stay as they are.

    Spans that overlap get one mark. Rows of one doc_id must have one text. A text's length in ``n_chars`` follows the change.
    Where a text with secrets holds bytes that are not UTF-8, they become replacement characters.
    """
    original = F.make_valid_utf8(documents["text"])
    spans = durable(secrets.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    own = spans.toDF("_doc_id", "_spans")
    count = own.agg(F.sum(F.size("_spans"))).first()[0] or 0
    own = F.broadcast(own) if count <= BROADCAST_FINDINGS else own

    def rest(done: Column, span: Column) -> Column:
        gap = F.substring(original, done["end"] + 1, span["start"] - done["end"])
        more = F.when(span["start"] < done["end"], done["text"]).otherwise(F.concat(done["text"], gap, F.lit(mark)))
        return F.struct(F.greatest(span["end"].cast("int"), done["end"]).alias("end"), more.alias("text"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    end = lambda done: F.concat(done["text"], F.substring(original, done["end"] + 1, F.length(original)))
    text = F.when(own["_spans"].isNull(), documents["text"]).otherwise(F.aggregate(own["_spans"], start, rest, end))
    changed = {"text": text}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed["n_chars"] = F.when(own["_spans"].isNull(), documents["n_chars"]).otherwise(F.length(text).cast(kind))
    return documents.join(own, documents["doc_id"] == own["_doc_id"], "left").select(*(changed.get(c, documents[c]).alias(c) for c in documents.columns))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of all documents: places, a digest of each value and its probability."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("path", F.col("source"))
    return find_secrets(documents).select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "probability")
