"""Finds personal data by fixed forms and by the contexts they stand in, with DataFrame functions only.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They are
the seeds: the words before them are lexical patterns, and every other identifier-like
token after the same words is a candidate. Patterns and candidates make a graph, scored in
turns: a pattern is as reliable as what it precedes, and a token as likely personal as the
patterns before it. Tokens of high-confidence patterns are reported as kind ``id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import durable

#: Each kind with its form. Possessive repeats and starts at the edge of a run find the same
#: leftmost matches as plain ones, in time proportional to the text.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text has if the form can match at all; quicker to look for.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}
#: An identifier-like token: personal data of any form, or up to 40 letters, digits and inner signs with a digit.
TOKEN = rf"(?:{FORMS['phone']}|{FORMS['email']}|[0-9](?:[ -]?[0-9]){{13,18}}+(?![0-9])|(?=[^\s\d]{{0,39}}\d)[A-Za-z0-9][A-Za-z0-9@+._/-]{{4,38}}[A-Za-z0-9](?![^\s.,;:!?)]))"
#: What stands before it: two words, or one that begins a line, and perhaps an opening sign.
WORDS = r"(?:(?<!\S)[^\s\d]{1,30}[ \t]+|(?<![^\n])[ \t]*)[^\s\d]{1,30}[ \t]+[<(\[\"']?"
#: Turns of scoring; different tokens that a pattern must precede, and how many of them must be personal data.
TURNS, LEAST_TOKENS, CONFIDENT = 3, 5, 0.8
SPANS = "array<struct<start:bigint,end:bigint,text:string>>"


def places(text: Column, form: str, found: Column) -> Column:
    """The start, end and text of the matches ``found`` of a form; what lies between them gives their places."""
    gaps = F.arrays_zip(F.split(text, form, -1).alias("gap"), found.alias("hit"))

    def add(done: Column, x: Column) -> Column:
        start = done["end"] + F.length(x["gap"])
        end = (start + F.coalesce(F.length(x["hit"]), F.lit(0))).cast("bigint")
        span = F.struct(start.cast("bigint").alias("start"), end.alias("end"), x["hit"].alias("text"))
        return F.struct(end.alias("end"), F.when(x["hit"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    nothing = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast(SPANS).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(gaps, nothing, add, lambda done: done["spans"])).otherwise(F.array().cast(SPANS))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid last digit."""
    value = lambda x, i: F.when(i % 2 == 0, x).when(x > 4, x * 2 - 9).otherwise(x * 2)
    figures = F.transform(F.split(F.reverse(number), ""), lambda x: F.coalesce(x.try_cast("int"), F.lit(0)))
    return F.aggregate(F.transform(figures, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda x: F.coalesce(F.regexp_replace(x, "^0+(?=.)", "").try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(digits(text)).between(14, 19) & passes_luhn(digits(text))
    return F.length(digits(text)).between(10, 15) if kind == "phone" else F.lit(True)


def spans_of(kind: str, order: int) -> Column:
    """The spans of a kind in the form in which those of all kinds are sorted."""
    return F.transform(kind, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def valid_places(kind: str, text: Column, found: Column) -> Column:
    return F.filter(places(text, FORMS[kind], found), lambda x: is_valid(kind, x["text"]))


def count_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def scan_forms(documents: DataFrame) -> DataFrame:
    """doc_id, the valid spans of each kind, and the tokens in context of every document."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    found = {kind: F.when(F.col("text").rlike(SIGNS[kind]), F.regexp_extract_all("text", F.lit(form), F.lit(0))).otherwise(none) for kind, form in FORMS.items()}
    found["context"] = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(WORDS + TOKEN), F.lit(0))).otherwise(none)
    rows = rows.withColumns({f"_{kind}": hits for kind, hits in found.items()})
    spans = [valid_places(kind, F.col("text"), F.col(f"_{kind}")).alias(kind) for kind in FORMS]
    return rows.select("doc_id", *spans, places(F.col("text"), WORDS + TOKEN, F.col("_context")).alias("context"))


def reliable_patterns(uses: DataFrame) -> DataFrame:
    """The patterns that precede personal data nearly always.

    uses: pattern, token, known (whether the token is personal data by its form). Each turn scores
    patterns by their tokens, then unknown tokens by their best pattern.
    """
    edges = durable(uses.groupBy("pattern", "token").agg(F.max("known").alias("known")))
    scores = edges.withColumn("score", F.col("known").cast("double"))
    for turn in range(TURNS):
        patterns = scores.groupBy("pattern").agg(F.count("*").alias("tokens"), F.avg("score").alias("confidence"))
        patterns = patterns.where((F.col("tokens") >= LEAST_TOKENS) & (F.col("confidence") >= CONFIDENT))
        if turn == TURNS - 1:
            return patterns.select("pattern", "confidence")
        induced = edges.where("not known").join(patterns, "pattern").groupBy("token").agg(F.max("confidence").alias("induced"))
        scores = durable(
            edges.join(induced, "token", "left").select(
                "pattern", "token", F.when(F.col("known"), 1.0).otherwise(F.coalesce("induced", F.lit(0.0))).alias("score")
            )
        )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Every document with its personal data.

    documents: doc_id, text; other columns are ignored. Returns per input row doc_id, base (spans
    found by form: start, order, kind, end, in code points with exclusive ends) and spans (the
    base and the spans found by context, of kind ``id``). Null and empty texts have none. Rows of
    one doc_id share what contexts find. Overlapping spans of different kinds all stay; a
    context span never overlaps one of the base.
    """
    rows = durable(scan_forms(documents))
    rows = rows.withColumn("base", F.sort_array(F.concat(*(spans_of(kind, order) for order, kind in enumerate(FORMS)))))
    uses = rows.where(F.size("context") > 0).select("doc_id", "base", F.explode("context").alias("use"))
    token = F.regexp_extract("use.text", rf"^{WORDS}({TOKEN})$", 1)
    start = F.col("use.end") - F.length(token)
    uses = uses.select(
        "doc_id",
        F.lower("use.text").alias("words"),
        token.alias("token"),
        start.alias("start"),
        F.col("use.end").alias("end"),
        F.exists("base", lambda x: (x["start"] < F.col("use.end")) & (x["end"] > start)).alias("known"),
    )
    uses = uses.withColumn("pattern", F.regexp_replace(F.expr("left(words, length(words) - length(token))"), r"\s+", " "))
    found = (
        uses.where("not known")
        .join(reliable_patterns(uses.select("pattern", "token", "known")), "pattern")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set(F.struct("start", F.lit(len(FORMS)).alias("order"), F.lit("id").alias("kind"), "end")).alias("found"))
    )
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", "base", F.when(F.col("found").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "found"))).alias("spans")
    )


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", *map(count_of, FORMS), F.sha2(as_text("base"), 256).alias("base_sha256"), as_text("spans").alias("spans"))
