"""Mixes sources to target weights by iterative proportional fitting, with DataFrame functions only.

Documents are summed to cells of source, language and topic. The cells' token weights are
raked: scaled to the target share of each source, then of each language, then of each
topic, again and again until all three hold. Documents are then sampled by the calibrated
probability of their cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.sampling import uniform
from cairn.session import durable

MARGINS = ("source", "lang", "topic")
#: Topics by telling words, the first that matches; a caller with topics of its own passes a column instead.
TOPICS = {
    "credentials": r"(?i)\b(?:password|token|api[_ ]?key|secret)\b",
    "licensing": r"(?i)\b(?:licensed?|copyright)\b",
    "contact": r"@[a-z0-9-]+\.[a-z]|\+[0-9]",
}
#: Target shares are today's shares to this power, scaled to 1: below 1, small sources gain weight.
TEMPERATURE = 0.85
#: The share of all tokens that a sample has by default. The larger it is, the less room there is to balance.
KEEP = 0.5
#: Rounds of raking before a check, checks at most, and the largest distance from a target share allowed.
ROUNDS, CHECKS, TOLERANCE = 5, 8, 0.001
#: Cells that are sent to all executors; more are joined by a shuffle, which Spark splits where values are common.
BROADCAST_CELLS = 500_000


def topic_of(text: Column) -> Column:
    topic = F.lit("general")
    for name, words in reversed(TOPICS.items()):
        topic = F.when(text.rlike(words), name).otherwise(topic)
    return topic


def tempered_targets(cells: DataFrame, margin: str, temperature: float = TEMPERATURE) -> DataFrame:
    """The target share of every value of a margin: columns value and target."""
    powers = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temperature)).alias("power"))
    total = powers.agg(F.sum("power")).first()[0]
    return powers.select("value", (F.col("power") / F.lit(total)).alias("target"))


def common_factor(values: DataFrame, total: float) -> float:
    """The factor f for which the sum of min(room, f * target) over all rows is ``total``.

    Each turn finds more of the rows that have too little room, so it ends when no new ones come up.
    """
    factor = 0.0
    while True:
        short = F.col("target") * F.lit(factor) >= F.col("room")
        full, rest = values.where("target > 0").agg(F.sum(F.when(short, F.col("room"))), F.sum(F.when(~short, F.col("target")))).first()
        found = (total - (full or 0)) / rest if rest else factor
        if found <= factor * (1 + 1e-9):
            return factor
        factor = found


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float | None = None) -> DataFrame:
    """Adds to each cell the weight it gets when every margin meets its targets.

    cells: the margins and tokens (above 0), a row per combination that occurs; targets: value and
    target of each margin. Values without a target get no weight. Without ``keep`` weights are shares
    of 1. With it they are tokens, ``keep`` of all in sum, and no cell gets more than it has: values and
    cells that are too scarce for their share are taken whole, and the others make up for them. Where
    targets contradict each other raking ends after ``CHECKS`` turns; the last margin then holds.
    """
    rows, total = cells.withColumn("weight", F.col("tokens").cast("double")), 1.0
    if keep is not None:
        total = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for margin, target in targets.items():
        target = target.select(F.col("value").alias("_value"), F.col("target").cast("double").alias("target"))
        if keep is not None:
            room = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("room"))
            target = durable(room.join(target, F.col(margin).eqNullSafe(F.col("_value"))).select("_value", "target", "room"))
            target = target.withColumn("target", F.least("room", F.col("target") * F.lit(common_factor(target, total))))
        target = target.select("_value", F.col("target").alias(f"_{margin}"))
        rows = rows.join(target, F.col(margin).eqNullSafe(F.col("_value")), "left").drop("_value")
    rows = durable(rows.fillna(0.0, [f"_{margin}" for margin in targets]))
    for _ in range(CHECKS):
        for _ in range(ROUNDS):
            for margin in targets:
                rows = scale_to_target(rows, margin, keep is not None)
        rows = durable(rows)
        reached = F.sum("weight" if keep is None else F.least("weight", "tokens"))
        gaps = [rows.groupBy(m).agg(F.abs(reached - F.first(f"_{m}")).alias("gap")).select("gap") for m in targets]
        if (reduce(DataFrame.union, gaps).agg(F.max("gap")).first()[0] or 0) <= TOLERANCE * total:
            break
    rows = rows if keep is None else rows.withColumn("weight", F.least("weight", "tokens"))
    return rows.drop(*(f"_{margin}" for margin in targets))


def scale_to_target(rows: DataFrame, margin: str, bounded: bool) -> DataFrame:
    """Scales the weights of each value of a margin to its target, where ``bounded`` counting no cell for
    more than its tokens. Weights beyond that stay, so that a cell can come back below its bound."""
    value = Window.partitionBy(margin)
    if not bounded:
        total = F.sum("weight").over(value)
        return rows.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"_{margin}") / total).otherwise(0.0))
    # If the cells after one in this order are full, it and those before it share what is left of the target.
    # The right number of full cells is the one that gives the largest factor.
    until = value.orderBy(F.col("weight") / F.col("tokens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col(f"_{margin}") - (F.sum("tokens").over(value) - F.sum("tokens").over(until))
    weight = F.sum("weight").over(until)
    rows = rows.withColumn("_factor", F.when(weight > 0, left / weight))
    return rows.withColumn("weight", F.col("weight") * F.coalesce(F.max("_factor").over(value), F.lit(0.0))).drop("_factor")


def mix_sources(documents: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0, keep: float | None = None) -> DataFrame:
    """Adds topic, tokens, probability and sampled to every document.

    documents: doc_id, text, source, lang; other columns stay, but for earlier ones of the added
    names. targets: for source, lang and topic a table of value and target share; by
    default tempered shares. keep: the share of all tokens that the sample has, as expected; by default
    ``KEEP``. Sources, languages, topics and cells with fewer tokens than their share of it are taken
    whole, and the others fill the sample in proportion to their targets, so that a scarce one never
    makes the sample smaller. Only if ``targets`` are given without ``keep`` the sample is as
    small as they need to hold exactly: the scarcest cell is then taken whole.
    ``sampled`` is decided by a hash of doc_id and ``seed``, so reruns agree.

    A null source or language is a value of its own. Documents without tokens (null, empty or
    blank texts) have probability 0. Rows of one doc_id are sampled together; a null doc_id
    counts as one id. An empty table stays empty.
    """
    keep = KEEP if keep is None and not targets else keep
    rows = documents.drop("topic", "tokens", "probability", "sampled")
    text = F.coalesce("text", F.lit(""))
    rows = rows.withColumns({"topic": topic_of(text), "tokens": F.regexp_count(text, F.lit(r"\S++")).cast("bigint")})
    cells = durable(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    raked = rake(cells, {m: (targets or {}).get(m) or tempered_targets(cells, m) for m in MARGINS}, keep)
    factors = raked.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), (F.col("weight") / F.col("tokens")).alias("_factor"))
    count, most = factors.agg(F.count("*"), F.max("_factor")).first()
    most = (most or 1.0) if keep is None else 1.0
    # The join goes by few values, some of them very common: it must not gather documents by them.
    factors = F.broadcast(factors) if count <= BROADCAST_CELLS else factors
    same = reduce(Column.__and__, (rows[m].eqNullSafe(factors[f"_{m}"]) for m in MARGINS))
    share = F.when(rows["tokens"] > 0, F.coalesce(factors["_factor"] / F.lit(most), F.lit(0.0))).otherwise(0.0)
    rows = rows.join(factors, same, "left").select(*(rows[c] for c in rows.columns), share.alias("probability"))
    return rows.withColumn("sampled", uniform(F.col("doc_id"), seed) < F.col("probability"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its calibrated probability and whether it is in the sample."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "sampled"
    )
