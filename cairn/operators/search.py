"""Search-log analytics: time slots, keyword counts and per-slot summaries.

Searches are typed rows with integer ``month``, ``hour``, ``minute`` and the
keyword array ``words`` (see :func:`cairn.sources.logs.load_searches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordering import carry_forward, top_k_per_group, with_neighbour


def assign_time_slots(searches: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Keys each search by month, hour and slot start, pooling days and years.

    ``slot_minutes=30`` gives half-hour slots; ``60`` gives the hourly grouping.
    """
    start = (F.floor(F.col("minute") / slot_minutes) * slot_minutes).cast("bigint")
    return searches.withColumn("slot_start", start)


def keyword_count(searches: DataFrame) -> DataFrame:
    """Per keyword: occurrences (repeats in one search each count) and the
    number of searches containing it.

    Each search contributes its distinct keywords with their in-search counts,
    so one aggregation with a partial step gives both numbers.
    """
    per_search = searches.select(
        F.col("words"), F.explode(F.array_distinct("words")).alias("keyword")
    ).select("keyword", F.size(F.filter("words", lambda w: w == F.col("keyword"))).alias("occ"))
    return per_search.groupBy("keyword").agg(
        F.sum("occ").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_searches")
    )


def slot_summary(searches: DataFrame, slot_cols: list[str]) -> DataFrame:
    """Per slot: searches, and the keyword with most occurrences (ties to the
    smallest keyword) with its occurrence count.

    Keyword occurrences are counted per (slot, keyword) with a partial
    aggregation; the top keyword per slot then needs one row per keyword.
    """
    n_searches = searches.groupBy(*slot_cols).agg(F.count(F.lit(1)).alias("n_searches"))
    words = searches.select(*slot_cols, F.explode("words").alias("keyword"))
    counts = words.groupBy(*slot_cols, "keyword").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy(*slot_cols).agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("keyword"))).alias("t"))
    top = top.select(*slot_cols, F.col("t.keyword").alias("top_keyword"), (-F.col("t.neg")).alias("top_count"))
    return top.join(n_searches, slot_cols)


def slot_label():
    """Text label of a slot: month and start, e.g. ``03 14:30``."""
    return F.format_string("%02d %02d:%02d", F.col("month"), F.col("hour"), F.col("slot_start"))


def search_sessions(searches: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Adds ``session_start`` to searches: the time of the first search of its session.

    A client's session ends when the next search comes more than ``idle_minutes`` later.
    All searches are spread by client and time, so that a client who never pauses is
    worked on by many tasks; sessions cross from one to the next.
    """
    rows = with_neighbour(searches, ["client", "ts", "log_file", "line_no"], ["client", "ts"], "_before")
    pause = F.col("ts") - F.col("_before.ts") > F.make_dt_interval(mins=F.lit(idle_minutes))
    first = F.col("_before").isNull() | (F.col("_before.client") != F.col("client")) | pause
    rows = rows.withColumn("_start", F.when(first, F.col("ts")))
    return carry_forward(rows, "_start", "session_start").drop("_before", "_start")


def session_keywords(sessions: DataFrame) -> DataFrame:
    """Per session and keyword: the session's times and searches, and the keyword's
    occurrences in it (repeats in one search each count)."""
    session = ["client", "session_start"]
    totals = sessions.groupBy(*session).agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n_searches"))
    words = sessions.select(*session, F.explode("words").alias("keyword"))
    return words.groupBy(*session, "keyword").agg(F.count(F.lit(1)).alias("n")).join(totals, session) \
        .select("client", "session_start", "session_end", "n_searches", "keyword", "n")


def related_keywords(searches: DataFrame, k: int = 5) -> DataFrame:
    """Per keyword, the ``k`` keywords that most searches hold together with it, ties
    to the smaller one, and the share of the keyword's searches that do.

    Pairs are counted in each task before they are shuffled, and each task passes on
    its ``k`` best partners of a keyword only once the counts are complete.
    """
    words = searches.select(F.array_distinct("words").alias("words")).select(F.explode("words").alias("keyword"), "words")
    alone = words.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_searches"))
    pairs = words.select("keyword", F.explode("words").alias("related")).where("keyword <> related")
    together = pairs.groupBy("keyword", "related").agg(F.count(F.lit(1)).alias("n_together"))
    best = top_k_per_group(together, ["keyword"], [F.desc("n_together"), "related"], k)
    return best.join(alone, "keyword") \
        .select("keyword", "rank", "related", "n_together", (F.col("n_together") / F.col("n_searches")).alias("share"))
