"""Jobs over the search-engine logs (``search_lines``): typed load, time slots,
keyword counts and per-slot summaries written in month folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import search as ops
from cairn.plans.common import SQL_SEARCHES, materialize, output_dir
from cairn.sources import logs
from cairn.sources.sinks import write_partitioned_text
from cairn.sources.tables import read_table


def _searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.load_searches(read_table(spark, data_dir, "search_lines"), with_parts=True)


def load_searches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed searches written to ``<out>/searches``; malformed lines to ``<out>/rejected``."""
    out = output_dir(spark, out_dir, "load_searches")
    parsed = logs.parse_search_lines(read_table(spark, data_dir, "search_lines"))
    materialize(parsed.where(~F.col("ok")).select("log_file", "line_no", "line").distinct(), f"{out}/rejected")
    res = materialize(logs.typed_searches(parsed.where("ok")).drop("words").distinct(), f"{out}/searches")
    return res


def rejected_search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search load's quarantine: every distinct malformed line with its position."""
    return logs.rejected_searches(read_table(spark, data_dir, "search_lines"))


def assign_time_slots(spark: SparkSession, data_dir: str, slot_minutes: int = 30) -> DataFrame:
    slotted = ops.assign_time_slots(_searches(spark, data_dir), slot_minutes)
    return slotted.select("log_file", "line_no", "month", "hour", "slot_start", "keywords")


def keyword_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.keyword_count(_searches(spark, data_dir))


def search_slot_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        slot_minutes: int = 30) -> DataFrame:
    """Per (month, hour, slot): searches and top keyword. Also written as
    ``slot keyword<TAB>count`` lines (count = searches in the slot), one folder
    per month."""
    out = output_dir(spark, out_dir, "search_slot_summary")
    slotted = ops.assign_time_slots(_searches(spark, data_dir), slot_minutes)
    res = materialize(ops.slot_summary(slotted, ["month", "hour", "slot_start"]), f"{out}/table")
    line = F.concat(ops.slot_label(), F.lit(" "), F.col("top_keyword"), F.lit("\t"), F.col("n_searches"))
    write_partitioned_text(line, res, f"{out}/text", ["month"])
    return res.select("month", "hour", "slot_start", "top_keyword", "top_count", "n_searches")


def search_slot_summary_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot summary with hour-long slots."""
    return ops.slot_summary(_searches(spark, data_dir), ["month", "hour"]).select(
        "month", "hour", "top_keyword", "top_count", "n_searches"
    )


def search_sessions(spark: SparkSession, data_dir: str, idle_minutes: int = 30) -> DataFrame:
    """The searches of each client grouped into sessions split by inactivity, with
    the keywords of every session (``recent_search_lines``)."""
    searches = logs.load_searches(read_table(spark, data_dir, "recent_search_lines"))
    searches = searches.select("client", "ts", "log_file", "line_no", "words")
    return ops.session_keywords(ops.search_sessions(searches, idle_minutes))


def related_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every keyword, the ones most often searched together with it."""
    return ops.related_keywords(_searches(spark, data_dir), k)


LOAD_SEARCHES_SQL = f"""WITH {SQL_SEARCHES}
SELECT log_file, line_no, ts, client, keywords, len(words)::BIGINT AS n_keywords FROM searches"""

REJECTED_SEARCH_LINES_SQL = f"""WITH {SQL_SEARCHES}
SELECT log_file, line_no, line FROM (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM search_lines) d
WHERE NOT EXISTS (SELECT 1 FROM searches s WHERE s.log_file = d.log_file AND s.line_no = d.line_no)"""

ASSIGN_TIME_SLOTS_SQL = f"""WITH {SQL_SEARCHES}
SELECT log_file, line_no, month, hour, (floor(minute / 30) * 30)::BIGINT AS slot_start, keywords FROM searches"""

KEYWORD_COUNT_SQL = f"""WITH {SQL_SEARCHES},
  w AS (SELECT log_file, line_no, unnest(words) AS keyword FROM searches)
SELECT keyword, count(*)::BIGINT AS n, count(DISTINCT (log_file, line_no))::BIGINT AS n_searches
FROM w GROUP BY keyword"""


def _slot_summary_sql(slot: str, slot_cols: str) -> str:
    return f"""WITH {SQL_SEARCHES},
  s AS (SELECT *, {slot} AS slot_start FROM searches),
  n AS (SELECT {slot_cols}, count(*) AS n_searches FROM s GROUP BY ALL),
  k AS (SELECT {slot_cols}, unnest(words) AS keyword FROM s),
  c AS (SELECT {slot_cols}, keyword, count(*) AS cnt FROM k GROUP BY ALL),
  t AS (SELECT *, row_number() OVER (PARTITION BY {slot_cols} ORDER BY cnt DESC, keyword) AS r FROM c)
SELECT {slot_cols}, t.keyword AS top_keyword, t.cnt::BIGINT AS top_count, n.n_searches::BIGINT AS n_searches
FROM t JOIN n USING ({slot_cols}) WHERE r = 1"""


SEARCH_SLOT_SUMMARY_SQL = _slot_summary_sql("(floor(minute / 30) * 30)::BIGINT", "month, hour, slot_start")
SEARCH_SLOT_SUMMARY_HOURLY_SQL = _slot_summary_sql("0", "month, hour")

SEARCH_SESSIONS_SQL = f"""WITH {SQL_SEARCHES.replace('search_lines', 'recent_search_lines')},
  g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY client ORDER BY ts, log_file, line_no) <= INTERVAL 30 MINUTE AS goes_on
        FROM searches),
  n AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY client ORDER BY ts, log_file, line_no) AS s FROM g),
  t AS (SELECT client, s, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS n_searches FROM n GROUP BY ALL),
  w AS (SELECT client, s, unnest(words) AS keyword FROM n)
SELECT client, session_start, session_end, n_searches, keyword, count(*)::BIGINT AS n FROM w JOIN t USING (client, s) GROUP BY ALL"""

RELATED_KEYWORDS_SQL = f"""WITH {SQL_SEARCHES},
  w AS (SELECT DISTINCT log_file, line_no, unnest(words) AS keyword FROM searches),
  a AS (SELECT keyword, count(*) AS n FROM w GROUP BY keyword),
  p AS (SELECT x.keyword, y.keyword AS related, count(*)::BIGINT AS n_together
        FROM w x JOIN w y USING (log_file, line_no) WHERE x.keyword <> y.keyword GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY n_together DESC, related)::BIGINT AS rank FROM p)
SELECT keyword, rank, related, n_together, n_together / n AS share FROM r JOIN a USING (keyword) WHERE rank <= 5"""
