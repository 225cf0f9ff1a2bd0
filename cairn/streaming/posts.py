"""Jobs over the stream of short posts (``post_stream``): exactly-once ingest,
hashtag extraction, hashtag totals and trending tags in tumbling and sliding
windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import hashtags_with_position
from cairn.operators.ordering import top_k, top_k_per_group
from cairn.plans.common import output_dir
from cairn.sources.tables import read_table, stream_table
from cairn.streaming.ordered import new_rows, read_progress, write_progress
from cairn.streaming.runner import BatchTables, run_batches
from cairn.streaming.windows import WindowedJob

POST_COLUMNS = ["arrival_seq", "ts", "author", "value"]
INGEST_SCHEMA = "arrival_seq bigint, ts timestamp, author string, value string"
TAG_SCHEMA = "arrival_seq bigint, ts timestamp, position bigint, tag string"


def hashtag_rows(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``(arrival_seq, ts, position, tag)``."""
    tags = posts.select("arrival_seq", "ts", F.explode(hashtags_with_position("value")).alias("h"))
    return tags.select("arrival_seq", "ts", "h.position", "h.tag")


def _stateless(spark: SparkSession, data_dir: str, out: str, transform, schema: str,
               max_files_per_trigger: int | None, continuous: bool = False) -> DataFrame:
    tables = BatchTables(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = read_progress(tables, batch_id)
        rows = new_rows(batch, tables, batch_id, prev[0]).persist()
        tables.write("rows", batch_id, transform(rows))
        write_progress(tables, batch_id, rows, prev)
        rows.unpersist()

    run_batches(stream_table(spark, data_dir, "post_stream", max_files_per_trigger), handle, f"{out}/_checkpoint",
                once=not continuous)
    return tables.all("rows", schema)


def ingest_post_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """Ingests the post stream into ``<out>/rows``, each arrival once, late
    rows included; a stopped job resumes from its checkpoint without loss or
    duplicates."""
    out = output_dir(spark, out_dir, "ingest_post_stream")
    return _stateless(spark, data_dir, out, lambda rows: rows.select(*POST_COLUMNS), INGEST_SCHEMA,
                      max_files_per_trigger, continuous)


def extract_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """Streams one row per hashtag occurrence (late posts kept) into ``<out>/rows``."""
    out = output_dir(spark, out_dir, "extract_hashtags")
    return _stateless(spark, data_dir, out, hashtag_rows, TAG_SCHEMA, max_files_per_trigger, continuous)


def _all_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_stream").distinct()


def tag_totals(posts: DataFrame) -> DataFrame:
    return hashtag_rows(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag over the whole stream, late rows included."""
    return tag_totals(_all_posts(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    totals = tag_totals(_all_posts(spark, data_dir))
    return top_k(totals, [F.col("n").desc(), F.col("tag").asc()], k).select("rank", "tag", "n")


COUNT_STATE = "window_start timestamp, window_end timestamp, tag string, n bigint"
TREND_SCHEMA = "window_start timestamp, window_end timestamp, rank bigint, tag string, n bigint"


def _tag_partials(length: str, slide: str | None):
    """Partial tag counts per window of the on-time rows of a batch.

    For sliding windows, rows are first counted per (slide-long bucket, tag):
    every row of a bucket belongs to the same windows, so each bucket count is
    copied into the ``length / slide`` windows instead of each row.
    """
    def partials(rows: DataFrame) -> DataFrame:
        tags = hashtag_rows(rows)
        if slide:
            buckets = tags.groupBy(F.window("ts", slide).alias("b"), "tag").agg(F.count(F.lit(1)).alias("n"))
            per = buckets.groupBy(F.window(F.col("b.start"), length, slide).alias("w"), "tag") \
                .agg(F.sum("n").alias("n"))
        else:
            per = tags.groupBy(F.window("ts", length).alias("w"), "tag").agg(F.count(F.lit(1)).alias("n"))
        return per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n")
    return partials


def _emit_counts(windows: DataFrame, batch_id: int, tables, commit: bool) -> DataFrame:
    return windows.select("window_start", "window_end", "tag", "n")


def _emit_top10(windows: DataFrame, batch_id: int, tables, commit: bool) -> DataFrame:
    ranked = top_k_per_group(windows, ["window_start", "window_end"], [F.col("n").desc(), F.col("tag").asc()], 10)
    return ranked.select("window_start", "window_end", "rank", "tag", "n")


def _windowed(spark: SparkSession, data_dir: str, out: str, length: str, slide: str | None, emit, schema: str,
              max_files_per_trigger: int | None, continuous: bool) -> DataFrame:
    job = WindowedJob(spark, out, ["tag"], ["n"], COUNT_STATE, _tag_partials(length, slide), emit, schema)
    return job.run(stream_table(spark, data_dir, "post_stream", max_files_per_trigger), continuous)


def hashtag_counts_sliding(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """Tag counts per 30-second window sliding by 3 seconds, each window
    emitted once closed (late rows, one hour behind, are dropped)."""
    out = output_dir(spark, out_dir, "hashtag_counts_sliding")
    return _windowed(spark, data_dir, out, "30 seconds", "3 seconds", _emit_counts, COUNT_STATE,
                     max_files_per_trigger, continuous)


def trending_tumbling(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """The ten most frequent tags of every one-second window."""
    out = output_dir(spark, out_dir, "trending_tumbling")
    return _windowed(spark, data_dir, out, "1 second", None, _emit_top10, TREND_SCHEMA, max_files_per_trigger,
                     continuous)


def trending_sliding(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """The ten most frequent tags of every 30-second window sliding by 3 seconds."""
    out = output_dir(spark, out_dir, "trending_sliding")
    return _windowed(spark, data_dir, out, "30 seconds", "3 seconds", _emit_top10, TREND_SCHEMA,
                     max_files_per_trigger, continuous)


RISE_STATE = "window_start timestamp, window_end timestamp, tag string, n bigint, n_before bigint"
RISE_SCHEMA = "window_start timestamp, rank bigint, tag string, n bigint, n_before bigint, rise double"
HOURS_BEFORE = 24


def _hour_partials(rows: DataFrame) -> DataFrame:
    """Tag counts per hour, each also added to the ``n_before`` of the 24 hours that follow, so that a
    window has its own past when it closes."""
    hours = hashtag_rows(rows).groupBy(F.window("ts", "1 hour").alias("w"), "tag").agg(F.count(F.lit(1)).alias("n"))
    shifted = hours.select("w", "tag", "n", F.explode(F.sequence(F.lit(0), F.lit(HOURS_BEFORE))).alias("later"))
    move = F.make_dt_interval(hours=F.col("later"))
    return shifted.groupBy((F.col("w.start") + move).alias("window_start"), (F.col("w.end") + move).alias("window_end"), "tag").agg(
        F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("n"),
        F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("n_before"),
    )


def _emit_rising(windows: DataFrame, batch_id: int, tables, commit: bool) -> DataFrame:
    # Rises are compared as whole 24ths.
    gain = HOURS_BEFORE * F.col("n") - F.col("n_before")
    rising = windows.where(F.col("n") > 0).withColumn("_gain", gain).where("_gain > 0")
    ranked = top_k_per_group(rising, ["window_start"], [F.desc("_gain"), F.col("tag").asc()], 10)
    return ranked.select("window_start", "rank", "tag", "n", "n_before", (F.col("_gain") / HOURS_BEFORE).alias("rise"))


def rising_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """The ten tags of every hour that rise most above their hourly average of the 24 hours
    before. State holds the counts of the last day; a window is emitted once it is closed."""
    out = output_dir(spark, out_dir, "rising_hashtags")
    job = WindowedJob(spark, out, ["tag"], ["n", "n_before"], RISE_STATE, _hour_partials, _emit_rising, RISE_SCHEMA)
    return job.run(stream_table(spark, data_dir, "post_stream", max_files_per_trigger), continuous)


# DuckDB statements of the results. A row is late when its ts is more than an hour
# before the largest ts of all earlier arrivals.
_POSTS_SQL = """_posts AS (SELECT DISTINCT ON (arrival_seq) arrival_seq, ts, author, value FROM post_stream),
  _tags AS (SELECT arrival_seq, ts, (k - 1)::BIGINT AS position, t[k] AS tag FROM (
      SELECT arrival_seq, ts, t, generate_subscripts(t, 1) AS k FROM (
        SELECT arrival_seq, ts, list_filter(regexp_split_to_array(value, '[ \\t\\r\\n]+'), lambda x: x <> '') AS t
        FROM _posts)) WHERE contains(t[k], '#')),
  _ontime AS (SELECT * FROM (
      SELECT *, max(ts) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM _posts) WHERE prior IS NULL OR ts >= prior - INTERVAL 1 HOUR),
  _ontags AS (SELECT * FROM _tags WHERE arrival_seq IN (SELECT arrival_seq FROM _ontime))"""

INGEST_POST_STREAM_SQL = f"WITH {_POSTS_SQL} SELECT arrival_seq, ts, author, value FROM _posts"
EXTRACT_HASHTAGS_SQL = f"WITH {_POSTS_SQL} SELECT arrival_seq, ts, position, tag FROM _tags"
HASHTAG_TOTALS_SQL = f"WITH {_POSTS_SQL} SELECT tag, count(*)::BIGINT AS n FROM _tags GROUP BY tag"
TOP_HASHTAGS_SQL = f"""WITH {_POSTS_SQL}, c AS (SELECT tag, count(*)::BIGINT AS n FROM _tags GROUP BY tag)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, tag)::BIGINT AS rank, tag, n FROM c) WHERE rank <= 10"""


def _window_counts_sql(length_s: int, slide_s: int) -> str:
    per = length_s // slide_s
    return f"""WITH {_POSTS_SQL},
  w AS (SELECT make_timestamp(((epoch_us(ts) // {slide_s * 1_000_000}) - i) * {slide_s * 1_000_000}) AS window_start, tag
        FROM _ontags, range(0, {per}) r(i)),
  c AS (SELECT window_start, window_start + INTERVAL {length_s} SECOND AS window_end, tag, count(*)::BIGINT AS n
        FROM w GROUP BY window_start, tag)"""


HASHTAG_COUNTS_SLIDING_SQL = _window_counts_sql(30, 3) + " SELECT * FROM c"


def _trending_sql(length_s: int, slide_s: int) -> str:
    return _window_counts_sql(length_s, slide_s) + """
SELECT window_start, window_end, rank, tag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag)::BIGINT AS rank FROM c)
WHERE rank <= 10"""


TRENDING_TUMBLING_SQL = _trending_sql(1, 1)
TRENDING_SLIDING_SQL = _trending_sql(30, 3)

RISING_HASHTAGS_SQL = f"""WITH {_POSTS_SQL},
  h AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, tag, count(*)::BIGINT AS n FROM _ontags GROUP BY ALL),
  b AS (SELECT x.window_start, x.tag, x.n, coalesce(sum(y.n), 0)::BIGINT AS n_before
        FROM h x LEFT JOIN h y ON x.tag = y.tag AND y.window_start < x.window_start
                              AND y.window_start >= x.window_start - INTERVAL 24 HOUR GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY 24 * n - n_before DESC, tag)::BIGINT AS rank
        FROM b WHERE 24 * n > n_before)
SELECT window_start, rank, tag, n, n_before, (24 * n - n_before) / 24 AS rise FROM r WHERE rank <= 10"""
