"""Jobs over the stream of random points (``point_stream``, lines ``x y``):
typed points with a quarantine, the share inside the unit circle overall and
per five-second window, and its running exponential average."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.parse import finite_double
from cairn.functions.text import parse_once, split_fields
from cairn.operators.ordering import ordered_partitions
from cairn.plans.common import output_dir
from cairn.sources.tables import read_table, stream_table
from cairn.streaming.ordered import new_rows, read_progress, write_progress
from cairn.streaming.runner import BatchTables, run_batches
from cairn.streaming.windows import WindowedJob

POINT_SCHEMA = "arrival_seq bigint, ts timestamp, x double, y double"
REJECT_SCHEMA = "arrival_seq bigint, ts timestamp, source string, line string"


def _point_fields(f: Column) -> Column:
    x, y = finite_double(F.get(f, 0)), finite_double(F.get(f, 1))
    ok = (F.size(f) == 2) & (F.get(f, 0) != "") & x.isNotNull() & y.isNotNull()
    return F.struct(x.alias("x"), y.alias("y"), F.coalesce(ok, F.lit(False)).alias("ok"))


def parse_points(rows: DataFrame) -> DataFrame:
    """Adds ``x``, ``y`` and ``ok``: exactly two finite decimal numbers (the line is split once)."""
    return parse_once(rows, rows.columns, {"_f": split_fields("line")}, _point_fields)


def inside(scale: float = 4.0) -> list:
    """Aggregates: points, points with ``x² + y² < 1``, and ``scale`` times their share."""
    n_in = F.count_if(F.col("x") * F.col("x") + F.col("y") * F.col("y") < 1).cast("bigint")
    n = F.count(F.lit(1))
    return [n.alias("n_points"), n_in.alias("n_inside"), (F.lit(scale) * F.try_divide(n_in, n)).alias("ratio")]


def stream_points(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """Streams typed points into ``<out>/points`` and malformed lines into
    ``<out>/rejected``; late rows are kept. Resumes from its checkpoint."""
    out = output_dir(spark, out_dir, "stream_points")
    tables = BatchTables(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = read_progress(tables, batch_id)
        rows = parse_points(new_rows(batch, tables, batch_id, prev[0])).persist()
        tables.write("points", batch_id, rows.where("ok").select("arrival_seq", "ts", "x", "y"))
        tables.write("rejected", batch_id, rows.where(~F.col("ok")).select("arrival_seq", "ts", "source", "line"))
        write_progress(tables, batch_id, rows, prev)
        rows.unpersist()

    run_batches(stream_table(spark, data_dir, "point_stream", max_files_per_trigger), handle, f"{out}/_checkpoint",
                once=not continuous)
    return tables.all("points", POINT_SCHEMA)


def hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over every distinct arrival (late ones too): four times the share of
    well-formed points inside the unit circle."""
    rows = parse_points(read_table(spark, data_dir, "point_stream").distinct())
    return rows.where("ok").agg(*inside())


WINDOW_STATE = "window_start timestamp, window_end timestamp, n_points bigint, n_inside bigint"
RATIO_SCHEMA = "window_start timestamp, window_end timestamp, n_points bigint, n_inside bigint, ratio double"
SMOOTH_SCHEMA = "window_start timestamp, ratio double, smoothed double"


def _point_partials(rows: DataFrame) -> DataFrame:
    pts = parse_points(rows).where("ok")
    per = pts.groupBy(F.window("ts", "5 seconds").alias("w")).agg(*inside()[:2])
    return per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_points", "n_inside")


def _ratio(windows: DataFrame) -> DataFrame:
    return windows.select("window_start", "window_end", "n_points", "n_inside",
                          (4.0 * F.col("n_inside") / F.col("n_points")).alias("ratio"))


def windowed_hit_ratio(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """Per five-second window with a point: counts and four times the inside share."""
    out = output_dir(spark, out_dir, "windowed_hit_ratio")
    job = WindowedJob(spark, out, [], ["n_points", "n_inside"], WINDOW_STATE, _point_partials,
                      lambda w, b, t, c: _ratio(w), RATIO_SCHEMA)
    return job.run(stream_table(spark, data_dir, "point_stream", max_files_per_trigger), continuous)


# Inside a partition, windows older than this many weigh less than 2^-64 in the
# average, below double precision, so the frame of the in-partition fold is cut there.
SMOOTHING_FRAME = 64


def smooth(ratios: DataFrame, previous: float | None, n_partitions: int | None = None) -> DataFrame:
    """Running average ``s = (s_prev + r) / 2`` over windows in start order;
    the first window of a fresh stream starts the average at its own ratio.

    The recurrence is affine, so it is scanned in parallel: windows are range
    partitioned by start, each partition folds its own windows from 0, and the
    value carried into partition ``p`` is composed from the partitions before
    it (one row each): ``s_in(p) = s_in(p-1) / 2^m + last(p-1)`` where ``m`` is
    the number of windows of partition ``p-1``.
    """
    parts = ordered_partitions(ratios.select("window_start", "ratio"), ["window_start"], n_partitions)
    inside = Window.partitionBy("_pid").orderBy("_idx")
    frame = inside.rowsBetween(-(SMOOTHING_FRAME - 1), Window.currentRow)
    local = parts.withColumn("_local", F.aggregate(F.collect_list("ratio").over(frame), F.lit(0.0),
                                                   lambda acc, r: (acc + r) / 2))
    summary = local.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_m"),
        F.max_by("_local", "_idx").alias("_last"),
        F.min_by("ratio", "_idx").alias("_first"),
    )
    ordered = Window.orderBy("_pid")
    first_ratio = F.first("_first").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s0 = F.lit(previous).cast("double") if previous is not None else first_ratio
    earlier = F.collect_list(F.struct("_m", "_last")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    # Folding the earlier partitions' (count, last) pairs in order gives the value carried in.
    carried = summary.select(
        "_pid",
        F.aggregate(earlier, s0, lambda acc, q: acc * F.pow(F.lit(2.0), -q["_m"]) + q["_last"]).alias("_in"),
    )
    out = local.join(F.broadcast(carried), "_pid").withColumn(
        "smoothed", F.col("_in") * F.pow(F.lit(2.0), -(F.col("_idx") + 1)) + F.col("_local")
    )
    return out.select("window_start", "ratio", "smoothed")


def smoothed_hit_ratio(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """The running exponential average of the window ratios; the last value is
    committed with each batch, so a restart continues the average."""
    out = output_dir(spark, out_dir, "smoothed_hit_ratio")

    def close(windows: DataFrame, batch_id: int, tables: BatchTables, commit: bool) -> DataFrame:
        prev = tables.latest("smooth", "smoothed double", before=batch_id).first()
        res = smooth(_ratio(windows), prev.smoothed if prev else None).persist()
        if commit:
            last = res.orderBy(F.col("window_start").desc()).limit(1).select("smoothed")
            if last.first() is not None:
                tables.write("smooth", batch_id, last)
            elif prev is not None:
                tables.write("smooth", batch_id, spark.createDataFrame([(prev.smoothed,)], "smoothed double"))
        return res

    job = WindowedJob(spark, out, [], ["n_points", "n_inside"], WINDOW_STATE, _point_partials, close, SMOOTH_SCHEMA)
    return job.run(stream_table(spark, data_dir, "point_stream", max_files_per_trigger), continuous)


_POINTS_SQL = """_pd AS (SELECT DISTINCT ON (arrival_seq) arrival_seq, ts, source, line FROM point_stream),
  _pf AS (SELECT *, regexp_split_to_array(trim(line, E' \\t\\r\\n'), '[ \\t\\r\\n]+') AS f,
                 trim(line, E' \\t\\r\\n') AS t FROM _pd),
  _pn AS (SELECT arrival_seq, ts,
            CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(f[1] AS DOUBLE) END AS x,
            CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(f[2] AS DOUBLE) END AS y, t, f FROM _pf),
  _pts AS (SELECT arrival_seq, ts, x, y FROM _pn
           WHERE t <> '' AND len(f) = 2 AND isfinite(x) AND isfinite(y)),
  _pon AS (SELECT * FROM (
      SELECT *, max(ts) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM _pd) WHERE prior IS NULL OR ts >= prior - INTERVAL 1 HOUR),
  _wins AS (SELECT make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
                   count(*)::BIGINT AS n_points, count(*) FILTER (WHERE x * x + y * y < 1)::BIGINT AS n_inside
            FROM _pts WHERE arrival_seq IN (SELECT arrival_seq FROM _pon) GROUP BY 1)"""

STREAM_POINTS_SQL = f"WITH {_POINTS_SQL} SELECT * FROM _pts"

HIT_RATIO_SQL = f"""WITH {_POINTS_SQL}
SELECT count(*)::BIGINT AS n_points, count(*) FILTER (WHERE x * x + y * y < 1)::BIGINT AS n_inside,
       4.0 * count(*) FILTER (WHERE x * x + y * y < 1) / nullif(count(*), 0) AS ratio FROM _pts"""

WINDOWED_HIT_RATIO_SQL = f"""WITH {_POINTS_SQL}
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, n_points, n_inside,
       4.0 * n_inside / n_points AS ratio FROM _wins"""

SMOOTHED_HIT_RATIO_SQL = f"""WITH RECURSIVE {_POINTS_SQL},
  _r AS (SELECT row_number() OVER (ORDER BY window_start) AS k, window_start, 4.0 * n_inside / n_points AS ratio
         FROM _wins),
  _s(k, window_start, ratio, smoothed) AS (
    SELECT k, window_start, ratio, ratio FROM _r WHERE k = 1
    UNION ALL
    SELECT _r.k, _r.window_start, _r.ratio, (_s.smoothed + _r.ratio) / 2 FROM _s JOIN _r ON _r.k = _s.k + 1)
SELECT window_start, ratio, smoothed FROM _s"""
