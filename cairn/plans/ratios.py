"""Shares of rows that meet a condition, over the point stream and the listening logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators.ratios import hit_ratios
from cairn.plans.common import SQL_LISTENS, SQL_SPLIT, SQL_WS
from cairn.sources import logs
from cairn.sources.tables import read_table
from cairn.streaming.points import parse_points

# Name, condition and scale. Points: x, y; listens: user_id, track_id, n_local, n_radio, n_skip.
POINT_PREDICATES = {"circle": ("x * x + y * y < 1", 4.0), "diamond": ("abs(x) + abs(y) < 1", 4.0)}
LISTEN_PREDICATES = {"skipped": ("n_skip > 0", 100.0)}


def ratio_by_predicate(spark: SparkSession, data_dir: str, points: dict[str, tuple[str, float]] = POINT_PREDICATES,
                       listens: dict[str, tuple[str, float]] = LISTEN_PREDICATES) -> DataFrame:
    """The scaled share of well-formed rows for every condition on points and on
    listens; rows read twice count once. Other tables go to :func:`hit_ratios` directly."""
    point_rows = parse_points(read_table(spark, data_dir, "point_stream").distinct()).where("ok")
    listen_rows = logs.load_listens(read_table(spark, data_dir, "listen_lines"))
    return hit_ratios(point_rows, points).unionByName(hit_ratios(listen_rows, listens))


RATIO_BY_PREDICATE_SQL = f"""WITH {SQL_LISTENS},
  _pd AS (SELECT DISTINCT * FROM point_stream),
  _pf AS (SELECT regexp_split_to_array(trim(line, {SQL_WS}), {SQL_SPLIT}) AS f FROM _pd),
  _px AS (SELECT TRY_CAST(f[1] AS DOUBLE) AS x, TRY_CAST(f[2] AS DOUBLE) AS y FROM _pf WHERE len(f) = 2),
  points AS (SELECT x, y FROM _px WHERE isfinite(x) AND isfinite(y)),
  r AS (SELECT 'circle' AS predicate, 4 AS scale, x * x + y * y < 1 AS hit FROM points
        UNION ALL SELECT 'diamond', 4, abs(x) + abs(y) < 1 FROM points
        UNION ALL SELECT 'skipped', 100, n_skip > 0 FROM listens)
SELECT predicate, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE hit)::BIGINT AS n_hits,
       scale * count(*) FILTER (WHERE hit) / count(*) AS ratio FROM r GROUP BY predicate, scale"""
