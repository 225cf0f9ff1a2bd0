"""Shared plumbing of the jobs: output folders and materialized results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.session import work_dir


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, job)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` (replacing it) and reads it back.

    Later sinks and the caller then read the stored result instead of
    recomputing the plan, and the stored copy survives executor loss.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# DuckDB SQL fragments shared by the result statements of several modules.
# Log white space (space, tab, CR, LF) for trim, and the field split pattern.
SQL_WS = "E' \\t\\r\\n'"
SQL_SPLIT = "'[ \\t\\r\\n]+'"


def sql_fields(col: str = "line") -> str:
    return f"regexp_split_to_array(trim({col}, {SQL_WS}), {SQL_SPLIT})"


def sql_digits_long(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def sql_date_parts(expr: str) -> str:
    """A struct of the integer parts and UTC timestamp of a ``d_M_yyyy_H_m`` field, or NULL."""
    p = f"string_split({expr}, '_')"
    parts = [f"TRY_CAST({p}[{k}] AS INTEGER)" for k in (1, 2, 3, 4, 5)]
    d, mo, y, h, mi = parts
    ts = f"try(make_timestamp({y}, {mo}, {d}, {h}, {mi}, 0))"
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]+_[0-9]+_[0-9]+_[0-9]+_[0-9]+') "
        f"AND {h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 AND {ts} IS NOT NULL "
        f"AND month({ts}) = {mo} AND day({ts}) = {d} "
        f"THEN {{'year': {y}::BIGINT, 'month': {mo}::BIGINT, 'hour': {h}::BIGINT, "
        f"'minute': {mi}::BIGINT, 'ts': {ts}}} END"
    )


def sql_distinct_lines(table: str) -> str:
    return f"SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM {table}"


SQL_LISTENS = f"""
  _d AS ({sql_distinct_lines('listen_lines')}),
  _p AS (SELECT log_file, line_no, {sql_fields()} AS f, trim(line, {SQL_WS}) AS t FROM _d),
  listens AS (
    SELECT log_file, line_no, f[1] AS user_id, f[2] AS track_id,
           {sql_digits_long('f[3]')} AS n_local, {sql_digits_long('f[4]')} AS n_radio,
           {sql_digits_long('f[5]')} AS n_skip
    FROM _p
    WHERE t <> '' AND len(f) = 5 AND {sql_digits_long('f[3]')} IS NOT NULL
      AND {sql_digits_long('f[4]')} IS NOT NULL AND {sql_digits_long('f[5]')} IS NOT NULL)
"""

SQL_SALES = f"""
  _sd AS ({sql_distinct_lines('sale_log')}),
  _sp AS (SELECT log_file, line_no, {sql_fields()} AS f, trim(line, {SQL_WS}) AS t FROM _sd),
  _sq AS (SELECT log_file, line_no, t, f, {sql_date_parts('f[1]')} AS dt, {sql_digits_long('f[3]')} AS pr FROM _sp),
  sales AS (
    SELECT log_file, line_no, dt.ts AS ts, f[2] AS store, pr AS price, f[4] AS product, f[5] AS category,
           dt.year AS year, dt.month AS month
    FROM _sq WHERE t <> '' AND len(f) = 5 AND dt IS NOT NULL AND pr IS NOT NULL)
"""

SQL_SEARCHES = f"""
  _qd AS ({sql_distinct_lines('search_lines')}),
  _qp AS (SELECT log_file, line_no, {sql_fields()} AS f, trim(line, {SQL_WS}) AS t FROM _qd),
  _qq AS (SELECT log_file, line_no, t, f, {sql_date_parts('f[1]')} AS dt,
                 list_filter(string_split(f[3], '+'), lambda w: w <> '') AS words FROM _qp),
  searches AS (
    SELECT log_file, line_no, dt.ts AS ts, f[2] AS client, f[3] AS keywords, words,
           dt.month AS month, dt.hour AS hour, dt.minute AS minute
    FROM _qq WHERE t <> '' AND len(f) = 3 AND dt IS NOT NULL AND len(words) > 0)
"""
