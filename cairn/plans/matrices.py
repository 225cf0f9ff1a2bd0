"""Jobs over the integer matrices stored as text lines (``matrix_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import linalg as ops
from cairn.plans.common import materialize, output_dir
from cairn.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> DataFrame:
    lines = read_table(spark, data_dir, "matrix_lines")
    return lines.where(F.col("matrix_name").isin(*names)) if names else lines


def _rows(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """The numbered rows of the named matrices (all without names); the filter reaches the scan."""
    return ops.matrix_rows(_lines(spark, data_dir, names))[0]


def _entries(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return ops.entries(_rows(spark, data_dir, *names))


def load_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cell entries of every valid matrix, written to ``<out>/entries``; the
    names of invalid matrices and why go to ``<out>/rejected``."""
    out = output_dir(spark, out_dir, "load_matrix")
    rows, invalid = ops.matrix_rows(read_table(spark, data_dir, "matrix_lines"))
    invalid.write.mode("overwrite").parquet(f"{out}/rejected")
    return materialize(ops.entries(rows), f"{out}/entries")


def invalid_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrices that cannot load, with the reason: ``ragged`` rows or a ``non_integer`` value."""
    _, invalid = ops.matrix_rows(read_table(spark, data_dir, "matrix_lines"))
    return invalid


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.shapes(ops.valid_rows(read_table(spark, data_dir, "matrix_lines"))[0])


def matrix_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagonal cells (k, k) of every valid matrix."""
    ent = _entries(spark, data_dir)
    return ent.where(F.col("i") == F.col("j")).select("matrix_name", F.col("i").alias("k"), "v")


MATRIX_PAIRS = [("a", "c"), ("s", "s2"), ("s", "s"), ("a", "b")]


def matrix_equals(spark: SparkSession, data_dir: str, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Equality of each (left, right) pair of matrices, in one job.

    The pair list is joined to the entries on both sides, so every pair is
    compared cell by cell in the same shuffle; a pair whose cells do not all
    match position by position (different shapes included) is unequal.
    """
    pairs = pairs or MATRIX_PAIRS
    ent = _entries(spark, data_dir, *{name for pair in pairs for name in pair})
    plist = spark.createDataFrame(pairs, "left_name string, right_name string")
    left = plist.join(ent.withColumnRenamed("matrix_name", "left_name"), "left_name") \
        .select("left_name", "right_name", "i", "j", F.col("v").alias("lv"))
    right = plist.join(ent.withColumnRenamed("matrix_name", "right_name"), "right_name") \
        .select("left_name", "right_name", "i", "j", F.col("v").alias("rv"))
    cells = left.join(right, ["left_name", "right_name", "i", "j"], "full")
    verdict = cells.groupBy("left_name", "right_name").agg(F.bool_and(F.col("lv").eqNullSafe(F.col("rv"))).alias("eq"))
    return plist.join(verdict, ["left_name", "right_name"], "left").select(
        "left_name", "right_name", F.coalesce("eq", F.lit(False)).alias("equal")
    )


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    ent = _entries(spark, data_dir, "a", "c")
    return ops.add(ops.pick(ent, "a"), ops.pick(ent, "c"))


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.transpose(ops.pick(_entries(spark, data_dir, "a"), "a"))


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.multiply_rows(_rows(spark, data_dir, "a"), ops.pick(_entries(spark, data_dir, "b"), "b"))


def matrix_multiply_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.multiply_rows(_rows(spark, data_dir, "s"), ops.pick(_entries(spark, data_dir, "s2"), "s2"))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gram(ops.valid_rows(_lines(spark, data_dir, ("a",)))[0])


def matrix_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.to_lines(_rows(spark, data_dir, "a"))


def matrix_cells_at(spark: SparkSession, data_dir: str, name: str, requests: DataFrame) -> DataFrame:
    """The cells of one matrix at the positions of ``requests (request_id, i, j)``; fails when the
    matrix is invalid or absent."""
    lines = _lines(spark, data_dir, (name,))
    rows, invalid = ops.matrix_rows(lines)
    problem = invalid.first()
    if problem or lines.isEmpty():
        raise ValueError(f"matrix {name!r} can't be read: {problem.reason if problem else 'no lines'}")
    return ops.cells_at(rows, requests)


_MATRIX_ROWS_SQL = """_ml AS (SELECT DISTINCT ON (matrix_name, line_no) matrix_name, line_no, line FROM matrix_lines),
  _mt AS (SELECT matrix_name, line_no,
            CASE WHEN trim(line, E' \\t\\r\\n') = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(trim(line, E' \\t\\r\\n'), '[ \\t\\r\\n]+') END AS toks FROM _ml),
  _mv AS (SELECT matrix_name, line_no,
            list_transform(toks, lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS vals
          FROM _mt),
  _ok AS (SELECT matrix_name FROM _mv GROUP BY matrix_name
          HAVING bool_and(NOT list_contains(list_transform(vals, lambda v: v IS NULL), true))
             AND min(len(vals)) = max(len(vals))),
  mrows AS (SELECT matrix_name, (row_number() OVER (PARTITION BY matrix_name ORDER BY line_no) - 1)::BIGINT AS i, vals
            FROM _mv WHERE matrix_name IN (SELECT matrix_name FROM _ok)),
  ment AS (SELECT matrix_name, i, (generate_subscripts(vals, 1) - 1)::BIGINT AS j, unnest(vals) AS v FROM mrows)"""

INVALID_MATRICES_SQL = """WITH _ml AS (SELECT DISTINCT ON (matrix_name, line_no) matrix_name, line_no, line FROM matrix_lines),
  _mt AS (SELECT matrix_name,
            CASE WHEN trim(line, E' \\t\\r\\n') = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(trim(line, E' \\t\\r\\n'), '[ \\t\\r\\n]+') END AS toks FROM _ml),
  _m AS (SELECT matrix_name,
           bool_and(NOT list_contains(list_transform(toks, lambda t: regexp_full_match(t, '[+-]?[0-9]+')
                                                     AND TRY_CAST(t AS BIGINT) IS NOT NULL), false)) AS ok,
           min(len(toks)) AS lo, max(len(toks)) AS hi FROM _mt GROUP BY matrix_name)
SELECT matrix_name, CASE WHEN NOT ok THEN 'non_integer' ELSE 'ragged' END AS reason FROM _m WHERE NOT ok OR lo <> hi"""

LOAD_MATRIX_SQL = f"WITH {_MATRIX_ROWS_SQL} SELECT matrix_name, i, j, v FROM ment"

MATRIX_SHAPE_SQL = f"""WITH {_MATRIX_ROWS_SQL}
SELECT matrix_name, count(*)::BIGINT AS n_rows, max(len(vals))::BIGINT AS n_cols FROM mrows GROUP BY matrix_name"""

MATRIX_GET_SQL = f"WITH {_MATRIX_ROWS_SQL} SELECT matrix_name, i AS k, v FROM ment WHERE i = j"

MATRIX_EQUALS_SQL = f"""WITH {_MATRIX_ROWS_SQL},
  p(left_name, right_name) AS (VALUES ('a', 'c'), ('s', 's2'), ('s', 's'), ('a', 'b')),
  l AS (SELECT p.*, i, j, v FROM p JOIN ment ON ment.matrix_name = p.left_name),
  r AS (SELECT p.*, i, j, v FROM p JOIN ment ON ment.matrix_name = p.right_name),
  c AS (SELECT coalesce(l.left_name, r.left_name) AS left_name, coalesce(l.right_name, r.right_name) AS right_name,
               l.v IS NOT DISTINCT FROM r.v AND l.v IS NOT NULL AS same
        FROM l FULL JOIN r ON l.left_name = r.left_name AND l.right_name = r.right_name AND l.i = r.i AND l.j = r.j)
SELECT p.left_name, p.right_name, coalesce(bool_and(c.same), false) AS equal
FROM p LEFT JOIN c USING (left_name, right_name) GROUP BY p.left_name, p.right_name"""

MATRIX_ADD_SQL = f"""WITH {_MATRIX_ROWS_SQL}
SELECT a.i, a.j, (a.v + c.v)::BIGINT AS v FROM ment a JOIN ment c ON a.i = c.i AND a.j = c.j
WHERE a.matrix_name = 'a' AND c.matrix_name = 'c'"""

MATRIX_TRANSPOSE_SQL = f"WITH {_MATRIX_ROWS_SQL} SELECT j AS i, i AS j, v FROM ment WHERE matrix_name = 'a'"


def _product_sql(left: str, right: str) -> str:
    return f"""WITH {_MATRIX_ROWS_SQL}
SELECT a.i, b.j, sum(a.v * b.v)::BIGINT AS v FROM ment a JOIN ment b ON a.j = b.i
WHERE a.matrix_name = '{left}' AND b.matrix_name = '{right}' GROUP BY a.i, b.j"""


MATRIX_MULTIPLY_SQL = _product_sql("a", "b")
MATRIX_MULTIPLY_SQUARE_SQL = _product_sql("s", "s2")

GRAM_MATRIX_SQL = f"""WITH {_MATRIX_ROWS_SQL}
SELECT x.j AS i, y.j AS j, sum(x.v * y.v)::BIGINT AS v FROM ment x JOIN ment y ON x.i = y.i
WHERE x.matrix_name = 'a' AND y.matrix_name = 'a' GROUP BY x.j, y.j"""

MATRIX_TO_LINES_SQL = f"""WITH {_MATRIX_ROWS_SQL}
SELECT i, array_to_string(list_transform(vals, lambda v: v::VARCHAR), ' ') AS line FROM mrows WHERE matrix_name = 'a'"""
