"""Jobs over the integer vector sets (``int_vectors``, sets ``x`` and ``y``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import linalg
from cairn.operators import vectors as ops
from cairn.plans.common import materialize, output_dir
from cairn.sources.tables import read_table


def _set(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ops.vector_set(read_table(spark, data_dir, "int_vectors"), name)


def vector_components(spark: SparkSession, data_dir: str, index: int = 0) -> DataFrame:
    return ops.components(_set(spark, data_dir, "x"), index)


def compare_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.compare(_set(spark, data_dir, "x"), _set(spark, data_dir, "y"))


def add_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``x + y`` per id; pairs of unequal length are written to ``<out>/unequal``."""
    out = output_dir(spark, out_dir, "add_vectors")
    pairs = materialize(ops.paired(_set(spark, data_dir, "x"), _set(spark, data_dir, "y")), f"{out}/pairs")
    sums, mismatched = ops.add(pairs)
    mismatched.write.mode("overwrite").parquet(f"{out}/unequal")
    return sums


def scale_vectors(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    return ops.scale(_set(spark, data_dir, "x"), factor)


def outer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.outer_products(ops.paired(_set(spark, data_dir, "x"), _set(spark, data_dir, "y")))


def vector_sortedness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sortedness(_set(spark, data_dir, "x"))


def matrix_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return linalg.from_vectors(_set(spark, data_dir, "x")).select("i", "j", "vec_id", "v")


_X = "(SELECT DISTINCT ON (vec_id) vec_id, vec FROM int_vectors WHERE set_name = 'x')"
_Y = "(SELECT DISTINCT ON (vec_id) vec_id, vec FROM int_vectors WHERE set_name = 'y')"

VECTOR_COMPONENTS_SQL = f"SELECT vec_id, len(vec)::BIGINT AS length, vec[1] AS element FROM {_X}"

COMPARE_VECTORS_SQL = f"""SELECT coalesce(x.vec_id, y.vec_id) AS vec_id,
  coalesce(x.vec IS NOT NULL AND y.vec IS NOT NULL AND len(x.vec) = len(y.vec)
           AND x.vec IS NOT DISTINCT FROM y.vec, false) AS equal
FROM {_X} x FULL JOIN {_Y} y ON x.vec_id = y.vec_id"""

ADD_VECTORS_SQL = f"""SELECT vec_id, list_transform(list_zip(x.vec, y.vec), lambda p: p[1] + p[2]) AS vec
FROM {_X} x JOIN {_Y} y USING (vec_id) WHERE len(x.vec) = len(y.vec)"""

SCALE_VECTORS_SQL = f"SELECT vec_id, list_transform(vec, lambda e: e * 3) AS vec FROM {_X}"

OUTER_PRODUCTS_SQL = f"""SELECT vec_id, (k - 1)::BIGINT AS k, list_transform(yv, lambda e: e * xv[k]) AS row
FROM (SELECT vec_id, x.vec AS xv, y.vec AS yv, generate_subscripts(x.vec, 1) AS k
      FROM {_X} x JOIN {_Y} y USING (vec_id) WHERE x.vec IS NOT NULL AND y.vec IS NOT NULL)"""

VECTOR_SORTEDNESS_SQL = f"""SELECT vec_id,
  len(vec) < 2 OR list_bool_and(list_transform(range(1, len(vec)), lambda i: vec[i] <= vec[i + 1])) AS ascending,
  len(vec) < 2 OR list_bool_and(list_transform(range(1, len(vec)), lambda i: vec[i] >= vec[i + 1])) AS descending
FROM {_X} WHERE vec IS NOT NULL AND NOT list_contains(list_transform(vec, lambda e: e IS NULL), true)"""

MATRIX_FROM_VECTORS_SQL = f"""SELECT i, (generate_subscripts(vec, 1) - 1)::BIGINT AS j, vec_id, unnest(vec) AS v FROM (
  SELECT (row_number() OVER (ORDER BY vec_id) - 1)::BIGINT AS i, vec_id, vec FROM {_X} WHERE vec IS NOT NULL)"""
