"""Integer vector tables ``(vec_id, vec ARRAY<BIGINT>)``: components, equality,
element-wise sums, scaling, outer products and sortedness.

Two vector sets are paired by id with one shuffle join; everything else is a
row-local array expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordering import is_sorted


def vector_set(vectors: DataFrame, set_name: str) -> DataFrame:
    """The vectors of one set, one row per id (copies collapse)."""
    return vectors.where(F.col("set_name") == set_name).select("vec_id", "vec").distinct()


def components(vecs: DataFrame, index: int) -> DataFrame:
    """Length (null for a null vector) and the 0-based element ``index``
    (null when absent or null)."""
    return vecs.select(
        "vec_id",
        F.when(F.col("vec").isNotNull(), F.size("vec")).cast("bigint").alias("length"),
        F.get(F.col("vec"), index).alias("element"),
    )


def _pair(x: DataFrame, y: DataFrame, how: str) -> DataFrame:
    return x.select("vec_id", F.col("vec").alias("x")).join(y.select("vec_id", F.col("vec").alias("y")), "vec_id", how)


def compare(x: DataFrame, y: DataFrame) -> DataFrame:
    """Per id present in either set: equal when both vectors exist, are not
    null, have the same length and the same element at every position (a null
    element equals only a null element)."""
    p = _pair(x, y, "full")
    same = F.forall(F.arrays_zip("x", "y"), lambda e: e["x"].eqNullSafe(e["y"]))
    eq = F.col("x").isNotNull() & F.col("y").isNotNull() & (F.size("x") == F.size("y")) & same
    return p.select("vec_id", F.coalesce(eq, F.lit(False)).alias("equal"))


def paired(x: DataFrame, y: DataFrame) -> DataFrame:
    """Ids with both vectors non-null, as ``(vec_id, x, y)``."""
    return _pair(x, y, "inner").where(F.col("x").isNotNull() & F.col("y").isNotNull())


def add(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Element-wise ``x + y`` for pairs of equal length, and the pairs of
    unequal length (``zip_with`` would silently pad the shorter one)."""
    ok = F.size("x") == F.size("y")
    sums = pairs.where(ok).select("vec_id", F.zip_with("x", "y", lambda a, b: a + b).alias("vec"))
    mismatched = pairs.where(~ok).select(
        "vec_id", F.size("x").cast("bigint").alias("x_length"), F.size("y").cast("bigint").alias("y_length")
    )
    return sums, mismatched


def scale(vecs: DataFrame, factor: int) -> DataFrame:
    return vecs.select("vec_id", F.transform("vec", lambda e: e * F.lit(factor).cast("bigint")).alias("vec"))


def outer_products(pairs: DataFrame) -> DataFrame:
    """Per id and position ``k`` of ``x``: the row ``y * x[k]``."""
    rows = pairs.select("vec_id", "y", F.posexplode("x").alias("k", "xk"))
    return rows.select(
        "vec_id", F.col("k").cast("bigint").alias("k"), F.transform("y", lambda e: e * F.col("xk")).alias("row")
    )


def sortedness(vecs: DataFrame) -> DataFrame:
    """For non-null vectors without null elements: ascending / descending flags."""
    clean = vecs.where(F.col("vec").isNotNull() & F.forall("vec", lambda e: e.isNotNull()))
    return clean.select("vec_id", is_sorted(F.col("vec"), True).alias("ascending"),
                        is_sorted(F.col("vec"), False).alias("descending"))
