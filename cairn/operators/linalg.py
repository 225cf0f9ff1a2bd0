"""Exact integer matrix algebra on cell entries ``(i, j, v)`` with explicit
0-based indices (zeros stored, so shapes are recoverable).

Matrices load from text lines: row ``i`` is the line with the i-th smallest
line number, columns are the white-space separated integers of the line. A
matrix whose rows differ in length or hold a non-integer is invalid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.parse import signed_integer_to_long
from cairn.functions.text import split_fields, trim_ws
from cairn.operators.ordering import with_row_index

# A right operand with at most this many cells is sent to the rows of the left one;
# with a larger one, both are joined on the inner index by a shuffle.
BROADCAST_CELLS = 1_000_000


def parse_rows(lines: DataFrame) -> DataFrame:
    """``(matrix_name, line_no, vals ARRAY<BIGINT>, ok)`` for every line."""
    f = split_fields("line")
    toks = F.when(trim_ws("line") == "", F.array().cast("array<string>")).otherwise(f)
    vals = F.transform(toks, lambda t: signed_integer_to_long(t))
    return lines.select(
        "matrix_name", "line_no", vals.alias("vals"), F.forall(vals, lambda v: v.isNotNull()).alias("ok")
    )


def valid_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows ``(matrix_name, line_no, vals)`` of valid matrices, not yet numbered, and the
    invalid ones as ``(matrix_name, reason)``."""
    rows = parse_rows(lines.select("matrix_name", "line_no", "line").distinct())
    check = rows.groupBy("matrix_name").agg(
        F.bool_and("ok").alias("ok"),
        F.min(F.size("vals")).alias("lo"),
        F.max(F.size("vals")).alias("hi"),
    )
    reason = F.when(~F.col("ok"), F.lit("non_integer")).when(F.col("lo") != F.col("hi"), F.lit("ragged"))
    invalid = check.select("matrix_name", reason.alias("reason")).where(F.col("reason").isNotNull())
    good = rows.join(invalid.select("matrix_name"), "matrix_name", "left_anti")
    return good.select("matrix_name", "line_no", "vals"), invalid


def matrix_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid matrices as rows ``(matrix_name, i, vals)`` and the invalid ones as
    ``(matrix_name, reason)``.

    Row numbers come from a distributed dense index over (matrix, line_no): a
    matrix may be most of the data, so no single task numbers a whole matrix. Callers
    that need some matrices only should filter ``lines`` by name, so that the others are not read.
    """
    good, invalid = valid_rows(lines)
    indexed = with_row_index(good, ["matrix_name", "line_no"], "_g")
    first = indexed.groupBy("matrix_name").agg(F.min("_g").alias("_g0"))
    out = indexed.join(first, "matrix_name").select(
        "matrix_name", (F.col("_g") - F.col("_g0")).alias("i"), "vals"
    )
    return out, invalid


def entries(rows: DataFrame) -> DataFrame:
    """Cells ``(matrix_name, i, j, v)`` of row-form matrices."""
    return rows.select("matrix_name", "i", F.posexplode("vals").alias("j", "v")).withColumn(
        "j", F.col("j").cast("bigint")
    )


def pick(ent: DataFrame, name: str) -> DataFrame:
    return ent.where(F.col("matrix_name") == name).select("i", "j", "v")


def shape(ent: DataFrame) -> DataFrame:
    """``(n_rows, n_cols)`` of an entries matrix (explicit zeros make this exact)."""
    return ent.agg((F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols"))


def shapes(rows: DataFrame) -> DataFrame:
    """Per valid matrix: number of rows and of values per row."""
    return rows.groupBy("matrix_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.size("vals")).cast("bigint").alias("n_cols")
    )


def transpose(ent: DataFrame) -> DataFrame:
    """Swaps indices in a projection: no shuffle."""
    return ent.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-by-cell sum; a cell present on one side only means the shapes
    differ and fails the job."""
    j = a.alias("a").join(b.alias("b"), ["i", "j"], "full")
    v = F.when(F.col("a.v").isNull() | F.col("b.v").isNull(), F.raise_error(F.lit("matrix shapes differ"))) \
        .otherwise(F.col("a.v") + F.col("b.v"))
    return j.select("i", "j", v.cast("bigint").alias("v"))


def equals(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row ``equal``: same cells at the same positions (hence same shape)."""
    j = a.alias("a").join(b.alias("b"), ["i", "j"], "full")
    return j.agg(F.coalesce(F.bool_and(F.col("a.v").eqNullSafe(F.col("b.v"))), F.lit(False)).alias("equal"))


def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Exact product ``a x b`` as the sum over ``k`` of ``a[i][k] * b[k][j]``.

    The join on the inner index feeds a hash aggregation on ``(i, j)`` whose
    partial step runs before the shuffle. The right operand is broadcast when
    its counted size is under :data:`BROADCAST_CELLS`; otherwise both sides are
    shuffled on ``k``. Mismatched inner dimensions fail the job.
    """
    a_cols = a.agg((F.max("j") + 1).alias("n")).first()["n"]
    b_rows, b_cells = b.agg((F.max("i") + 1).alias("n"), F.count(F.lit(1)).alias("c")).first()
    if a_cols is not None and b_rows is not None and a_cols != b_rows:
        raise ValueError(f"inner dimensions differ: {a_cols} columns against {b_rows} rows")
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("w"))
    if b_cells <= BROADCAST_CELLS:
        right = F.broadcast(right)
    left = a.select("i", F.col("j").alias("k"), "v")
    prod = left.join(right, "k")
    return prod.groupBy("i", "j").agg(F.sum(F.col("v") * F.col("w")).cast("bigint").alias("v"))


def multiply_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Exact product of a row-form matrix ``a (i, vals)`` with cells ``b (i, j, v)``.

    While ``b`` has at most :data:`BROADCAST_CELLS` cells, every row of ``a`` is multiplied
    where it is read and no cell is shuffled; beyond that :func:`multiply` joins the
    two. Mismatched inner dimensions and results beyond 64 bits fail the job.
    """
    n, columns, cells = b.agg((F.max("i") + 1).alias("n"), F.max("j") + 1, F.count(F.lit(1))).first()
    if cells > BROADCAST_CELLS or not cells:
        return multiply(a.select("i", F.posexplode("vals").alias("j", "v")), b)
    width = a.agg(F.max(F.size("vals"))).first()[0]
    if width is not None and width != n:
        raise ValueError(f"inner dimensions differ: {width} columns against {n} rows")
    right = np.zeros((n, columns), np.int64)
    held = b.toArrow()
    right[held["i"].to_numpy(), held["j"].to_numpy()] = held["v"].to_numpy()
    shared = a.sparkSession.sparkContext.broadcast(right)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = shared.value
        highest = float(np.abs(right.astype(float)).max())
        for batch in batches:
            left = np.asarray(batch.column(1).flatten()).reshape(-1, len(right))
            exact = np.abs(left.astype(float)).sum(axis=1).max(initial=0) * highest < 2.0**62
            out = left @ right if exact else (left.astype(object) @ right.astype(object)).astype(np.int64)
            i = np.repeat(np.asarray(batch.column(0)), out.shape[1])
            yield pa.record_batch([i, np.tile(np.arange(out.shape[1]), len(out)), out.ravel()], names=["i", "j", "v"])

    return a.select("i", "vals").mapInArrow(run, "i bigint, j bigint, v bigint")


def cells_at(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The cells of a row-form matrix ``(i, vals)`` at the positions of ``requests (request_id, i, j)``.

    Requests meet whole rows on the row index, so a row's cells are never spread out. One row per
    request; ``v`` is null for a position outside the matrix.
    """
    return requests.join(rows.select("i", "vals"), "i", "left") \
        .select("request_id", "i", "j", F.when(F.col("j") >= 0, F.get("vals", F.col("j").cast("int"))).alias("v"))


def gram(rows: DataFrame) -> DataFrame:
    """``aᵀa`` of a tall row-form matrix: every row adds its outer product.

    Each task folds its rows into a ``cols x cols`` partial with exact
    64-bit NumPy arithmetic; only the partials (one per batch of rows) are
    shuffled and summed. A value beyond 64 bits fails the job: no product is larger
    than the largest square sum, so a partial only overflows when the result does.
    """
    import pandas as pd

    def partial(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            m = np.stack(pdf["vals"].to_numpy()).astype(np.int64)
            largest = max(int(m.max(initial=0)), -int(m.min(initial=0)))
            if largest**2 * len(m) >= 1 << 63:
                exact = m.astype(object)
                g = (exact.T @ exact).astype(np.int64)  # raises OverflowError
            else:
                g = m.T @ m
            ii, jj = np.indices(g.shape)
            yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "v": g.ravel()})

    parts = rows.select("vals").mapInPandas(partial, "i bigint, j bigint, v bigint")
    return parts.groupBy("i", "j").agg(F.sum("v").cast("bigint").alias("v"))


def to_lines(rows: DataFrame) -> DataFrame:
    """Each row as one line of space-separated decimal values, built where the
    row already is: no row is ever gathered."""
    return rows.select("i", F.array_join(F.transform("vals", lambda v: v.cast("string")), " ").alias("line"))


def from_vectors(vecs: DataFrame) -> DataFrame:
    """A vector set as a matrix: row index = dense rank of ``vec_id``, column =
    position in the vector; empty vectors keep their row index but give no cells."""
    ranked = with_row_index(vecs.where(F.col("vec").isNotNull()), ["vec_id"], "i")
    return ranked.select("i", "vec_id", F.posexplode("vec").alias("j", "v")).select(
        "i", F.col("j").cast("bigint").alias("j"), "vec_id", "v"
    )
