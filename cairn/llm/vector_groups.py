"""Compares a table of query vectors with all rows of another table, in groups of bounded size.

The rows are dealt into groups that fit into a task. Every query is sent to every group, where
queries stream past the group's rows. Neither side passes through the driver or is broadcast, so both may grow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import shuffle_partitions

#: Components of the vectors in a group, and scores that a task holds at a time; 32 MB and 16 MB.
GROUP_VALUES, TILE_SCORES = 4 << 20, 2 << 20
#: Stands for a pair that takes no part.
NO_SCORE = np.iinfo(np.int64).min


def integer_vector(vector: Column, steps: int = 256) -> Column:
    """A vector in ``steps`` whole steps a unit, rounded down; null where a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def compare_in_groups(rows: DataFrame, queries: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Calls ``compare(rows, queries)`` with Arrow tables for every group of rows and every batch of queries.

    Both tables have vec_id and vector; columns that only one has are null in the other. Rows come in the
    order of their columns, so that those of one vec_id follow each other. ``compare`` gives record batches of ``schema``.
    """
    order = ["_query", *rows.columns]
    values = rows.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    groups = max(shuffle_partitions(rows.sparkSession), -(-int(values) // GROUP_VALUES))
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("_query", F.lit(False))
    queries = queries.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("_query", F.lit(True))
    dealt = rows.unionByName(queries, allowMissingColumns=True).repartitionById(groups, "_group")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = [], None
        for batch in batches:
            first = int(np.searchsorted(batch.column("_query").to_numpy(zero_copy_only=False), True))
            if first:
                held.append(batch.slice(0, first))
            if held and first < batch.num_rows:
                group = group or pa.Table.from_batches(held)
                yield from compare(group, pa.Table.from_batches([batch.slice(first)]))

    return dealt.sortWithinPartitions(*order).mapInArrow(run, schema)


def matrix(table: pa.Table, width: int = 0) -> np.ndarray:
    """The integer vectors of a table as rows, shorter ones filled up with zeros."""
    column = table.column("vector").combine_chunks().cast(pa.large_list(pa.int64()))
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` with all rows of ``b``; one beyond 64 bits raises OverflowError."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (a, b))
    fa, fb = a.astype(np.float64), b.astype(np.float64)
    # Doubles are exact below 2**53; the few rows that may go beyond are multiplied again as integers.
    with np.errstate(invalid="ignore"):
        out = (fa @ fb.T).astype(np.int64)
    reach, weight = np.abs(fa).max(axis=1, initial=0), np.abs(fb).sum(axis=1)
    wide = weight * reach.max(initial=0) >= 2.0**53
    tall = reach * weight[~wide].max(initial=0) >= 2.0**53
    if wide.any():
        out[:, wide] = (a.astype(object) @ b[wide].astype(object).T).astype(np.int64)
    if tall.any():
        out[np.ix_(tall, ~wide)] = (a[tall].astype(object) @ b[~wide].astype(object).T).astype(np.int64)
    return out


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row, the highest first and ties from the left."""
    keep = scores > NO_SCORE
    if scores.shape[1] > k:
        keep &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    row, column = np.nonzero(keep)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def tiles(queries: pa.Table, rows: int) -> Iterator[pa.Table]:
    """Slices of the queries whose scores against ``rows`` rows fit into a task."""
    step = max(1, TILE_SCORES // max(1, rows))
    for begin in range(0, queries.num_rows, step):
        yield queries.slice(begin, step)
