"""Exact search for the vectors with the highest inner products, by ball trees.

Each task builds a ball tree over every shard of its vectors. Queries go down the tree
level by level: a node is entered only by queries for which its upper bound on the inner
product, centre . query + radius * |query|, reaches their current k-th score. Leaves are
then scanned in the order of their bounds. The k-th score a query has reached is carried
from shard to shard, and every task starts from the scores of a common pilot set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.vector_groups import NO_SCORE, inner_products

#: Vectors of a tree; queries of a pass over all vectors; vectors whose scores give the first bounds.
SHARD_ROWS, BLOCK_QUERIES, PILOT_ROWS, LEAF_ROWS = 65_536, 8_192, 4_096, 128


def dense(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    column = column.cast(pa.large_list(pa.int64()))
    sizes = np.diff(np.asarray(column.offsets))
    values = np.asarray(column.flatten())
    width = max(width or 0, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


class BallTree:
    """A balanced tree of balls over the rows of ``points``; ``levels`` has the centres
    and radii of each depth, and the rows of each leaf are a slice of ``order``."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        bounds = np.array([0, len(points)])
        self.levels = []
        while True:
            sizes = np.diff(bounds)
            ordered = points[self.order]
            centres = np.add.reduceat(ordered, bounds[:-1], axis=0) / sizes[:, None]
            gaps = ordered - np.repeat(centres, sizes, axis=0)
            radii = np.sqrt(np.maximum.reduceat(np.einsum("ij,ij->i", gaps, gaps), bounds[:-1]))
            self.levels.append((centres, radii))
            self.bounds = bounds
            if sizes.max() <= LEAF_ROWS:
                return
            # Split every ball at the median along the direction of its farthest point.
            cuts = [0]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                own = gaps[begin:end]
                along = own @ own[np.argmax(np.einsum("ij,ij->i", own, own))]
                middle = (end - begin) // 2
                self.order[begin:end] = self.order[begin:end][np.argpartition(along, middle)]
                cuts += [begin + middle, end]
            bounds = np.array(cuts)


class Best:
    """The k best candidates of each query so far, and its k-th score."""

    def __init__(self, floor: np.ndarray, k: int):
        self.scores = np.full((len(floor), k), NO_SCORE)
        self.ids = np.full((len(floor), k), np.iinfo(np.int64).max)
        self.floor = floor.copy()

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        own = np.flatnonzero((scores >= self.floor[rows, None]).any(axis=1))
        rows, scores = rows[own], np.concatenate((self.scores[rows[own]], scores[own]), axis=1)
        ids = np.concatenate((self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))), axis=1)
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)
        self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])


def search_tree(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, best: Best) -> None:
    """Branch and bound of all queries over one shard. Bounds are doubles with some slack, scores whole numbers."""
    inexact, targets = points.astype(np.float64), queries.astype(np.float64)
    tree, lengths = BallTree(inexact), np.sqrt(np.einsum("ij,ij->i", targets, targets))
    slack = 1e-9 * lengths * np.sqrt(np.einsum("ij,ij->i", inexact, inexact).max()) + 1e-6
    rows, nodes = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    for depth, (centres, radii) in enumerate(tree.levels):
        if depth:
            rows, nodes = np.repeat(rows, 2), np.repeat(nodes * 2, 2) + np.tile([0, 1], len(nodes))
        upper = np.empty(len(rows))
        for part in range(0, len(rows), 1 << 17):
            at = slice(part, part + (1 << 17))
            upper[at] = np.einsum("ij,ij->i", targets[rows[at]], centres[nodes[at]])
        upper += radii[nodes] * lengths[rows] + slack[rows]
        keep = upper >= best.floor[rows]
        rows, nodes, upper = rows[keep], nodes[keep], upper[keep]
    # Each query visits its leaves from the highest bound down, all queries of a leaf together.
    order = np.lexsort((-upper, rows))
    rows, nodes, upper = rows[order], nodes[order], upper[order]
    turn = np.arange(len(rows)) - np.searchsorted(rows, rows)
    order = np.lexsort((nodes, turn))
    rows, nodes, upper, turn = rows[order], nodes[order], upper[order], turn[order]
    cuts = np.flatnonzero(np.diff(turn, prepend=-1) | np.diff(nodes, prepend=-1))
    for begin, end in zip(cuts, np.append(cuts[1:], len(rows)), strict=True):
        own = rows[begin:end][upper[begin:end] >= best.floor[rows[begin:end]]]
        if len(own):
            leaf = tree.order[tree.bounds[nodes[begin]] : tree.bounds[nodes[begin] + 1]]
            scores = inner_products(queries[own], points[leaf])
            scores[query_ids[own, None] == ids[leaf]] = NO_SCORE
            best.add(own, scores, ids[leaf])


def query_blocks(queries: DataFrame, size: int) -> Iterator[tuple[np.ndarray, list]]:
    """Reads the queries in blocks of bounded size."""
    block = []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    Both tables: vec_id, vector (array<bigint>); other columns are ignored. Vectors of
    different lengths are compared as if the shorter ended in zeros. A query never finds
    its own vec_id; every other row is a candidate, equal vectors included. Rows with a
    null id, a null vector or null elements take no part. With fewer than ``k``
    candidates all are returned; an empty table gives an empty result. Repeated rows of
    one vec_id count once. Inner products beyond 64 bits fail.

    Returns query_id, rank (from 1), vec_id, score. Queries are searched in blocks of
    ``block_queries``, each in one pass over all vectors.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (
        t.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")).where(usable) for t in (vectors, queries)
    )
    pilot = vectors.limit(PILOT_ROWS).toArrow()
    parts = [search_block(spark, vectors, block, pilot, k) for block in query_blocks(queries, block_queries)]
    if not parts:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_block(spark: SparkSession, vectors: DataFrame, block: list, pilot: pa.Table, k: int) -> DataFrame:
    query_ids = np.array([row.vec_id for row in block])
    query_ids, first = np.unique(query_ids, return_index=True)
    queries = dense(pa.array([block[i].vector for i in first], pa.list_(pa.int64())))
    known = dense(pilot.column("vector").combine_chunks(), queries.shape[1])
    width = max(known.shape[1], queries.shape[1])
    queries, pilot_ids = np.pad(queries, ((0, 0), (0, width - queries.shape[1]))), np.asarray(pilot.column("vec_id"))
    pilot_ids, first = np.unique(pilot_ids, return_index=True)
    start = Best(np.full(len(queries), NO_SCORE), k)
    if len(first):
        search_tree(known[first], pilot_ids, queries, query_ids, start)
    shared = spark.sparkContext.broadcast((query_ids, queries, start.floor))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, floor = shared.value
        best = Best(floor, k)
        for batch in batches:
            for begin in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(begin, SHARD_ROWS)
                ids, first = np.unique(np.asarray(part.column(0)), return_index=True)
                # Candidates that a repeated row brought before are taken out again.
                points = dense(part.column(1), queries.shape[1])[first]
                wide = np.pad(queries, ((0, 0), (0, points.shape[1] - queries.shape[1])))
                fresh = Best(best.floor, k)
                search_tree(points, ids, wide, query_ids, fresh)
                merge(best, fresh)
        query, place = np.nonzero(best.scores > NO_SCORE)
        yield pa.record_batch(
            [
                pa.array(query_ids[query]),
                pa.array(best.ids[query, place]),
                pa.array(best.scores[query, place]),
            ],
            names=["query_id", "vec_id", "score"],
        )

    return vectors.mapInArrow(scan, "query_id bigint, vec_id bigint, score bigint")


def merge(best: Best, fresh: Best) -> None:
    """Adds the candidates of another shard; a pair found twice stays once."""
    seen = (fresh.ids[:, :, None] == best.ids[:, None, :]).any(axis=2)
    k = best.scores.shape[1]
    scores = np.concatenate((best.scores, np.where(seen, NO_SCORE, fresh.scores)), axis=1)
    ids = np.concatenate((best.ids, fresh.ids), axis=1)
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    best.scores, best.ids = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)
    best.floor = np.maximum(best.floor, best.scores[:, -1])


def quantised(embeddings: DataFrame) -> DataFrame:
    """Embeddings as integer vectors of 256 steps a unit; those with null or non-finite
    components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = quantised(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
