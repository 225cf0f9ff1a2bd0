"""Mines hard negatives: rows of another label that score almost as high as an anchor's positives.

Every positive of an anchor has a window of scores for its negatives. The windows overlap, but
their upper limits cut the scores into slots that don't: a row falls into one slot. Tasks and Spark's
combiners keep the best rows of every slot, and the rows of a window are then found by merging its slot
with those below it, from the highest score down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.vector_groups import NO_SCORE, best_columns, compare_in_groups, inner_products, matrix, tiles
from cairn.session import durable

#: Positives of an anchor, negatives of a positive, and the window of their scores in hundredths of the positive's.
POSITIVES, NEGATIVES, WINDOW = 5, 10, (30, 90)


def scored(rows: pa.Table, queries: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Queries in tiles, with the scores of all rows and whether these have the query's label. Repeated rows
    of a vec_id and the query's own have no score."""
    ids, labels, points = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows)
    repeated = np.diff(ids, prepend=ids[0] - 1) == 0
    for tile in tiles(queries, len(ids)):
        scores = inner_products(matrix(tile), points)
        scores[repeated[None, :] | (tile["vec_id"].to_numpy()[:, None] == ids)] = NO_SCORE
        yield tile, scores, tile["label"].to_numpy()[:, None] == labels


def best_positives(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor's own label: anchor_id, vec_id, score, place (from 1)."""

    def compare(rows: pa.Table, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        for tile, scores, same in scored(rows, queries):
            scores[~same] = NO_SCORE
            at, found = best_columns(scores, k)
            columns = [tile["vec_id"].to_numpy()[at], rows["vec_id"].to_numpy()[found], scores[at, found]]
            yield pa.record_batch(columns, names=["anchor_id", "vec_id", "score"])

    found = compare_in_groups(rows, anchors, compare, "anchor_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def best_of_slots(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of other labels in each slot: anchor_id, slot, vec_id, score.

    anchors: vec_id, label, vector and the arrays lower and upper, the windows' limits from the highest down.
    Slot i holds the scores up to ``upper[i]`` and above ``upper[i + 1]``; those below all windows are left out.
    """

    def compare(rows: pa.Table, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        for tile, scores, same in scored(rows, queries):
            scores[same] = NO_SCORE
            lower, upper = (limits(tile[name]) for name in ("lower", "upper"))
            below = np.concatenate((upper[:, 1:], np.full((len(upper), 1), NO_SCORE)), axis=1)
            for slot in range(upper.shape[1]):
                inside = (scores <= upper[:, slot, None]) & (scores > below[:, slot, None]) & (scores >= lower[:, slot, None])
                at, found = best_columns(np.where(inside, scores, NO_SCORE), k)
                columns = [tile["vec_id"].to_numpy()[at], np.full(len(at), slot, np.int32), rows["vec_id"].to_numpy()[found], scores[at, found]]
                yield pa.record_batch(columns, names=["anchor_id", "slot", "vec_id", "score"])

    found = compare_in_groups(rows, anchors, compare, "anchor_id bigint, slot int, vec_id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k).drop("_place")


def limits(column: pa.ChunkedArray) -> np.ndarray:
    """Limits as rows; anchors with fewer get empty slots at the end."""
    column = column.combine_chunks()
    sizes = np.diff(np.asarray(column.offsets))
    out = np.full((len(sizes), int(sizes.max(initial=0))), NO_SCORE)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """The best negatives of every positive of every anchor.

    Both tables: vec_id, label (integer), vector (array<bigint>); other columns are ignored. A score is the inner
    product with the anchor's vector, the shorter one filled up with zeros. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. A positive's negatives are the ``negatives`` highest rows of other
    labels whose score is from ``window[0]`` to ``window[1]`` hundredths of the positive's. Ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or null components, take no part. Rows of one vec_id count once, with
    the smallest label and vector. Positives without a negative, and so all with a score below 0, give no rows; empty
    tables give none. Scores beyond 64 bits fail.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    rows, anchors = (
        t.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
        for t in (rows, anchors)
    )
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    low, high = window
    found = best_positives(rows, anchors, positives).where("score >= 0")
    windows = found.select(
        "anchor_id",
        F.struct(
            "place",
            F.ceil(F.col("score").cast("decimal(20)") * low / 100).cast("bigint").alias("lower"),
            F.floor(F.col("score").cast("decimal(20)") * high / 100).cast("bigint").alias("upper"),
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        ).alias("window"),
    )
    windows = durable(windows.groupBy("anchor_id").agg(F.sort_array(F.collect_list("window")).alias("windows")))
    limited = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "vector", F.col("windows.lower").alias("lower"), F.col("windows.upper").alias("upper")
    )
    slots = best_of_slots(rows, limited, negatives)
    # At most negatives * positives rows of an anchor are left, from the highest score down.
    ranked = slots.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id", "slot"))).alias("ranked")
    )
    merged = windows.join(ranked, "anchor_id").select("anchor_id", "ranked", F.posexplode("windows").alias("place", "window"))
    inside = F.filter("ranked", lambda x: (x["slot"] >= F.col("place")) & (-x["down"] >= F.col("window.lower")))
    return merged.select(
        "anchor_id",
        "window.positive_id",
        "window.positive_score",
        F.posexplode(F.slice(inside, 1, negatives)).alias("rank", "negative"),
    ).select(
        "anchor_id",
        "positive_id",
        (F.col("rank") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        "positive_score",
        (-F.col("negative.down")).alias("negative_score"),
    )
