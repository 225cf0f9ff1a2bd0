"""Ranks all documents for each query text by its words, with terms spread over successive owners.

Documents are indexed in shards: for every term of a query, the documents that hold it. Terms are owned by
stages, rare ones by the first. Bundles of queries go through the stages one after another and carry the scores of the documents
found so far; each owner adds whole-number contributions from its lists. A document is dropped from a bundle once
even the best contributions to come can't lift it among a query's results, so that the long lists
of common terms, which come last, leave little to carry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.tokens import ALNUM, pieces, split_words
from cairn.llm.vector_groups import NO_SCORE, best_columns
from cairn.session import durable, work_dir

#: Owners that a bundle visits, queries in a bundle, and bytes of text in a shard.
STAGES, BUNDLE_ITEMS, SHARD_BYTES = 4, 256, 8 << 20
#: Bits of the filter that keeps words of no query out of the index: 64 a term, up to 32 MB.
FILTER_BITS = 28
#: Terms of all queries that are sent to every task; more are joined by a shuffle.
BROADCAST_TERMS = 500_000
#: No contribution reaches a term's weight times this.
UNIT = 1_000_000
#: A document's length counts for this share of its norm, in hundredths, and the norm for this much against the frequency.
LENGTH_SHARE, NORM = 90, 8

INDEX = "shard bigint, term bigint, rows array<int>, counts array<int>, lengths array<int>, doc_ids array<bigint>"
CARRIED = "bundle int, shard bigint, item_id bigint, rest bigint, rows array<int>, scores array<bigint>"


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each query text, as 64-bit hashes: item_id, term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in pieces(batch.column(1)):
                words = split_words(data, offsets, ALNUM)
                ids = batch.column(0).take(pa.array(begin + words.docs))
                yield pa.record_batch([ids, words.hashes.view(np.int64)], names=["item_id", "term"])

    rows = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    return rows.mapInArrow(split, "item_id bigint, term bigint").distinct()


def term_filter(terms: DataFrame, count: int) -> np.ndarray:
    """A bit for the first bits of every term's hash, in 64-bit words."""
    bits = min(FILTER_BITS, max(10, (64 * count).bit_length()))
    place = F.shiftrightunsigned("term", 64 - bits)
    one = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    found = terms.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def index_shard(doc_ids: np.ndarray, text: pa.Array, wanted: np.ndarray, shard: int) -> pa.RecordBatch:
    """A shard's documents, numbered by doc_id, and a row for each term with the documents that hold it, its
    occurrences in each and their lengths in words. The row without a term has all documents."""
    order, number = np.argsort(doc_ids, kind="stable"), np.empty(len(doc_ids), np.int32)
    number[order] = np.arange(len(order))
    lengths, terms, rows = np.zeros(len(order), np.int32), [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    shift = np.uint64(64 - (len(wanted).bit_length() + 5))
    for begin, end, data, offsets in pieces(text):
        words = split_words(data, offsets, ALNUM)
        lengths[number[begin:end]] = np.diff(words.bounds)
        hashes = words.hashes
        place = hashes >> shift
        keep = (wanted[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
        terms.append(hashes[keep])
        rows.append(number[begin + words.docs[keep]])
    terms, rows = np.concatenate(terms), np.concatenate(rows)
    by = np.lexsort((rows, terms))
    terms, rows = terms[by], rows[by]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(first, append=len(terms)).astype(np.int32)
    terms, rows = terms[first], rows[first]
    starts = np.flatnonzero(np.diff(terms.view(np.int64), prepend=~terms[:1].view(np.int64)) != 0)
    offsets = pa.array(np.concatenate(([0, 0], starts[1:], [len(terms)])) if len(terms) else [0, 0], pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (rows, counts, lengths[rows])]
    every = [pa.array([list(values)] + [None] * len(starts), pa.list_(kind)) for values, kind in ((lengths, pa.int32()), (doc_ids[order], pa.int64()))]
    head = pa.array([True] + [False] * len(starts))
    return pa.record_batch(
        [
            pa.array(np.full(len(starts) + 1, shard)),
            pa.array([None, *terms[starts].view(np.int64).tolist()], pa.int64()),
            lists[0],
            lists[1],
            pa.compute.if_else(head, every[0], lists[2]),
            every[1],
        ],
        names=["shard", "term", "rows", "counts", "lengths", "doc_ids"],
    )


def index_documents(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The inverted index of the documents for the terms that pass the filter, in one pass and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, text = batch.column(0).to_numpy(), batch.column(1)
            for begin, end, _, _ in pieces(text, SHARD_BYTES):
                yield index_shard(ids[begin:end], text.slice(begin, end - begin), shared.value, shard)
                shard += 1

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(run, INDEX)


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes and the joint values of a column of lists."""
    column = column.combine_chunks()
    return np.diff(np.asarray(column.offsets)), np.asarray(column.flatten())


def add_contributions(documents: int, words: int, k: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """An owner's work on one bundle and shard: adds the contributions of its terms to the carried scores."""

    def add(carried: pa.Table, lists: pa.Table) -> pa.Table:
        key = (carried if carried.num_rows else lists).slice(0, 1)
        held, (sizes, owned) = carried["item_id"].to_numpy(), flat(lists["items"])
        items = np.unique(np.concatenate((held, owned)))
        own = np.split(np.searchsorted(items, owned), np.cumsum(sizes)[:-1]) if len(sizes) else []
        (held_sizes, held_rows), (_, held_scores) = flat(carried["rows"]), flat(carried["scores"])
        sizes, rows = flat(lists["rows"])
        scores = np.zeros((len(items), 1 + max(rows.max(initial=0), held_rows.max(initial=0))), np.int64)
        rest = np.zeros(len(items), np.int64)
        at = np.searchsorted(items, held)
        scores[np.repeat(at, held_sizes), held_rows] = held_scores
        rest[at] = carried["rest"].to_numpy()
        rest[np.searchsorted(items, owned)] = flat(lists["later"])[1] * UNIT
        counts, lengths = (flat(lists[name])[1].astype(np.int64) for name in ("counts", "lengths"))
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // words
        gains = np.repeat(lists["weight"].to_numpy(), sizes) * (1000 * UNIT * counts // (1000 * counts + NORM * norm))
        ends = np.cumsum(sizes)
        for at, begin, end in zip(own, ends - sizes, ends, strict=True):
            scores[at[:, None], rows[begin:end]] += gains[begin:end]
        if last:
            item, row = best_columns(np.where(scores > 0, scores, NO_SCORE), k)
        else:
            keep = scores > 0
            if scores.shape[1] >= k:
                keep &= scores + rest[:, None] >= np.partition(scores, -k, axis=1)[:, -k, None]
            item, row = np.nonzero(keep)
        offsets = pa.array(np.searchsorted(item, np.arange(len(items) + 1)), pa.int32())
        return pa.table(
            {
                "bundle": pa.array(np.full(len(items), key["bundle"][0].as_py(), np.int32)),
                "shard": pa.array(np.full(len(items), key["shard"][0].as_py())),
                "item_id": items,
                "rest": rest,
                "rows": pa.ListArray.from_arrays(offsets, pa.array(row.astype(np.int32))),
                "scores": pa.ListArray.from_arrays(offsets, pa.array(scores[item, row])),
            }
        )

    return add


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each query text.

    docs: doc_id, text; items: item_id, text; other columns are ignored. Terms are runs of letters, digits and
    non-ASCII characters, with A-Z in lower case. A term in ``df`` of N documents weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and
    a document gains by it as its occurrences grow against the document's length; all sums are whole numbers, so
    that results don't depend on their order.

    Null and empty texts have no terms: they are neither found nor counted. Rows with a null id are left out. Repeated rows of an
    item_id are one query with the terms of all; rows of one doc_id are documents of their own. Ties go to the
    smaller doc_id. Documents with a score of 0 are not returned, and so queries without known terms have no rows.

    Returns item_id, rank (from 1), doc_id, score.
    """
    spark = docs.sparkSession
    terms = durable(item_terms(items))
    count = terms.count()
    folder = work_dir(spark, "index")
    index_documents(docs, term_filter(terms, count)).write.parquet(folder)
    index = spark.read.schema(INDEX).parquet(folder)
    shards, lists = index.where("term IS NULL"), index.where("term IS NOT NULL")
    total = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)
    documents, words = shards.agg(F.sum(F.size(F.filter("lengths", lambda x: x > 0))), F.sum(total)).first()
    documents, words = documents or 0, words or 1

    found = lists.groupBy("term").agg(F.sum(F.size("rows")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(float(documents)) + 2) / (2 * F.col("df").cast("double") + 1)))
    # Each stage owns the terms that are about as many times as common as those of the one before.
    stage = F.least(F.lit(STAGES - 1), F.floor(STAGES * F.log("df") / F.log(F.lit(documents + 1.5)))).cast("int")
    owned = terms.join(found, "term").select("item_id", "term", weight.alias("weight"), stage.alias("stage")).where("weight > 0")
    to_come = Window.partitionBy("item_id").orderBy("stage").rangeBetween(1, Window.unboundedFollowing)
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(-(-items.count() // BUNDLE_ITEMS) or 1)).cast("int")
    owned = owned.select("*", bundle.alias("bundle"), F.coalesce(F.sum("weight").over(to_come), F.lit(0)).alias("later"))
    owners = owned.groupBy("stage", "bundle", "term", "weight").agg(F.collect_list(F.struct("item_id", "later")).alias("items"))
    owners = durable(owners.withColumns({"later": F.col("items.later"), "items": F.col("items.item_id")}))

    carried = spark.createDataFrame([], CARRIED)
    for stage in range(STAGES):
        own = owners.where(F.col("stage") == stage)
        own = lists.join(F.broadcast(own) if count <= BROADCAST_TERMS else own, "term")
        add = add_contributions(documents, words, k, stage == STAGES - 1)
        carried = carried.groupBy("bundle", "shard").cogroup(own.groupBy("bundle", "shard")).applyInArrow(add, CARRIED)

    best = carried.select("shard", "item_id", F.explode(F.arrays_zip("rows", "scores")).alias("one"))
    best = best.join(shards.select("shard", "doc_ids"), "shard").select(
        "item_id", F.get("doc_ids", F.col("one.rows")).alias("doc_id"), F.col("one.scores").alias("score")
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
