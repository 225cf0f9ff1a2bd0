"""Order-dependent operators: dense row positions, ranks, ordered prefix scans,
top-k and sortedness checks.

A global ``row_number()`` without a partition sends every row to one task. The
operators here instead range-partition on the full ordering key, number rows
inside each partition with ``monotonically_increasing_id`` (partition id in the
upper bits, position in the lower 33) and add per-partition offsets from a table
with one row per partition. The partition assignment is pinned by a reliable
checkpoint so that the offsets and the numbering always agree, even when an
executor is lost and tasks are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import durable, shuffle_partitions

_LOW_BITS = (1 << 33) - 1


def _sort_cols(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def ordered_partitions(df: DataFrame, order: list[Column | str], n_partitions: int | None = None) -> DataFrame:
    """Range-partitions ``df`` on ``order``, sorts each partition and adds
    ``_pid`` (partition index) and ``_idx`` (position inside the partition).

    ``order`` should be a total order (unique keys) so that the numbering is
    deterministic. The result is checkpointed.
    """
    n = n_partitions or shuffle_partitions(df.sparkSession)
    cols = _sort_cols(order)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumn("_mid", mid)
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    ).drop("_mid")
    return durable(numbered)


def _partition_offsets(parts: DataFrame) -> DataFrame:
    """``(_pid, _off)``: rows in all earlier partitions. One row per partition."""
    counts = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))


def with_row_index(df: DataFrame, order: list[Column | str], name: str = "pos",
                   n_partitions: int | None = None) -> DataFrame:
    """Adds a dense 0-based position ``name`` following ``order`` (ascending
    unless the columns say otherwise). Positions run 0..N-1 without gaps.

    The offsets table has one row per partition, so broadcasting it is bounded
    by the partition count, not by the data.
    """
    parts = ordered_partitions(df, order, n_partitions)
    offsets = _partition_offsets(parts)
    out = parts.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_idx"))
    return out.drop("_pid", "_idx", "_off")


def rank_rows(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """1-based rank over a total order, as a ``BIGINT`` column."""
    ranked = with_row_index(df, order, name)
    return ranked.withColumn(name, F.col(name) + 1)


def top_k(df: DataFrame, order: list[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps
    its own best ``k`` and only ``k`` rows per task reach the final merge.
    """
    cols = _sort_cols(order)
    best = df.orderBy(*cols).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("bigint"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column | str], k: int,
                    name: str = "rank") -> DataFrame:
    """The best ``k`` rows of each group with a 1-based rank.

    The ``rank <= k`` filter over ``row_number`` is planned with a per-task group
    limit before the shuffle, so a large group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*_sort_cols(order))
    ranked = df.withColumn(name, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(name) <= k)


def prior_running_max(df: DataFrame, order_col: str, value_col: str, name: str,
                      n_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the largest ``value_col`` among rows earlier in
    ``order_col`` order (null for the first row). ``order_col`` must be unique.

    A distributed prefix scan: per-partition maxima are combined over the
    partition table (one row per partition) and each partition scans only its
    own range of rows.
    """
    parts = ordered_partitions(df, [order_col], n_partitions)
    pmax = parts.groupBy("_pid").agg(F.max(value_col).alias("_pmax"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prev = pmax.select("_pid", F.max("_pmax").over(before).alias("_prev"))
    scan = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    out = parts.withColumn("_run", F.max(value_col).over(scan)).join(F.broadcast(prev), "_pid", "left")
    return out.withColumn(name, F.greatest("_run", "_prev")).drop("_pid", "_idx", "_prev", "_run")


def with_neighbour(df: DataFrame, order: list[str], columns: list[str], name: str, ahead: bool = False) -> DataFrame:
    """Adds ``name``: a struct of ``columns`` of the previous row in a total order (of
    the next one with ``ahead``), null where there is none.

    The rows at the edges of the partitions are passed on through a table with one
    row per partition, so a key that holds most rows is still spread by its order. The
    partition columns ``_pid`` and ``_idx`` stay, for :func:`carry_forward`.
    """
    parts, own = ordered_partitions(df, order), F.struct(*columns)
    edge, near = (F.min_by, F.lead) if ahead else (F.max_by, F.lag)
    edges = parts.groupBy("_pid").agg(edge(own, "_idx").alias("_edge"))
    edges = edges.select("_pid", near("_edge").over(Window.orderBy("_pid")).alias("_edge"))
    out = parts.withColumn(name, near(own).over(Window.partitionBy("_pid").orderBy("_idx")))
    return out.join(F.broadcast(edges), "_pid").withColumn(name, F.coalesce(name, "_edge")).drop("_edge")


def carry_forward(parts: DataFrame, value: str, name: str) -> DataFrame:
    """Adds ``name``: the latest ``value`` that isn't null, up to and with the row itself, over the
    order of rows numbered by ``_pid`` and ``_idx``, which are dropped."""
    known = parts.groupBy("_pid").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_idx"))).alias("_last"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    known = known.select("_pid", F.last("_last", ignorenulls=True).over(earlier).alias("_last"))
    running = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = parts.withColumn(name, F.last(value, ignorenulls=True).over(running)).join(F.broadcast(known), "_pid")
    return out.withColumn(name, F.coalesce(name, "_last")).drop("_pid", "_idx", "_last")


def is_sorted(values: Column, ascending: bool = True) -> Column:
    """True when adjacent elements of the array never decrease (or never
    increase); ties pass, as do empty and one-element arrays."""
    n = F.size(values)
    left = F.slice(values, 1, n - 1)
    right = F.slice(values, 2, n - 1)
    pairs = F.zip_with(left, right, (lambda a, b: a <= b) if ascending else (lambda a, b: a >= b))
    return F.when(n < 2, F.lit(True)).otherwise(F.forall(pairs, lambda ok: ok))
