"""Arrival-ordered streams with event-time lateness.

Rows arrive in ``arrival_seq`` order; rows repeating an ``arrival_seq`` are
redeliveries and count once. A row is late when its ``ts`` is more than the
allowed delay before the largest ``ts`` of all rows that arrived before it.
That rule is per row, so within a micro-batch it is evaluated with a
distributed prefix maximum over ``arrival_seq``, and across batches through a
small progress record ``(max_seq, max_us)`` committed with each batch. The
largest ``ts`` is kept as microseconds since 1970, which no time zone can shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordering import prior_running_max
from cairn.streaming.runner import BatchTables

PROGRESS_SCHEMA = "max_seq bigint, max_us bigint"


def read_progress(tables: BatchTables, batch_id: int) -> tuple[int | None, int | None]:
    row = tables.latest("progress", PROGRESS_SCHEMA, before=batch_id).first()
    return (row.max_seq, row.max_us) if row else (None, None)


def new_rows(batch: DataFrame, tables: BatchTables, batch_id: int, max_seq: int | None, in_order: bool = False,
             key: str = "arrival_seq") -> DataFrame:
    """The batch without redeliveries: one row per key, none that an earlier batch had.

    Redeliveries are whole copies of a row, so ``distinct`` removes them within a batch. Files
    may come in any order: a row below the largest key seen is dropped only if its own key was seen. Jobs
    whose windows close as rows arrive (``in_order``) can't take such a row any more, and fail.
    """
    rows = batch.distinct()
    if max_seq is None:
        return rows
    behind = rows.where(F.col(key) <= F.lit(max_seq))
    first = behind.agg(F.min(key)).first()[0]
    if first is None:
        return rows
    seen = tables.all("seen", f"{key} bigint", before=batch_id).where(F.col(key) >= F.lit(first))
    if in_order and not behind.join(seen, key, "left_anti").isEmpty():
        raise ValueError(f"rows with a {key} of up to {max_seq} arrived after later ones; deliver files in order")
    return rows.join(seen, key, "left_anti")


def with_lateness(rows: DataFrame, prev_max_us: int | None, delay_seconds: int,
                  key: str = "arrival_seq", ts: str = "ts") -> DataFrame:
    """Adds ``late``: ``ts`` more than ``delay_seconds`` before the largest
    ``ts`` of all earlier arrivals (earlier batches included)."""
    scanned = prior_running_max(rows, key, ts, "_prior_ts")
    prior = F.greatest(F.col("_prior_ts"), F.timestamp_micros(F.lit(prev_max_us))) if prev_max_us is not None else F.col("_prior_ts")
    late = prior.isNotNull() & (F.col(ts) < prior - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
    return scanned.withColumn("late", late).drop("_prior_ts")


def write_progress(tables: BatchTables, batch_id: int, rows: DataFrame, prev: tuple, key: str = "arrival_seq",
                   ts: str = "ts") -> int | None:
    """Commits the batch's progress; returns the largest ``ts`` seen so far, in microseconds."""
    prev_seq, prev_us = prev
    agg = rows.agg(F.max(key).alias("s"), F.unix_micros(F.max(ts)).alias("us")).first()
    seqs = [v for v in (prev_seq, agg.s) if v is not None]
    marks = [v for v in (prev_us, agg.us) if v is not None]
    rec = (max(seqs) if seqs else None, max(marks) if marks else None)
    tables.write("seen", batch_id, rows.select(key))
    tables.write("progress", batch_id, rows.sparkSession.createDataFrame([rec], PROGRESS_SCHEMA))
    return rec[1]
