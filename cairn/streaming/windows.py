"""Event-time window aggregation with exact per-row lateness.

Per micro-batch: drop redeliveries and late rows, aggregate the batch into
partial window counts, merge them into the open-window state, emit the windows
that can no longer change and keep the rest as the next state. A window
``[start, end)`` is closed once ``end`` is at or before the largest event time
seen minus the allowed delay: any later row with an earlier ``ts`` is late.

The state holds open windows only, so its size is bounded by the delay, not by
the length of the stream. When the input is exhausted (``availableNow`` run
finished), the open windows are final as well and are reported with the
emitted ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.streaming.ordered import new_rows, read_progress, with_lateness, write_progress
from cairn.streaming.runner import BatchTables, run_batches


class WindowedJob:
    """A windowed aggregation over an arrival-ordered stream.

    ``partials(rows)`` turns on-time rows into ``(window_start, window_end,
    *keys, *measures)``; measures are summed when merged. ``close(windows,
    batch_id, tables, commit)`` turns closed windows into output rows; it may
    carry state across batches in ``tables`` (committed only when ``commit``).
    """

    def __init__(self, spark: SparkSession, out: str, keys: list[str], measures: list[str], state_schema: str,
                 partials: Callable[[DataFrame], DataFrame],
                 close: Callable[[DataFrame, int, BatchTables, bool], DataFrame], output_schema: str,
                 delay_seconds: int = 3600):
        self.spark, self.keys, self.measures = spark, keys, measures
        self.tables = BatchTables(spark, out)
        self.out = out
        self.state_schema, self.output_schema = state_schema, output_schema
        self.partials, self.close, self.delay = partials, close, delay_seconds

    def _merge(self, state: DataFrame, part: DataFrame) -> DataFrame:
        group = ["window_start", "window_end", *self.keys]
        both = state.unionByName(part)
        return both.groupBy(*group).agg(*[F.sum(m).cast("bigint").alias(m) for m in self.measures])

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        prev = read_progress(self.tables, batch_id)
        rows = new_rows(batch, self.tables, batch_id, prev[0], in_order=True).persist()
        on_time = with_lateness(rows, prev[1], self.delay).where(~F.col("late"))
        part = self.partials(on_time)
        state = self.tables.latest("open", self.state_schema, before=batch_id)
        merged = self._merge(state, part).persist()
        max_us = write_progress(self.tables, batch_id, rows, prev)
        if max_us is None:
            closed_cut = None
        else:
            closed_cut = F.timestamp_micros(F.lit(max_us)) - F.expr(f"INTERVAL {int(self.delay)} SECONDS")
        is_closed = (F.col("window_end") <= closed_cut) if closed_cut is not None else F.lit(False)
        self.tables.write("emitted", batch_id, self.close(merged.where(is_closed), batch_id, self.tables, True))
        self.tables.write("open", batch_id, merged.where(~is_closed))
        merged.unpersist()
        rows.unpersist()

    def run(self, stream: DataFrame, continuous: bool = False) -> DataFrame:
        """Processes the available input and returns the result; with
        ``continuous`` keeps running on new input (the call then blocks)."""
        run_batches(stream, self.handle, f"{self.out}/_checkpoint", once=not continuous)
        return self.result()

    def result(self) -> DataFrame:
        """Emitted windows plus the still-open ones, final once the input is exhausted."""
        emitted = self.tables.all("emitted", self.output_schema)
        ids = self.tables.batches("open")
        if not ids:
            return emitted
        last = ids[-1]
        open_now = self.tables.latest("open", self.state_schema)
        return emitted.unionByName(self.close(open_now, last + 1, self.tables, False).select(*emitted.columns))
