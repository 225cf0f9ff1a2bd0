"""Running a stream with ``foreachBatch`` and per-batch versioned tables.

Each micro-batch reads the state tables its predecessor committed, writes its
outputs and its new state into folders named after its batch id, and Spark's
checkpoint records which batches are committed. A batch that is replayed after
a failure gets the same input and overwrites the same folders, so outputs are
written exactly once and state is never counted twice. All state lives in the
job's folder (shared storage), never in the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cairn.sources.sinks import _hadoop_fs


class BatchTables:
    """Tables versioned by batch id: ``<root>/<name>/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def _started(self, name: str) -> list[int]:
        """The batches that wrote, or began to write, the table; one listing."""
        fs, jpath = _hadoop_fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(jpath)]
        return sorted(int(n[len("batch="):]) for n in names if n.startswith("batch="))

    def _complete(self, name: str, batch_id: int) -> bool:
        fs, marker = _hadoop_fs(self.spark, f"{self.path(name, batch_id)}/_SUCCESS")
        return fs.exists(marker)

    def batches(self, name: str) -> list[int]:
        return [b for b in self._started(name) if self._complete(name, b)]

    def latest(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """The newest version written by a batch earlier than ``before``, or an empty frame."""
        earlier = (b for b in reversed(self._started(name)) if before is None or b < before)
        newest = next((b for b in earlier if self._complete(name, b)), None)
        if newest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name, newest))

    def all(self, name: str, schema: str, before: int | None = None, only: int | None = None) -> DataFrame:
        """The union of the rows that every batch (earlier than ``before``, or ``only`` one) appended."""
        ids = [only] if only is not None else [b for b in self.batches(name) if before is None or b < before]
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(name, b) for b in ids])


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                once: bool = True, output_mode: str = "append") -> None:
    """Runs ``handler`` on every micro-batch of ``stream`` with checkpointed
    progress. With ``once`` the query processes what is available and stops
    (``availableNow``); otherwise it keeps running and this call blocks."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 second")
    query = writer.start()
    query.awaitTermination()
