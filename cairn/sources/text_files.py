"""Raw text files as line tables, in batch and as a stream.

``scan_lines`` turns a folder of text files into ``(log_file, line_no, line)``,
the layout the validating loaders read, so the same jobs run on raw files.
Line numbers are 1-based positions inside each file. They come from the scan
order: every input split is one contiguous block of one file, and the row id
captured at the scan grows by one per line inside it. A table with one row per
block tells how many lines of its file come before, so the text is neither sorted
nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.session import durable

#: Blocks of files whose line counts are sent to all executors; more are joined by a shuffle.
BROADCAST_BLOCKS = 200_000


def scan_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Reads every file under ``path`` as lines (``wholetext`` off, any line ending).

    With ``numbered`` the result is ``(log_file, line_no, line)``; otherwise
    ``(log_file, line)`` without the numbering pass.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value").alias("line"),
    )
    if not numbered:
        return raw.select("log_file", "line")
    # The checkpoint fixes the row ids: another scan could cut the files otherwise.
    raw = durable(raw)
    blocks = raw.groupBy("log_file", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("log_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = durable(blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    blocks = F.broadcast(blocks) if blocks.count() <= BROADCAST_BLOCKS else blocks
    line_no = F.col("_before") + F.col("_rid") - F.col("_first") + 1
    return raw.join(blocks, ["log_file", "_block"]).select("log_file", line_no.alias("line_no"), "line")


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of ``(log_file, line)`` rows,
    one micro-batch per group of new files."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("_metadata.file_path").alias("log_file"), F.col("value").alias("line"))
