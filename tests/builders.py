"""Builds small input folders in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from cairn.sources.tables import SCHEMAS


def folder(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Writes each table (rows in its declared schema order) and returns the folder."""
    d = tempfile.mkdtemp(prefix="cairn-in-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def lines(*texts: str, log_file: str = "f1.log") -> list[tuple]:
    return [(log_file, i + 1, t) for i, t in enumerate(texts)]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
