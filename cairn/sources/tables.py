"""Raw input tables and their explicit schemas.

Each table is one Parquet dataset (a file or a folder) named ``<name>.parquet``
inside a data folder. Reading with a declared schema skips inference and makes
a drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_file string, line_no bigint, line string"

SCHEMAS: dict[str, str] = {
    "listen_lines": LOG_LINES,
    "sale_log": LOG_LINES,
    "search_lines": LOG_LINES,
    "dated_listen_lines": LOG_LINES,
    "recent_search_lines": LOG_LINES,
    "post_stream": "arrival_seq bigint, ts timestamp, author string, value string",
    "point_stream": "arrival_seq bigint, ts timestamp, source string, line string",
    "topic_log": "seq bigint, ts timestamp, kind string, topic string, client string, payload string",
    "store_cells": "table_name string, row_key binary, family string, qualifier string, "
    "value binary, version_ts timestamp",
    "cell_mutations": "seq bigint, op string, table_name string, row_key binary, family string, "
    "qualifier string, value binary, delta bigint",
    "matrix_lines": "matrix_name string, line_no bigint, line string",
    "int_vectors": "vec_id bigint, set_name string, vec array<bigint>",
    "price_list": "change_id bigint, product string, price double, changed_at timestamp",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads table ``name`` as a file stream: new files become new micro-batches.

    The path is given as a glob so that a single-file table and a folder of
    files are both accepted by the file stream source.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name) + "*")
