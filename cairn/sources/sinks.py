"""Sinks: delimited text, month folders, replaced tables, versioned tables and
Hadoop SequenceFiles.

Writers run on the executors and never gather rows on the driver. Every writer
takes its target path as an argument and only ever replaces that path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_lines(line: Column, df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes one text line per row; ``overwrite`` replaces earlier output in ``path``."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_partitioned_text(line: Column, df: DataFrame, path: str, by: list[str]) -> None:
    """Writes text lines into one sub-folder per value of the ``by`` columns.

    Rows are clustered by the folder columns first so that each task writes few
    files instead of one file per folder per task.
    """
    (
        df.select(*[F.col(c) for c in by], line.alias("value"))
        .repartition(*by)
        .write.mode("overwrite")
        .partitionBy(*by)
        .text(path)
    )


def write_partitioned_table(df: DataFrame, path: str, by: list[str]) -> None:
    """Writes Parquet with one folder per value of ``by`` (e.g. ``year=2020/month=3``)."""
    df.repartition(*by).write.mode("overwrite").partitionBy(*by).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Drops and recreates the Parquet table at ``path`` with the rows of ``df``.

    ``df`` must not be read from ``path`` itself: Spark refuses to overwrite a
    path that the plan reads, and doing so would destroy the input.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_versions(spark: SparkSession, base: str) -> list[int]:
    """Committed versions ``v<N>`` of the versioned table at ``base``, ascending."""
    fs, jpath = _hadoop_fs(spark, base)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[1:]))
    return sorted(out)


def write_new_version(df: DataFrame, base: str) -> tuple[int, DataFrame]:
    """Writes ``df`` as the next version ``v<N+1>`` of the table at ``base``.

    Earlier versions, including the one ``df`` may be reading, are never touched.
    A version counts once its ``_SUCCESS`` marker exists, so a failed write is
    invisible and the next attempt writes the same number again.
    """
    spark = df.sparkSession
    versions = list_versions(spark, base)
    n = (versions[-1] + 1) if versions else 1
    path = f"{base.rstrip('/')}/v{n}"
    df.write.mode("overwrite").parquet(path)
    return n, spark.read.parquet(path)


# ---------------------------------------------------------------- SequenceFiles

_SEQ_BINARY_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"


def _text_writable(c: Column) -> Column:
    """Serialized Hadoop ``Text`` as bytes: a variable-length byte count, then UTF-8."""
    data = F.encode(c, "UTF-8")
    n = F.octet_length(data)

    def be(width: int) -> Column:
        return F.unhex(F.lpad(F.hex(n), 2 * width, "0"))

    head = (
        F.when(n <= 127, be(1))
        .when(n < 1 << 8, F.concat(F.unhex(F.lit("8F")), be(1)))
        .when(n < 1 << 16, F.concat(F.unhex(F.lit("8E")), be(2)))
        .when(n < 1 << 24, F.concat(F.unhex(F.lit("8D")), be(3)))
        .otherwise(F.concat(F.unhex(F.lit("8C")), be(4)))
    )
    return F.concat(head, data)


def export_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Writes ``(key BIGINT, value STRING)`` rows into the folder ``path`` as uncompressed SequenceFiles
    with ``LongWritable`` keys and ``Text`` values, replacing what an earlier export left there.

    The files are written beside the folder and moved in once they are complete, so a failed export leaves
    the earlier one as it was. Keys and values are serialized JVM-side (8-byte big-endian keys, Hadoop
    ``Text`` values) and the raw pairs are written through Hadoop's binary SequenceFile output format,
    which records the declared key and value classes in the file header. PySpark itself would write small
    integers as ``IntWritable``, hence the raw route.
    """
    spark = df.sparkSession
    target = f"{path.rstrip('/')}.{uuid.uuid4().hex[:12]}"
    raw = df.select(
        F.unhex(F.lpad(F.hex(F.col(key).cast("bigint")), 16, "0")).alias("k"),
        _text_writable(F.col(value)).alias("v"),
    )
    pairs = raw.rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(
        target,
        _SEQ_BINARY_FORMAT,
        keyClass="org.apache.hadoop.io.BytesWritable",
        valueClass="org.apache.hadoop.io.BytesWritable",
        conf={
            "mapreduce.output.seqbinaryoutputformat.key.class": "org.apache.hadoop.io.LongWritable",
            "mapreduce.output.seqbinaryoutputformat.value.class": "org.apache.hadoop.io.Text",
            "mapreduce.output.fileoutputformat.compress": "false",
        },
    )
    # Overwriting with no rows empties the folder; a partitioned write leaves no file of its own.
    empty = spark.createDataFrame([], "value string, part int")
    empty.write.mode("overwrite").partitionBy("part").text(path)
    fs, new = _hadoop_fs(spark, target)
    folder = _hadoop_fs(spark, path)[1]
    for st in fs.listStatus(new):
        if st.getPath().getName().startswith("part-"):
            fs.rename(st.getPath(), folder)
    fs.delete(new, True)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Reads a folder of ``LongWritable``/``Text`` SequenceFiles as ``(key, value)`` rows."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "key bigint, value string")
