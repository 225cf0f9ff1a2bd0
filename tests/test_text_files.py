"""Line scans of raw text files: numbering, and the loaders on top of them.

The log lines written here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from cairn.sources.text_files import scan_lines, stream_lines


def _files(contents: dict[str, str]) -> str:
    d = tempfile.mkdtemp(prefix="cairn-text-")
    for name, text in contents.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as f:
            f.write(text)
    return d


def test_lines_are_numbered_per_file(spark):
    big = "".join(f"u{i % 7} t{i % 13} 1 0 {i % 2}\n" for i in range(20000))
    d = _files({"a.log": big, "b.log": "u1 t1 1 0 0\n\nu2 t2 0 0 1\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = scan_lines(spark, d).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.log_file), {})[r.line_no] = r.line
    assert sorted(by_file["a.log"]) == list(range(1, 20001))
    assert all(by_file["a.log"][i + 1] == f"u{i % 7} t{i % 13} 1 0 {i % 2}" for i in range(20000))
    assert by_file["b.log"] == {1: "u1 t1 1 0 0", 2: "", 3: "u2 t2 0 0 1"}


def test_stream_lines_reads_new_files(spark, out_dir):
    d = _files({"1.txt": "a #x\n", "2.txt": "b #y #x\n"})
    q = (stream_lines(spark, d, 1).writeStream.format("parquet").option("path", f"{out_dir}/o")
         .option("checkpointLocation", f"{out_dir}/c").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(f"{out_dir}/o").select(F.col("line")).collect()
    assert sorted(r.line for r in got) == ["a #x", "b #y #x"]
