"""Session helpers: where jobs put their outputs and durable intermediate tables.

Jobs never create or stop a SparkSession. Everything a job writes that is not an
explicit output path goes below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that it survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext or the ``spark.checkpoint.dir`` setting. Only a
    local-mode session without one gets a fresh folder of its own; on a cluster
    a machine-local folder would be lost with its executor, so it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="cairn-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/cairn/{job}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where later steps must see one fixed assignment of rows to partitions
    (row numbering, ordered scans), and to avoid recomputing long plans after an
    executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or its default parallelism when
    the setting is not a number (some platforms use ``auto``)."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    return int(value) if str(value).isdigit() else spark.sparkContext.defaultParallelism
