"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so a rerun, or a retry after the loss of an
    executor, picks the same ones. Rows with a null label or key are left out.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"))
    return (
        # A classifier has few labels; sending their counts spares a shuffle of all rows by label.
        rows.join(F.broadcast(counts), rows[label] == counts["_label"])
        .where(uniform(F.col(key)) * F.col("_rows") < per_label)
        .drop("_label", "_rows")
    )


def uniform(key: Column, seed: int = 0) -> Column:
    """A number from 0 to 1 (exclusive) fixed by the key."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(1 << 53)


def crc_remainder(key: Column, divisor: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``divisor``."""
    return F.crc32(key.cast("string").cast("binary")) % divisor
