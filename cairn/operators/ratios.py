"""Scaled shares of a table's rows that meet given conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hit_ratios(rows: DataFrame, predicates: dict[str, tuple[Column | str, float]]) -> DataFrame:
    """Per predicate, a name with a condition on ``rows`` and a scale: the rows, those that
    meet the condition (a null result doesn't), and ``scale`` times their share, null without rows.

    All predicates are counted in one pass, and each task sends one row.
    """
    conditions = [F.expr(c) if isinstance(c, str) else c for c, _ in predicates.values()]
    hits = [F.count_if(c).cast("bigint").alias(f"_{k}") for k, c in enumerate(conditions)]
    counted = rows.agg(F.count(F.lit(1)).alias("n_rows"), *hits)
    per_name = [
        F.struct(F.lit(name).alias("predicate"), "n_rows", F.col(f"_{k}").alias("n_hits"), F.lit(float(scale)).alias("scale"))
        for k, (name, (_, scale)) in enumerate(predicates.items())
    ]
    ratio = F.try_divide(F.col("scale") * F.col("n_hits"), F.col("n_rows")).alias("ratio")
    return counted.select(F.inline(F.array(*per_name))).select("predicate", "n_rows", "n_hits", ratio)
