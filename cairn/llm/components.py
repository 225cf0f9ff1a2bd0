"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import durable


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node that has a link.

    links: a, b (bigint). Every turn each node takes the smallest label around it, then the
    label of that label, so that long chains shorten by half. Labels are kept in the shared
    checkpoint folder after each turn.
    """
    links = durable(links.union(links.select("b", "a")).toDF("node", "other").where("node <> other").distinct())
    labels = durable(links.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        around = links.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("near"))
        nearer = labels.join(around, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        parents = nearer.select(F.col("node").alias("component"), F.col("component").alias("parent"))
        turned = durable(
            nearer.join(parents, "component", "left").select("node", "before", F.least("component", F.coalesce("parent", "component")).alias("component"))
        )
        labels = turned.select("node", "component")
        if turned.where("before <> component").isEmpty():
            return labels
