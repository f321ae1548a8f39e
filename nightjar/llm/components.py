"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.scratch import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every end of an edge ``a, b``; the component is its least node.

    Each round gives a node the least label among its neighbours, then the label of that
    label, so the rounds grow with the logarithm of the longest chain. Labels stay
    distributed and are written after each round.
    """
    both = scratch.keep(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = scratch.keep(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("was"),
            F.least("component", "near").alias("at"))
        above = labels.select(F.col("node").alias("at"), F.col("component").alias("jump"))
        following = scratch.keep(lower.join(above, "at").select(
            "node", F.least("at", "jump").alias("component"), "was"))
        changed = following.where("component != was").limit(1).count()
        scratch.drop(labels)
        labels = following.drop("was")
        if not changed:
            scratch.drop(both)
            return labels
