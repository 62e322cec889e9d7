"""Connected components of a graph of links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.lineage import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it can reach.

    Each pass lowers a node's label to the smallest label beside it, then to that label's own
    label, so labels travel ever longer ways. Labels are checkpointed after each pass; only a
    flag that says whether one changed reaches the caller.
    """
    both = checkpoint(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy("a").agg(F.min("b").alias("near"))
    labels = checkpoint(labels.select(F.col("a").alias("node"), F.least("a", "near").alias("root"), F.lit(True).alias("moved")))
    while not labels.where("moved").isEmpty():
        now = labels.select("node", "root")
        beside = both.join(now, both["b"] == now["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = now.join(beside, now["node"] == beside["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = now.select(F.col("node").alias("up"), F.col("root").alias("top"))
        jumped = lower.join(above, lower["root"] == above["up"])
        labels = checkpoint(jumped.select("node", F.least("root", "top").alias("root"), (F.least("root", "top") < F.col("old")).alias("moved")))
    return labels.select("node", "root")
