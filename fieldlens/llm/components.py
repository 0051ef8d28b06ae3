"""Connected components of large graphs through joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node in ``links`` (columns ``a, b``); the label is the smallest
    node that can be reached.

    Each round gives nodes the smallest label of their neighbours, and then the label of the
    node that they are labelled with, which shortens long chains quickly. Labels are stored
    after each round, and nothing is gathered on the driver but whether one changed.
    """
    links = links.select("a", "b")
    edges = stored(links.union(links.select("b", "a")).distinct(), "graph-edges")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")), "labels")
    while True:
        offered = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("offer"))
        best = labels.join(offered, labels["node"] == offered["a"]).select(
            "node", F.least("label", "offer").alias("label"), F.col("label").alias("before")
        )
        best = stored(best, "labels")
        target = best.select(F.col("node").alias("via"), F.col("label").alias("further"))
        labels = stored(
            best.join(target, F.col("label") == F.col("via")).select("node", F.col("further").alias("label"), "before"), "labels"
        )
        if labels.where("label != before").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
