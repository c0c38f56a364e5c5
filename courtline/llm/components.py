"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has columns ``a`` and ``b``.  Returns ``node, component``.  Each pass takes the
    smallest label among a node's neighbours and then the label of that label, so long chains
    shrink geometrically.  Every pass is checkpointed; nodes and edges stay in Spark.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        onward = labels.select(F.col("node").alias("lower"), F.col("component").alias("onward"))
        stepped = lower.join(onward, "lower", "left").select(
            "node", F.least("lower", "onward").alias("component"), (F.least("lower", "onward") < F.col("component")).alias("moved")
        ).checkpoint()
        labels = stepped.select("node", "component")
        if stepped.where("moved").isEmpty():
            return labels
