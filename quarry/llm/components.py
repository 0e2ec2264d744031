"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to ``n - 1`` linked by ``a[i], b[i]``: the smallest node of each one's component."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while True:
            further = label[label]
            if (further == label).all():
                break
            label = further
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``,
    ``b``, longs). Each round every node joins its smallest neighbour and the graph shrinks
    to the nodes that are left; links are summed up before they travel, so a node with very
    many links is no burden. Nodes named by hashes, in no order along the links, shrink the
    graph to a fraction each round."""
    links = stored(links.where("a <> b").distinct(), "links")
    nodes = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .withColumn("component", F.col("node")), "components")
    while not links.isEmpty():
        both = links.unionAll(links.select("b", "a"))
        lower = stored(both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to"))
                       .where(F.col("to") < F.col("from")), "steps")
        # take up to two steps down, and only to nodes that stay where they are
        further = lower.select(F.col("from").alias("to"), F.col("to").alias("beyond"))
        step = (lower.join(further, "to", "left").select("from", F.coalesce("beyond", "to").alias("to"))
                .join(lower.select(F.col("from").alias("to")), "to", "left_anti"))

        def moved(df: DataFrame, column: str) -> DataFrame:
            return (df.join(step.withColumnRenamed("from", column), column, "left")
                    .withColumn(column, F.coalesce("to", column)).drop("to"))

        nodes = stored(moved(nodes, "component"), "components")
        links = stored(moved(moved(links, "a"), "b").where("a <> b").select("a", "b").distinct(), "links")
    return nodes.select("node", "component")
