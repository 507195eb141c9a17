"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its least node.

    Each round takes the least label among neighbours, then that label's own
    label, so labels travel twice as far every round. A round's result is a
    written table.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("next")).union(links.select("b", "a"))
    both = stored(both.distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.min("next").alias("_least")).select("node", F.least("node", "_least").alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("next"), "component"), "next").groupBy("node").agg(F.min("component").alias("_near"))
        new = labels.join(near, "node").select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("_least"))
        jump = labels.select(F.col("node").alias("_least"), F.col("component").alias("_jump"))
        new = stored(new.join(jump, "_least").select("node", "_old", F.least("_least", "_jump").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where(F.col("_old") != F.col("component")).isEmpty():
            return labels
