"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.sources.storage import written


def _follow(parents: DataFrame) -> DataFrame:
    """Let each ``(node, parent)`` name the end of its chain; every step doubles how far it looks."""
    while True:
        further = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        longer = written(parents.join(further, "parent", "left"), "chains")
        parents = longer.select("node", F.coalesce("_next", "parent").alias("parent"))
        if longer.where("_next IS NOT NULL").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in the links ``(a, b)``; the component is its least node.

    Each round merges every node into its least neighbour, if that is smaller,
    and keeps only the links between what is left. So a chain of any length
    takes few rounds, and a round's tables shrink.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    found = nodes.withColumn("component", F.col("node"))
    left = links
    while True:
        left = written(left.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        if left.isEmpty():
            return found
        parents = _follow(left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")))
        ends = [parents.select(F.col("node").alias(c), F.col("parent").alias(f"_{c}")) for c in ("a", "b")]
        left = left.join(ends[0], "a").join(ends[1], "b", "left").select(F.col("_a").alias("a"), F.coalesce("_b", "b").alias("b"))
        moved = found.join(parents.select(F.col("node").alias("component"), "parent"), "component", "left")
        found = written(moved.select("node", F.coalesce("parent", "component").alias("component")), "components")
