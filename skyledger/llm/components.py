"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` in either order.  Links are rewired
    towards the smallest neighbour (alternating "large star" and "small star"
    steps) until every node hangs on its component's smallest node.  Each step
    takes minima and equality joins, so a node with very many links is never
    gathered in one place.  Nodes without a link are not listed.
    """
    edges = saved(_ordered(links), "links")
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _ordered(large)
        parent = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(parent, "b").select("a", "b", "least")
        rewired = saved(_ordered(small.select(F.col("least").alias("a"), "b")
                                 .unionByName(small.select("a", F.col("least").alias("b")))), "links")
        settled = not rewired.join(edges, ["a", "b"], "left_anti").take(1) \
            and not edges.join(rewired, ["a", "b"], "left_anti").take(1)
        edges = rewired
        if settled:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, loops dropped."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
