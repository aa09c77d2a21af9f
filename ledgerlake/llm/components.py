"""Connected components of a large graph, as rounds of joins and minima.

Each round makes every node's larger neighbours point to its smallest one,
then does the same among the smaller ones, until each component is a star
around its smallest id.  A node's minimum is combined before the shuffle and
joined back, so that a node with very many links is split like any other
skewed join key.  Only the number of changed links comes back to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``; the component is its smallest id.

    Links from a node to itself, repeated links and links with a NULL end are
    ignored; nodes that only such links name are left out.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
        links = stored(_small_star(_large_star(links)), "links")


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours to the smallest of the node and its neighbours."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    from_below = links.join(least, links.b == least.node, "left")
    # A link (a, b) has a > b, so a is a larger neighbour of b.
    return from_below.select("a", F.coalesce("least", "b").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = links.join(least, links.a == least.node)
    smaller = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least.select("node", "least")).distinct()
