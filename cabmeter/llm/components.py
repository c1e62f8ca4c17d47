"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.rows import stored


def _centre(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest node among u and its partners."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the smallest node it can reach.

    Alternates two rewrites of the edge list until it stops changing: hang all
    larger partners of a node onto its smallest partner, then all smaller ones.
    The number of rounds grows with the logarithm of the graph's size.  Each
    round is one grouped minimum and one join, whose skewed side adaptive
    execution can split, and its edges are stored in the shared folder.

    Returns (node, component); nodes without a link to another node are absent.
    Links with a NULL end or to the node itself are ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _centre(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _centre(large)
        hung = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        edges = stored(hung.where("u != v").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
