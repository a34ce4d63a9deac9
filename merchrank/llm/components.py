"""Connected components of a graph that is given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchrank.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the rows (a, b); the component is
    its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node around it.  Stars that result shorten paths quickly, so
    even long chains need few rounds.  A node with very many links is summed up
    by a partial aggregate, and the join back splits it where it is skewed.
    NULL nodes and links of a node to itself are left out.
    """
    edges = stored(links.select("a", "b").where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        # A star forest has one edge per node that isn't its component's
        # smallest, and a round leaves it as it is.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return _with_roots(edges)
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where(F.col("u") != F.col("v")).distinct())
        small_least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(small_least, "u")
        edges = stored(small.select("u", F.col("m").alias("v"))
                       .union(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
                       .where(F.col("u") != F.col("v")).distinct(), "links")


def _with_roots(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
