"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Components of the links (``a``, ``b``) by alternating large-star and small-star rounds.

    A large star ties every larger neighbour of a node to the node's smallest neighbour, a small star every smaller
    one and the node itself. Both keep the components, and the rounds end when each node hangs on the smallest of its
    component. Each round reads the written links of the one before; only a checksum reaches the driver. A node with
    very many links is one minimum per task, and its rows are spread by the joins.

    Returns (``node``, ``component``) for every node that has a link to another.
    """
    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct(), "links")
    before = None
    while before != (before := stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        stars = written(small.select("link.a", "link.b").filter("a > b").distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
