"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach over ``links`` (a, b: long).

    Returns ``node`` and ``root`` for every node with a link to another node.
    The graph is rewired towards stars by alternating large-star and small-star
    steps (Kiveris et al., 2014), each a grouped minimum and a join, until
    nothing changes. A node of many links is pre-aggregated before the shuffle,
    and adaptive execution can split its join.
    """
    edges = materialize(links.where("a <> b")
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = materialize(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
