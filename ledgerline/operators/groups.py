"""Connected components of a link table, entirely as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(pairs: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node of the component) for linked nodes.

    `pairs` has columns a and b of one orderable type. Alternating star operations hang
    every node under a smaller neighbour until each component is one star around its
    smallest node. Groups are only reduced to their minimum, never collected, so a
    component may hold any share of the rows. Rounds grow with the logarithm of the
    longest chain. Self-links are ignored; an empty table gives an empty result.
    """
    edges = pairs.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct().checkpoint()
    state = None
    while True:
        # Large star: neighbours above a node move under the smallest node it knows.
        both = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        smallest = both.groupBy("node").agg(F.min("parent").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (
            both.where("parent > node").join(smallest, "node")
            .select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct()
        )
        # Small star: a node and its smaller neighbours move under the smallest of them.
        least = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = (
            large.join(least, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent")).where("node <> parent")
            .unionByName(least.select("node", F.col("low").alias("parent"))).distinct()
        )
        edges = small.checkpoint()
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select("node", F.col("parent").alias("component"))
        state = seen
