"""Connected components of large graphs, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.shared import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: (node, component).

    Large-star and small-star steps (Kiveris et al., 2014) in turn hang every
    node under the smallest one near it, until nothing changes. Nodes in no
    link have no row.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Every neighbour larger than a node moves to the node's smallest neighbour.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
        # A node and its smaller neighbours move to the smallest of these.
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        hung = moved.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = store(hung.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
