"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id it can reach: id, component.

    ``links`` has integer columns a and b. Each round points every node's
    larger neighbours, and then the node itself with its smaller ones, to the
    smallest id around (the large-star and small-star steps), until all point
    straight at their component's smallest id. Rounds grow with the logarithm of the largest component's size.
    The minimum of a node's neighbours is aggregated before the join, so a node
    with very many links is never gathered in one task.
    """
    def to_smallest(edges: DataFrame, others: DataFrame) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return others.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))

    def unfinished(edges: DataFrame) -> bool:
        """Whether a node has two links to smaller ones, or one that leads on."""
        ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
            edges.select(F.col("b").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))
        nodes = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
        return not nodes.where("down > 1 or (down = 1 and up = 1)").isEmpty()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored(edges, "links")
    while unfinished(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both, both.where("b > a")).where("a <> b").distinct()
        own = large.groupBy("a").agg(F.min("b").alias("b"))
        small = to_smallest(large, large).where("a <> b").unionByName(own).distinct()
        edges = stored(small, "links")
    roots = edges.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
