"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges in both directions with the smallest neighbour of their first node, or the node itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (``a``, ``b``), named by its smallest node.

    Alternates two steps until nothing changes: tie each node's larger neighbours to its
    smallest neighbour, then tie the node and its smaller neighbours to it.  Chains
    shorten by half or more each time, and no node's neighbours are ever gathered in a list.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges, before = stored(spark, edges.distinct(), "components"), None
    while True:
        large = _with_least(edges).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(least, "a")
        small = tied.select("b", "least").union(tied.select("a", "least")).toDF("a", "b")
        edges = stored(spark, small.where("a <> b").distinct(), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after
