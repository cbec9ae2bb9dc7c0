"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricefold.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """For an edge list (a, b): one row per node with the smallest node it is
    connected to, as (node, component).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest neighbour.  The number
    of edges never grows, and each round is written to the shared folder, so a
    lost executor costs one round at most.
    """
    ordered = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stage_table(ordered(edges), "edges"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").where("b <> least").union(least)
        edges = stage_table(ordered(small.toDF("a", "b")), "edges")
