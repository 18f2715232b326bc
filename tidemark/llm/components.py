"""Connected components of an edge table, by joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import stage


def _towards_least(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of each node at the least of them.

    ``edges`` holds (a, b). One step moves the larger neighbours of a node
    (seen from both ends), the other its smaller ones and the node itself.
    """
    if smaller_only:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        around = edges.select("a", "b").union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    joined = around.join(least, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(least.select("a", F.col("_least").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b): the least node it is connected to.

    Alternates the two steps above until nothing changes, which takes a number
    of rounds that grows with the logarithm of the node count. Each round is
    written to the shared checkpoint folder, so a lost executor costs one round
    at most. Nodes without an edge to another node don't appear.
    """
    spark = edges.sparkSession
    current = stage(spark, edges.where("a <> b").select("a", "b").distinct(), "components")
    before = None
    while True:
        current = stage(spark, _towards_least(_towards_least(current, False), True), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
