"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowscope.session import materialise


def connected_components(spark: SparkSession, links: DataFrame, steps: int | None = None) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two star steps until nothing changes: each node's larger
    neighbours, then its smaller ones, are linked to the smallest neighbour.
    The number of steps grows with the logarithm of a component's size, and no
    step holds a node's neighbours together. Nodes without links are absent.
    With ``steps``, it ends after so many: equal components are then still
    connected, but a large one may have several names.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, state = materialise(spark, edges, "components"), None
    for step in count(1):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u")
        edges = materialise(spark, small.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                            .union(small.select("u", F.col("low").alias("v"))).distinct(), "components")
        if step == steps:
            break
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return ends.union(roots).groupBy("node").agg(F.min("component").alias("component"))
