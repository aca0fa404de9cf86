"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.staging import staged


def _downward(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges as (high, low), without loops and repeats."""
    return (
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where("high > low")
        .distinct()
    )


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node with an edge.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    The number of rounds grows with the logarithm of a component's size, edges
    never outnumber those of the input, and a node with very many edges is
    only aggregated or joined, never gathered.  Null ends are ignored.
    """
    edges = staged(_downward(edges, a, b), "edges")
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = (
            both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        )
        roots = larger.groupBy("high").agg(F.min("low").alias("root"))
        edges = staged(
            larger.join(roots, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
            .where("high > low")
            .union(roots.select("high", "root"))
            .distinct(),
            "edges",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy("high").agg(F.min("low").alias("component")).select(F.col("high").alias("node"), "component").union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
