"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from staylytics.llm.storage import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach: (node, component).

    Each turn hangs a node's larger neighbours, then its smaller ones, below
    the smallest neighbour, until only stars are left; the number of turns
    grows with the logarithm of the longest chain.  Neighbours are never
    gathered in one row, so a node may have any number of them.
    """
    edges = materialise(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").where("a <> b").distinct()
        # Every edge now points from a larger node to a smaller one.
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").selectExpr("explode(array(a, b)) AS a", "m AS b").where("a <> b").distinct()
        edges = materialise(smaller, "edges")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            break
        state = now
    return edges.selectExpr("a AS node", "b AS component").unionByName(
        edges.selectExpr("b AS node", "b AS component").distinct())
