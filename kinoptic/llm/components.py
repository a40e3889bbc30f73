"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoptic.operators.joins import salted_join
from kinoptic.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (``high``, ``low``), with high > low, to one edge from each node to its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which never increase the edge count and
    converge in a number of iterations polylogarithmic in component size. Joins are salted for high-degree nodes.
    """
    while True:
        edges = checkpoint(edges.select("high", "low").distinct())
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes = checkpoint(
            endpoints.groupBy("node").agg(
                F.min("low").alias("lowest"), F.count("*").alias("degree")
            )
        )
        if not nodes.where("lowest < node and degree > 1").count():
            return edges
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = salted_join(
            edges,
            nodes.selectExpr("node as low", "lowest"),
            ["low"],
            spread_by=["high"],
        )
        large_star = checkpoint(large_star.selectExpr("high", "lowest as low"))
        # Small-star: connect each node and its smaller neighbours to the minimum of those neighbours.
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = salted_join(
            large_star, min_neighbours, ["high"], spread_by=["low"]
        )
        edges = small_star.selectExpr(
            "if(low = lowest, high, low) as high", "lowest as low"
        )
