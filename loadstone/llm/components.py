"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from loadstone.llm.frames import skew_aware_join, materialize


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in a two-column edge list.

    The root is the smallest node in its component. Each step uses only aggregations and joins, so adjacency
    lists are never collected. The number of iterations grows logarithmically with component size.
    """
    oriented_edges = (
        input_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(oriented_edges.distinct())
    while True:
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("least"), count("*").alias("degree")
        )
        # The graph has converged to a star forest once every node with a smaller neighbour has degree 1.
        internal_nodes = materialize(
            nodes.filter("least < node AND degree > 1").selectExpr(
                "node AS low", "least"
            )
        )
        if internal_nodes.isEmpty():
            return edges.toDF("node", "root")
        large_star = edges.join(internal_nodes, "low", "left").selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        small_star = skew_aware_join(
            large_star,
            large_star.groupBy("high").agg(F.min("low").alias("least")),
            ["high"],
        )
        edges = materialize(
            small_star.selectExpr(
                "if(low = least, high, low) AS high", "least AS low"
            ).distinct()
        )
