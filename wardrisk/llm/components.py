"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardrisk.llm.frames import store
from wardrisk.workspace import ScratchScope, release


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest reachable node id, for each node with an edge to another node.

    ``links`` is an edge list with two id columns. Each iteration redirects edges to smaller nodes without increasing
    the edge count, until every component is a star. The number of iterations is roughly logarithmic in the component
    size. Neighbors are only aggregated to their minimum, so no task has to hold a high-degree node's adjacency list.
    """
    input_edges = links.toDF("first", "second").where("first != second")
    with ScratchScope() as scratch:
        edges = store(
            input_edges.selectExpr(
                "greatest(first, second) AS high", "least(first, second) AS low"
            ).distinct()
        )
        while True:
            adjacency = edges.selectExpr(
                "stack(2, high, low, low, high) AS (node, neighbor)"
            )
            is_root_or_leaf = expr("min(neighbor) > node OR count(*) = 1").alias(
                "settled"
            )
            nodes = store(
                adjacency.groupBy("node").agg(
                    expr("least(node, min(neighbor)) AS component"), is_root_or_leaf
                )
            )
            if nodes.where("NOT settled").isEmpty():
                return scratch.keep(nodes).drop("settled")
            large_star = store(
                edges.join(nodes, expr("low = node")).selectExpr(
                    "high", "component AS low"
                )
            )
            min_neighbors = store(
                large_star.groupBy("high").agg(F.min("low").alias("lowest"))
            )
            small_star = large_star.join(min_neighbors, "high").selectExpr(
                "if(low = lowest, high, low) AS high", "lowest AS low"
            )
            previous_edges, edges = edges, store(small_star.distinct())
            release(previous_edges, nodes, large_star, min_neighbors)
