"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps rewire edges towards smaller node ids without increasing the edge count. After a number
of steps logarithmic in the graph size, each component converges to a star centred on its smallest
node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.salting import (
    join_salted,
    with_salt,
    salt_bitmap_agg,
    with_group_totals,
)
from tripyard.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for every node connected to a smaller node.

    ``input_edges`` has two node id columns. Edges are undirected; duplicates, self-loops and edges
    with a null endpoint are ignored. Edges are materialized to shared storage after each
    iteration, and salting spreads the edges of high-degree nodes across tasks.
    """
    endpoints = input_edges.toDF("one", "other").where("one != other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    while True:
        edges = with_salt(materialize(edges.distinct()), "high")
        inner_nodes = materialize(_inner_nodes(edges))
        if inner_nodes.isEmpty():
            return edges.selectExpr("high AS id", "low AS component_id")
        edges = _small_star(_large_star(edges, inner_nodes))


def _inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes of degree > 1 that have a smaller neighbour, with the smallest as ``first``.

    The result is empty only when every component is a star centred on its smallest node.
    """
    adjacency = edges.selectExpr(
        "stack(2, high, low, NULL, low, high, salt) AS (node, other, salt)"
    )
    nodes = adjacency.groupBy("node").agg(
        F.min("other").alias("first"), F.count("*").alias("degree"), salt_bitmap_agg()
    )
    return nodes.where("first < node AND degree > 1").drop("degree")


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_salted(
        edges, inner_nodes.withColumnRenamed("node", "low"), "low", "left"
    )
    return joined.selectExpr("high", "ifnull(first, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = with_group_totals(edges, "high", "low", first=F.min("low"))
    return edges_with_min.selectExpr(
        "if(low = first, high, low) AS high", "first AS low"
    )
