"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gaugeloom.llm.frames import with_key_totals
from gaugeloom.session import checkpoint


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node of the undirected edges (left, right).

    The root is the smallest node in a component. The number of iterations is logarithmic in the length of the longest
    path, and no node's edges have to be collected in a single task.
    """
    edges = _canonicalize_edges(raw_edges)
    while not _is_star_forest(edges):
        edges = _large_star(edges)
        if not _is_star_forest(edges):
            edges = _small_star(edges)
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, drop self-loops and duplicates, and checkpoint the result."""
    directed_edges = edges.selectExpr(
        "greatest(left, right) AS child", "least(left, right) AS parent"
    )
    return checkpoint(directed_edges.filter("child != parent").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = edges.selectExpr(
        "stack(2, child, parent, parent, child) AS (node, neighbor)"
    )
    neighbors = with_key_totals(neighbors, "node", F.min("neighbor").alias("smallest"))
    return _canonicalize_edges(
        neighbors.filter("neighbor > node").selectExpr(
            "neighbor AS left", "least(node, smallest) AS right"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    neighbors = with_key_totals(edges, "child", F.min("parent").alias("smallest"))
    return _canonicalize_edges(
        neighbors.selectExpr(
            "if(parent = smallest, child, parent) AS left", "smallest AS right"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    nodes = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, has_parent)"
    )
    return (
        nodes.groupBy("node")
        .agg(expr("any(has_parent) AND count(*) > 1 AS inner"))
        .filter("inner")
        .count()
        == 0
    )
