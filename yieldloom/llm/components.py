"""Connected components, computed either in memory within a task or on a distributed graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.joins import Lookup
from yieldloom.operators.tally import MetricsObserver
from yieldloom.session import store


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node ID in each node's component. Nodes are numbered from 0."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        src, dst = parents[src], parents[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``node``, ``other``) edges with the minimum node ID of its ``component``.

    Edges are directed from higher to lower IDs. Each iteration attaches a node's other parents to its minimum
    parent, then redirects every edge to that parent's own minimum parent, until only stars remain (based on Kiveris
    et al., 2014). Only aggregations and joins are used, so no task holds the adjacency list of a high-degree node.

    Each iteration is stored as a table. A checkpoint would retain Spark's size estimate, which each iteration's two
    joins cube, so after a dozen iterations query planning would stall on numbers with millions of digits.
    """
    parent_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    parent_edges = store(parent_edges.filter("node != parent").distinct(), "links")
    while True:
        min_parents = Lookup(
            parent_edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        hooked_edges = min_parents.join(parent_edges, ["node"], "inner").selectExpr(
            "if(parent = lowest, node, parent) AS child",
            "lowest AS node",
            "parent != lowest AS moved",
        )
        shortcut_edges = min_parents.join(hooked_edges, ["node"]).selectExpr(
            "child AS node",
            "coalesce(lowest, node) AS parent",
            "moved OR lowest IS NOT NULL AS moved",
        )
        observer = MetricsObserver(
            shortcut_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved")),
            moved=F.max("moved"),
        )
        parent_edges = store(observer.rows.drop("moved"), "links")
        if not observer.result()["moved"]:
            roots = (
                parent_edges.select("parent")
                .distinct()
                .selectExpr("parent AS node", "parent")
            )
            return parent_edges.union(roots).withColumnRenamed("parent", "component")
