"""Connected components of a graph of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.joins import salted_left_join
from clickledger.scratch import stage_as_parquet


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find. ``roots[i]`` is the smallest node connected to ``i``."""
    while len(left):
        left, right = roots[left], roots[right]
        disjoint = left != right
        left, right = (
            np.minimum(left, right)[disjoint],
            np.maximum(left, right)[disjoint],
        )
        np.minimum.at(roots, right, left)
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _orient_edge(left_col: str, right_col: str) -> list:
    return [
        F.greatest(left_col, right_col).alias("node"),
        F.least(left_col, right_col).alias("parent"),
    ]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes of the undirected ``edges`` (left, right) with their component's minimum node ID.

    Returns ``node`` and ``component`` for every node except each component's minimum.

    Each iteration points every node at its smallest neighbour's smallest neighbour and moves its
    other edges there, until every component is a star. This takes a polylogarithmic number of
    iterations and never increases the edge count (Liu and Tarjan, "Simple concurrent labeling
    algorithms for connected components"). Adjacency lists are never collected, and joins are
    salted to handle skew from high-degree nodes.
    """
    edges = edges.select(*_orient_edge("left", "right")).filter("node != parent")
    edges = stage_as_parquet(edges, "component-edges")
    while True:
        min_parents = stage_as_parquet(
            edges.groupBy("node").agg(F.min("parent").alias("best")), "component-best"
        )
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("best").alias("grandparent")
        )
        is_min_parent = F.col("parent") == F.col("best")
        with_min_parent = salted_left_join(
            edges, min_parents, "node", spread_by="parent"
        )
        updated_edges = (
            salted_left_join(with_min_parent, grandparents, "parent", spread_by="node")
            .select(
                F.when(is_min_parent, F.col("node"))
                .otherwise(F.col("best"))
                .alias("left"),
                F.coalesce("grandparent", "parent").alias("right"),
                (~is_min_parent | F.col("grandparent").isNotNull()).alias("moved"),
            )
            .filter("left != right")
            .groupBy(*_orient_edge("left", "right"))
            .agg(F.max("moved").alias("moved"))
        )
        edges = stage_as_parquet(updated_edges, "component-edges")
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("component"))
        edges = edges.drop("moved")
