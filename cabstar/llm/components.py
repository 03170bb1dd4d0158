"""Local and distributed connected components for clustering near-duplicates.

The root of a large component is a hot key, so every join on a node or a root is salted.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.rows import explode_records
from cabstar.llm.salting import salted_join
from cabstar.session import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. `roots` holds each set's lowest index, before and after."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its connected component.

    Edges have the columns ``node`` and ``neighbour``. In each iteration, a node takes its lowest
    neighbour as its parent and connects to its grandparent, while its other edges move to the
    parents. This halves long paths without adding edges, until every component is a star graph.
    """
    edges = _canonicalize_edges(edges_df, F.col("node"), F.col("neighbour"))
    endpoints = [
        {"node": F.col("high"), "lowest": F.col("low"), "down": 1, "up": 0},
        {"node": F.col("low"), "lowest": F.col("low"), "down": 0, "up": 1},
    ]
    while True:
        parents = materialize(
            edges.select(explode_records(endpoints))
            .groupBy("node")
            .agg(
                F.min("lowest").alias("parent"),
                (F.sum("down") + F.max("up")).alias("roles"),
                F.count("*").alias("copies"),
            )
        )
        if parents.filter(F.col("roles") > 1).isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
        for key, other_key in (("high", "low"), ("low", "high")):
            lookup = parents.selectExpr(
                f"node AS {key}", f"parent AS above_{key}", "copies"
            )
            edges = salted_join(
                edges, lookup.drop("copies"), key, lookup, spread=other_key
            )
        is_parent_edge = F.col("low") == F.col("above_high")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
        edges = _canonicalize_edges(edges, src, F.col("above_low"))


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the lowest ``first_id`` in its component."""
    nodes_with_roots = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_id = F.min("first_id").alias("component_id")
    size = F.count("*").alias("copies")
    components = materialize(nodes_with_roots.groupBy("root").agg(component_id, size))
    return salted_join(
        nodes_with_roots, components.drop("copies"), "root", components, spread="node"
    )


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return materialize(edges.filter(F.col("high") != F.col("low")).distinct())
