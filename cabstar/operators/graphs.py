"""Graph algorithms implemented as joins on an edge table with ``source`` and ``target`` columns.

The edges are read repeatedly, so materialize them first.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions.rows import explode_records
from cabstar.operators.joins import broadcast_if_small
from cabstar.session import materialize

# Outside the 32-bit range, so it cannot collide with a real node id.
_HUB_NODE_ID = 1 << 32
_STEPS_PER_CHECKPOINT = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute weighted PageRank (``node``, ``score``) from distinct edges with a ``weight``.

    Teleportation goes through a virtual hub node, so each iteration is one join and one sum with
    no global aggregate to collect. PageRank is the stationary distribution renormalized without
    the hub. Iteration stops once the L1 change in scores falls below `tolerance`.
    """
    endpoints = [
        {"node": F.col("source"), "leaves": True},
        {"node": F.col("target"), "leaves": False},
    ]
    nodes = (
        edges.select(explode_records(endpoints))
        .groupBy("node")
        .agg(F.max("leaves").alias("leaves"))
    )
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    out_weight = F.sum("weight").over(Window.partitionBy("source"))
    edge_probability = damping * F.col("weight") / out_weight
    edge_transitions = edges.select(
        "source", "target", edge_probability.alias("chance")
    )
    teleport_probability = F.when(F.col("leaves"), 1 - damping).otherwise(1.0)
    teleports = [
        {
            "source": F.col("node"),
            "target": _HUB_NODE_ID,
            "chance": teleport_probability,
        },
        {
            "source": _HUB_NODE_ID,
            "target": F.col("node"),
            "chance": damping / node_count,
        },
        {
            "source": _HUB_NODE_ID,
            "target": _HUB_NODE_ID,
            "chance": (1 - damping) / node_count,
        },
    ]
    transitions = broadcast_if_small(
        materialize(
            edge_transitions.unionByName(nodes.select(explode_records(teleports)))
        )
    )

    def compute_contributions(scores: DataFrame) -> DataFrame:
        joined_df = scores.join(transitions, F.col("node") == F.col("source"))
        return joined_df.selectExpr("target AS node", "score * chance AS score")

    # Each iteration shrinks the error by at least the damping factor, bounding the iteration count.
    max_iterations = math.log(tolerance / 2) / math.log(damping) + 1
    scores = nodes.select("node", F.lit(1 / node_count).alias("score"))
    for _ in range(math.ceil(max_iterations / _STEPS_PER_CHECKPOINT)):
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = (
                compute_contributions(scores)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        scores = materialize(scores)
        signed_scores = compute_contributions(scores).unionByName(
            scores.withColumn("score", -F.col("score"))
        )
        residuals = signed_scores.groupBy("node").agg(
            F.abs(F.sum("score")).alias("change")
        )
        if residuals.agg(F.sum("change")).first()[0] < tolerance:
            break

    node_scores = scores.filter(F.col("node") != _HUB_NODE_ID)
    total = node_scores.agg(F.sum("score")).scalar()
    return node_scores.select(
        F.col("node").cast("int"), (F.col("score") / total).alias("score")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost``, and the fewest ``hops`` at that cost, for all reachable pairs.

    Edges must be distinct and have a positive ``cost``. Each iteration extends only the paths
    improved by the previous one, until no path improves.
    """
    next_edges = broadcast_if_small(
        edges.selectExpr("source AS target", "target AS next_node", "cost AS next_cost")
    )
    paths = edges.select("source", "target", "cost", F.lit(1).alias("hops"))
    # The frontier is small but fans out in the join, so AQE must not coalesce its partitions.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    hops = 1
    while not (frontier := paths.filter(F.col("hops") == hops)).isEmpty():
        hops += 1
        extended_paths = (
            frontier.repartition(num_partitions, "source")
            .join(next_edges, "target")
            .filter(F.col("next_node") != F.col("source"))
            .selectExpr("source", "next_node AS target", "cost + next_cost AS new_cost")
        )
        min_costs = (
            paths.unionByName(extended_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(*(F.min(name).alias(name) for name in ("cost", "hops", "new_cost")))
        )
        is_improved = F.col("cost").isNull() | (F.col("new_cost") < F.col("cost"))
        paths = materialize(
            min_costs.select(
                "source",
                "target",
                F.least("cost", "new_cost").alias("cost"),
                F.when(is_improved, hops).otherwise(F.col("hops")).alias("hops"),
            )
        )
    return paths


def successor_components(edges: DataFrame) -> DataFrame:
    """Find the connected components (``node``, ``label``) of a graph whose out-degrees are all 1.

    All nodes of a component lead into the same cycle. Pointer jumping doubles the distance covered
    in each iteration while tracking the minimum id seen. After ``log2(n)`` iterations every node
    points into its cycle, whose minimum id labels the component.
    """

    def join_successors(pointers: DataFrame) -> DataFrame:
        successors = pointers.selectExpr(
            "node AS reached", "reached AS further", "lowest AS lowest_ahead"
        )
        return pointers.join(successors, "reached")

    pointers = materialize(
        edges.selectExpr("source AS node", "target AS reached", "source AS lowest")
    )
    for _ in range(max(pointers.count() - 1, 0).bit_length()):
        pointers = materialize(
            join_successors(pointers).selectExpr(
                "node", "further AS reached", "least(lowest, lowest_ahead) AS lowest"
            )
        )
    return join_successors(pointers).selectExpr("node", "lowest_ahead AS label")
