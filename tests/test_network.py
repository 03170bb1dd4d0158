"""Test the graph jobs against single-machine, dense-matrix reference implementations."""

import numpy as np
import pytest

from cabstar.operators.graphs import page_rank, shortest_paths, successor_components
from cabstar.reports.network import zone_fastest_paths, zone_flow_rank
from cabstar.reports.routes import route_duration_percentiles
from cabstar.session import create_small_dataframe
from tests.support import VALID_TRIPS_SQL, read_reference_sql, fetch_sql_rows, values

EDGE_SCHEMA = {"source": "int", "target": "int"}


@pytest.fixture(params=["medium_extract", "awkward_extract"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_adjacency_matrix(edges, fill_value):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), fill_value, dtype=float)
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    return nodes, matrix


def compute_reference_page_rank(edges):
    nodes, weights = to_adjacency_matrix(edges, 0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    num_nodes = len(nodes)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(nodes, scores))


def floyd_warshall(edges):
    """Return all-pairs shortest paths, packing cost and hops together so hops only break ties."""
    packed_edges = [(source, target, 1000 * cost + 1) for source, target, cost in edges]
    nodes, distances = to_adjacency_matrix(packed_edges, np.inf)
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return [
        (nodes[start], nodes[end], *divmod(int(distances[start, end]), 1000))
        for start, end in zip(*np.nonzero(np.isfinite(distances)))
        if start != end
    ]


def test_zone_flow_rank_matches_reference_page_rank(spark, data_dir):
    sql = f"SELECT pulocationid, dolocationid, count(*) FROM {VALID_TRIPS_SQL} GROUP BY ALL"
    edges = [edge for edge in fetch_sql_rows(data_dir, sql) if None not in edge]
    ranks_df = zone_flow_rank(spark, data_dir)
    scores = dict(values(ranks_df, "location_id", "score"))
    assert scores == pytest.approx(compute_reference_page_rank(edges), rel=1e-8)
    nodes, weights = to_adjacency_matrix(edges, 0)
    assert values(ranks_df, "location_id", "arrivals") == list(
        zip(nodes, weights.sum(axis=0))
    )


def test_page_rank_handles_dangling_nodes_self_loops_and_disconnected_components(spark):
    edges = [(1, 2, 5), (2, 1, 1), (3, 1, 1), (3, 4, 2), (-5, -5, 9), (2**31 - 1, 4, 1)]
    scores_df = page_rank(
        create_small_dataframe(spark, edges, {**EDGE_SCHEMA, "weight": "bigint"}),
        tolerance=1e-4,
    )
    assert dict(values(scores_df)) == pytest.approx(
        compute_reference_page_rank(edges), abs=1e-4 / 0.15
    )


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    routes = fetch_sql_rows(data_dir, read_reference_sql(route_duration_percentiles))
    edge_durations = {
        (start, end): median
        for start, end, trip_count, median, *_ in routes
        if start != end and trip_count >= 3
    }
    paths = floyd_warshall(
        [(*edge, seconds) for edge, seconds in edge_durations.items()]
    )
    expected = [(*path, edge_durations.get(path[:2])) for path in paths]
    assert values(zone_fastest_paths(spark, data_dir)) == expected


def test_shortest_paths_prefer_lowest_cost_then_fewest_hops(spark):
    edges = [(node, node + 1, 1) for node in range(12)]
    edges += [(0, 12, 13), (2, 5, 3), (12, 0, 1), (20, 21, 4)]
    paths_df = shortest_paths(
        create_small_dataframe(spark, edges, {**EDGE_SCHEMA, "cost": "bigint"})
    )
    assert values(paths_df) == floyd_warshall(edges)


def test_successor_components_handle_long_chains_and_cycles(spark):
    chain = [(node, min(node + 1, 40)) for node in range(41)]
    cycle = [(100 + node, 100 + (node + 1) % 19) for node in range(19)] + [(50, 110)]
    labels = dict(
        values(
            successor_components(
                create_small_dataframe(spark, [*chain, *cycle, (-7, -7)], EDGE_SCHEMA)
            )
        )
    )
    assert labels == {-7: -7} | {node: 40 for node, _ in chain} | {
        node: 100 for node, _ in cycle
    }
