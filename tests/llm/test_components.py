from random import Random

import numpy as np
import pytest

from cabstar.llm.components import connected_components, union_sets
from cabstar.llm.lanes import LaneCounters, bits_of
from cabstar.session import create_small_dataframe
from tests.llm.corpus import min_component_ids

EDGES = {"node": "bigint", "neighbour": "bigint"}


@pytest.mark.parametrize("limit", [0, 1, 4, 7, 12])
def test_lane_counters_flag_counts_above_limit(limit):
    planes = np.random.default_rng(limit).integers(
        0, 2**64, (2 * limit + 1, 9), np.uint64
    )
    counters = LaneCounters(9, limit)
    counters.add(list(planes[:3]))
    counters.add(list(planes[3:]))
    assert np.array_equal(bits_of(counters.passed), sum(map(bits_of, planes)) > limit)


def test_union_sets_uses_lowest_member_as_root():
    roots = np.arange(7)
    union_sets(roots, np.array([6, 5, 2]), np.array([5, 4, 1]))
    union_sets(roots, np.array([6]), np.array([2]))
    assert roots.tolist() == [0, 1, 1, 3, 1, 1, 1]


def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = Random(1)
    chain = rng.sample(range(60), 60)
    edges = {
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(60, 99)),
        (200, 200),
    }
    edges |= {(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)}
    roots = min_component_ids(
        range(201), lambda src, dst: {(src, dst), (dst, src)} & edges
    )
    actual = connected_components(
        create_small_dataframe(spark, list(edges), EDGES)
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
