import math

import numpy as np
import pytest

from cabstar.llm import tables
from cabstar.llm.embedding_dedup import (
    CollisionSearch,
    embedding_groups,
    group_near_duplicates,
)
from cabstar.session import create_small_dataframe
from tests.llm.corpus import sorted_tuples, min_component_ids, with_conflicting_columns

VECTORS = {"vec_id": "bigint", "embedding": "array<double>"}


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.9
    roots = min_component_ids(ids, lambda i, j: adjacency[i, j])
    counts = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, count, root, vec_id == root)
        for vec_id, count, root in zip(ids, counts, roots)
    ]


def test_groups_match_brute_force_when_dense_cluster_is_tiled(spark):
    rng = np.random.default_rng(1)
    base = normalize(rng.standard_normal((150, 32)))
    cluster = vectors_at_cosine(np.repeat(base[:1], 100, axis=0), 0.99, rng)
    similar = vectors_at_cosine(base[1:30], 0.93, rng)
    transitive = vectors_at_cosine(similar, 0.93, rng)
    below_threshold = vectors_at_cosine(base[30:60], 0.8999, rng)
    vectors = np.concatenate(
        [base, cluster, cluster[:20], 7 * similar, transitive, below_threshold]
    )
    rows = list(enumerate(vectors.tolist()))
    groups = group_near_duplicates(
        create_small_dataframe(spark, rows, VECTORS), CollisionSearch(chunk_rows=48)
    )
    assert sorted_tuples(groups.collect()) == sorted_tuples(
        brute_force_dedup(range(len(rows)), vectors)
    )


@pytest.mark.parametrize(
    "recall, corpus_size", [(0.9, 10**3), (0.999, 10**3), (0.99, 10**9)]
)
def test_meets_target_recall_at_similarity_threshold(recall, corpus_size):
    rng = np.random.default_rng(2)
    search = CollisionSearch(recall=recall)
    queries = normalize(rng.standard_normal((3000, 64)))
    neighbours = vectors_at_cosine(queries, 0.9, rng)
    left, right = map(np.concatenate, zip(*search.candidates(queries, neighbours)))
    params = search.dealing(corpus_size)
    shares_cell = (
        search.cells(queries, *params) == search.cells(neighbours, *params)
    ).any(axis=1)
    assert shares_cell[left[left == right]].sum() / 3000 >= recall - 0.002
    assert np.sum(left != right) < 0.001 * 3000**2


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [0.0, -0.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (None, [1e300, 1e290]),
        (12, [1e-300, 0.0]),
        (13, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    groups = group_near_duplicates(
        with_conflicting_columns(create_small_dataframe(spark, rows, VECTORS))
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 13, None)
    ]
    duplicates = [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (None, 3, 10, False),
        (12, 3, 10, False),
    ]
    assert sorted_tuples(groups.collect()) == sorted_tuples(singletons + duplicates)


def test_corpus_query_matches_brute_force(spark, small_extract):
    ids, vectors, _ = zip(*tables.read_embeddings(spark, small_extract).collect())
    expected = brute_force_dedup(ids, np.array(vectors))
    assert sorted_tuples(
        embedding_groups(spark, small_extract).collect()
    ) == sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_near_duplicates(create_small_dataframe(spark, [], VECTORS)).collect()
        == []
    )
