import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from cabstar.llm import simhash, tables
from cabstar.llm.components import connected_components
from cabstar.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    min_component_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def cluster_by_brute_force(rows):
    doc_ids = [row[0] for row in rows]
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    component_ids = min_component_ids(
        doc_ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    return zip(doc_ids, fingerprints, component_ids)


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    near_duplicates = [(i, generate_text(i % 3, 400) + " more" * i) for i in range(24)]
    rows = [
        *near_duplicates,
        (30, "Two WORDS"),
        (31, "two\nwords"),
        (32, "É"),
        (33, "é"),
        *edge_case_rows(),
    ]
    groups = simhash.near_copy_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        (doc_id, to_signed_int64(bits), component_id)
        for doc_id, bits, component_id in cluster_by_brute_force(rows)
    ]
    assert sorted_tuples(groups) == sorted_tuples(expected)
    assert len({row.component_id for row in groups}) < len(
        {row.fingerprint for row in groups}
    )


def test_corpus_query_matches_brute_force(spark, small_extract):
    rows = tables.documents(spark, small_extract).collect()
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in cluster_by_brute_force(rows)
    ]
    assert sorted_tuples(
        simhash.simhash_groups(spark, small_extract).collect()
    ) == sorted_tuples(expected)


@pytest.mark.parametrize("radius, chunk_rows", [(4, 70), (2, 8192)])
def test_chunking_large_buckets_preserves_connected_components(
    spark, radius, chunk_rows
):
    rng = Random(2)
    fingerprints = {
        0,
        15,
        31 << 8,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(200)),
    }
    base_fingerprint = rng.getrandbits(64)
    for _ in range(400):
        fingerprints.add(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    fingerprints = sorted(fingerprints)
    nodes = [to_signed_int64(bits) for bits in fingerprints]
    roots = min_component_ids(
        nodes, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    )
    nodes_df = create_small_dataframe(
        spark, [(node,) for node in nodes], {"node": "bigint"}
    )
    components_df = connected_components(
        simhash.fingerprint_links(nodes_df, radius, chunk_rows)
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in zip(nodes, roots) if node != root
    }


@pytest.mark.parametrize("count, masks", [(0, 5), (10**9, 15), (10**11, 35)])
def test_at_least_one_key_is_unchanged_by_four_bit_flips(count, masks):
    key_masks = simhash.key_masks(4, count)
    assert len(key_masks) == masks
    for flipped_bits in combinations(range(48, 64), 4):
        assert any(
            not mask & sum(1 << bit for bit in flipped_bits) for mask in key_masks
        )


def test_deduplication_keeps_one_row_per_group(spark):
    a = generate_text("a")
    b = generate_text("b")
    c = generate_text("c")
    rows = [
        (5, a),
        (3, a.upper()),
        (3, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (8, None), (9, "")]))
    deduplicated_df = simhash.drop_near_copies(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(3, a.upper()), (None, b), (5, c), (8, None)]
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_copy_groups(documents(spark, [])).collect() == []
