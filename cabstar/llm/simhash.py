"""Detect near-duplicate texts using bit-sliced comparison of SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates count only once. Two fingerprints within
the Hamming radius differ in at most that many bands of bits, so blocking keys built from bands put
every such pair in a common cell. Within a cell, fingerprints are stored as 64 bit planes, so one
word operation updates 64 distances at once. Each cell returns a spanning forest instead of all
matching pairs. The search is exact.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import tables
from cabstar.llm.columns import document_key, temp_column_name, text_or_empty
from cabstar.llm.components import union_sets, with_components
from cabstar.llm.lanes import (
    ALL_LANES,
    LANES,
    LaneCounters,
    bits_of,
    find_set_bits,
    pack_bits,
)
from cabstar.llm.salting import salted_join
from cabstar.llm.tiles import compare_within_cells
from cabstar.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
CHUNK_ROWS = 8192

_BITS = 64
_HASH_SEED = 42
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 14
_FINGERPRINTS_PER_KEY = 1024


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 of more than half the shingles, including duplicates. A text shorter than a shingle
    is treated as a single shingle, and a text with no words has fingerprint zero.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = bits_of(hashes).sum(axis=0, dtype=np.uint32)
        return pack_bits(bit_counts > len(hashes) // 2).view(np.int64).item()

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(content.as_py()) for content in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within Hamming distance `radius` are connected, and ``component_id`` is the lowest
    non-null ``doc_id`` in the connected component, or null if there is none. Texts are read in
    full, and null text is treated as empty. Duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output.
    """
    grouped = _group_by_fingerprint(docs, shingle_words, radius, chunk_rows)
    return grouped.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Keep exactly one row per `near_copy_groups` group, preserving all columns.

    The row with the lowest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = temp_column_name()
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "document")
    grouped = _group_by_fingerprint(docs, shingle_words, radius, chunk_rows)
    keys_to_keep = (
        grouped.groupBy("root")
        .agg(F.min(sort_key)["document"].alias(key_col))
        .select(key_col)
    )
    deduplicated = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(key_col)


def fingerprint_links(
    nodes: DataFrame, radius: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges connecting near-duplicate fingerprints.

    The edges form the same connected components as the full set of pairs within `radius`. `nodes`
    must be materialized, with distinct fingerprints in the ``node`` column.
    """
    if not 0 <= radius < _BITS // 2:
        raise ValueError(f"the radius must be from 0 to {_BITS // 2 - 1}, not {radius}")
    num_nodes = nodes.count()
    keys = F.array(
        *(F.col("node").bitwiseAND(mask) for mask in key_masks(radius, num_nodes))
    )
    cells_per_mask = max(1, math.ceil(2 * num_nodes / chunk_rows))
    members = nodes.select("node", F.posexplode(keys).alias("mask", "key")).withColumn(
        "cell", F.pmod(F.xxhash64("mask", "key"), F.lit(cells_per_mask))
    )
    build_forest = partial(_spanning_forest, radius=radius)
    schema = "node long, neighbour long"
    return compare_within_cells(
        members, ["mask", "cell"], build_forest, schema, chunk_rows
    )


def key_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return signed bitmasks such that two fingerprints within `radius` match under at least one.

    More bands give more masks but longer keys. The band count is chosen to keep chance key
    collisions low; it affects performance, never the result.
    """
    for num_bands in range(radius + 1, 2 * radius + 2):
        if num_fingerprints <= _FINGERPRINTS_PER_KEY * 2 ** (
            _BITS * (num_bands - radius) / num_bands
        ):
            break
    band_of_bit = np.arange(_BITS) % num_bands
    band_subsets = combinations(range(num_bands), num_bands - radius)
    return [
        pack_bits(np.isin(band_of_bit, bands)).view(np.int64).item()
        for bands in band_subsets
    ]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus document's hex fingerprint and near-duplicate group."""
    groups = near_copy_groups(tables.documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, radius: int, chunk_rows: int
) -> DataFrame:
    node = fingerprint(text_or_empty(), shingle_words).alias("node")
    fingerprints = materialize(
        docs.select("doc_id", document_key().alias("document"), node)
    )
    first_id = F.min("doc_id").alias("first_id")
    copies = F.count("*").alias("copies")
    nodes = materialize(fingerprints.groupBy("node").agg(first_id, copies))
    components = with_components(
        nodes.drop("copies"), fingerprint_links(nodes, radius, chunk_rows)
    )
    return salted_join(fingerprints, components, "node", nodes, spread="document")


def _spanning_forest(queries: pa.Table, candidates: pa.Table, radius: int) -> pa.Table:
    candidates = candidates.sort_by("key")
    query_hashes = queries["node"].to_numpy()
    candidate_hashes = candidates["node"].to_numpy()
    nodes, node_idx = np.unique(
        np.concatenate([query_hashes, candidate_hashes]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    # Zero-pad the last block. Matches against the padding are filtered out below.
    planes = pack_bits(
        bits_of(np.pad(candidate_hashes, (0, -len(candidate_hashes) % LANES))).T
    )
    for query_idx, block_idx in _candidate_blocks(
        queries["key"].to_numpy(), candidates["key"].to_numpy()
    ):
        pair_idx, lane = _lanes_within_radius(
            query_hashes[query_idx], planes, block_idx, radius
        )
        match_idx = block_idx[pair_idx] * LANES + lane
        valid = match_idx < len(candidate_hashes)
        union_sets(
            roots,
            node_idx[query_idx[pair_idx[valid]]],
            node_idx[len(query_hashes) + match_idx[valid]],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "neighbour": nodes[roots[non_roots]]})


def _candidate_blocks(
    query_keys: np.ndarray, sorted_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index batches pairing each query with every 64-fingerprint block containing its key."""
    first_block = np.searchsorted(sorted_keys, query_keys, "left") // LANES
    num_blocks = (
        np.searchsorted(sorted_keys, query_keys, "right") + LANES - 1
    ) // LANES - first_block
    query_idx = np.repeat(np.arange(len(query_keys)), num_blocks)
    block_idx = (
        np.arange(len(query_idx))
        + (first_block + num_blocks - np.cumsum(num_blocks))[query_idx]
    )
    for start in range(0, len(query_idx), _BLOCKS_PER_BATCH):
        batch = slice(start, start + _BLOCKS_PER_BATCH)
        yield query_idx[batch], block_idx[batch]


def _lanes_within_radius(
    query_hashes: np.ndarray, planes: np.ndarray, block_idx: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each fingerprint with its block, stopping early once all lanes exceed `radius`."""
    pair_idx = np.arange(len(query_hashes))
    distances = LaneCounters(len(query_hashes), radius)
    for start in range(0, _BITS, _PLANES_PER_CHECK):
        bits = range(start, start + _PLANES_PER_CHECK)
        distances.add(
            [
                planes[bit][block_idx] ^ (-(query_hashes >> bit & 1)).view(np.uint64)
                for bit in bits
            ]
        )
        active = np.flatnonzero(distances.passed != ALL_LANES)
        distances.keep(active)
        pair_idx, query_hashes, block_idx = (
            pair_idx[active],
            query_hashes[active],
            block_idx[active],
        )
    matched, lane = find_set_bits(~distances.passed)
    return pair_idx[matched], lane
