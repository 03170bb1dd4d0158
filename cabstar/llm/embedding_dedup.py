"""Detect near-duplicate embeddings by counting collisions in sorted one-dimensional projections.

Unit vectors are projected onto many random directions, and each projection is sorted. A vector
collides with a query in a projection if it falls in the window centred on the query. Pairs with
enough collisions are verified by exact cosine similarity. The collision threshold is calibrated
to the target recall.

A window covers a fixed fraction of all vectors, so counting over the whole table would take
quadratic time. Vectors are therefore bucketed into cells in several hash tables using random
hyperplane locality-sensitive hashing (LSH), and collisions are counted within each cell. The
calibration accounts for pairs that never share a cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import tables
from cabstar.llm.components import union_sets, with_components
from cabstar.llm.lanes import LANES, LaneCounters, find_set_bits
from cabstar.llm.salting import salted_join
from cabstar.llm.tiles import compare_within_cells
from cabstar.session import materialize

_PROJECTION_BATCH_SIZE = 8
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class CollisionSearch:
    """Approximate cosine similarity search based on collision counting.

    A pair at `min_cosine` is found with probability `recall`, and more similar pairs with higher
    probability. The window radius is `window` times the distance of a pair at `min_cosine`. A
    task holds at most about two chunks of `chunk_rows` vectors.
    """

    min_cosine: float = 0.9
    recall: float = 0.999
    lines: int = 48
    window: float = 1.5
    chunk_rows: int = 4096
    seed: int = 7

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        if self.min_collisions == 0:
            raise ValueError(
                f"{self.lines} lines are too few for a recall of {self.recall}"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget."""
        p_hit = math.erf(self.window / math.sqrt(2))
        binomial_pmf = (
            math.comb(self.lines, hits)
            * p_hit**hits
            * (1 - p_hit) ** (self.lines - hits)
            for hits in range(self.lines)
        )
        return sum(
            miss_rate <= (1 - self.recall) / 2 for miss_rate in accumulate(binomial_pmf)
        )

    def dealing(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and the number of hash bits per table.

        They are sized so that an average cell fills at most half a chunk and bucketing stays
        within the other half of the false-negative budget.
        """
        num_bits = math.ceil(math.log2(max(4, 2 * num_vectors / self.chunk_rows)))
        p_same_cell = (1 - math.acos(self.min_cosine) / math.pi) ** num_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log(1 - p_same_cell)),
            num_bits,
        )

    def cells(self, vectors: np.ndarray, num_tables: int, num_bits: int) -> np.ndarray:
        """Return the cell (LSH bucket) of each vector in each hash table."""
        rng = np.random.default_rng([self.seed, 1])
        hyperplanes = rng.standard_normal((num_tables, vectors.shape[1], num_bits))
        return np.stack(
            [
                (vectors @ normals > 0) @ (1 << np.arange(num_bits))
                for normals in hyperplanes
            ],
            axis=1,
        )

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, target) row indices that meet the collision threshold."""
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.lines, targets.shape[1])
        )
        centres, points = (
            directions @ side.T / _l2_norms(side) for side in (queries, targets)
        )
        radius = self.window * math.sqrt(2 - 2 * self.min_cosine)
        num_words = math.ceil(len(targets) / LANES)
        collisions = LaneCounters((len(queries), num_words), self.min_collisions - 1)
        for start in range(0, self.lines, _PROJECTION_BATCH_SIZE):
            batch = slice(start, start + _PROJECTION_BATCH_SIZE)
            collisions.add(
                [
                    _window_bitsets(*projection, radius)
                    for projection in zip(centres[batch], points[batch])
                ]
            )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            word, lane = find_set_bits(
                collisions.passed[start : start + _QUERY_BATCH_SIZE].ravel()
            )
            yield start + word // num_words, word % num_words * LANES + lane


def group_near_duplicates(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Takes ``vec_id`` and ``embedding`` columns and returns ``vec_id``, ``n_links``,
    ``component_id`` and ``kept`` for each input row. ``n_links`` counts the other rows that match
    directly, ``component_id`` is the lowest id in the component, and ``kept`` flags the row with
    that id. Cosine similarity is computed in double precision, and pairs below the threshold
    never match. Identical vectors are deduplicated first and always match.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing,
    and vectors of different dimensions never match. Duplicate rows are preserved and match each
    other. Null ids are ignored when choosing ``component_id``; a component with only null ids has
    a null ``component_id`` and is kept. Other columns are ignored, and empty input produces empty
    output.
    """
    rows = embeddings.select("vec_id", "embedding")
    is_valid = _is_finite_nonzero(F.col("embedding"))
    nodes = materialize(
        rows.filter(is_valid)
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = materialize(_links(nodes.drop("first_id"), search))
    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_components(nodes.select("node", "first_id"), edges)
    node_results = nodes.join(
        components.join(degrees, "node", "left"), "node"
    ).selectExpr(
        "embedding", "coalesce(partners, 0) + copies - 1 AS n_links", "component_id"
    )
    valid_rows = salted_join(
        rows.filter(is_valid), node_results, "embedding", nodes, spread="vec_id"
    )
    invalid_rows = rows.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return (
        valid_rows.drop("embedding")
        .unionByName(invalid_rows)
        .withColumn("kept", is_canonical)
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicate embeddings in a corpus at a cosine similarity threshold of 0.9."""
    return group_near_duplicates(tables.read_embeddings(spark, data_dir))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(nodes: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return one row per tile and matched ``node``.

    ``partners`` counts the matching rows, and ``neighbour`` is a node in the same component.
    """
    num_tables, num_bits = search.dealing(nodes.count())

    @F.arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(vectors).to_numpy()
        cells = np.empty((len(vectors), num_tables), np.int64)
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            cells[mask] = search.cells(
                _to_scaled_matrix(vectors.filter(mask)), num_tables, num_bits
            )
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), num_tables).cast(
            pa.list_(pa.int64())
        )

    def aggregate_matches(queries: pa.Table, targets: pa.Table) -> pa.Table:
        combined = (
            queries if queries is targets else pa.concat_tables([queries, targets])
        )
        node_ids = combined["node"].to_numpy()
        copies = combined["copies"].to_numpy()
        roots = np.arange(len(node_ids))
        match_counts = np.zeros(len(node_ids), np.int64)
        for left, right in _verified_pairs(queries, targets, search):
            right = right + len(combined) - len(targets)
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            union_sets(roots, left, right)
        edges = pa.table(
            {"node": node_ids, "neighbour": node_ids[roots], "partners": match_counts}
        )
        return edges.filter(match_counts > 0)

    cell_members = nodes.withColumn("cells", assign_cells("embedding")).select(
        "*",
        F.size("embedding").alias("dimension"),
        F.posexplode("cells").alias("deal", "cell"),
    )
    cell_keys = ["dimension", "deal", "cell"]
    schema = "node long, neighbour long, partners long"
    return compare_within_cells(
        cell_members, cell_keys, aggregate_matches, schema, search.chunk_rows
    )


def _verified_pairs(
    queries: pa.Table, targets: pa.Table, search: CollisionSearch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs in a tile that meet the cosine similarity threshold.

    To avoid double counting, a pair is only emitted for the first hash table where it shares a cell.
    """
    if not (len(queries) and len(targets)):
        return
    query_vectors, target_vectors = (
        _to_scaled_matrix(side["embedding"]) for side in (queries, targets)
    )
    query_cells, target_cells = (
        _to_matrix(side["cells"]) for side in (queries, targets)
    )
    for left, right in search.candidates(query_vectors, target_vectors):
        if queries is targets:
            left, right = left[left < right], right[left < right]
        for earlier_table in range(queries["deal"][0].as_py()):
            cells_differ = (
                query_cells[left, earlier_table] != target_cells[right, earlier_table]
            )
            left = left[cells_differ]
            right = right[cells_differ]
        is_match = (
            _cosine_similarities(query_vectors, target_vectors, left, right)
            >= search.min_cosine
        )
        yield left[is_match], right[is_match]


def _window_bitsets(
    centres: np.ndarray, points: np.ndarray, radius: float
) -> np.ndarray:
    """Return a bitset of the points within `radius` of each centre.

    Each window is the XOR of two prefix bitsets over the sorted points.
    """
    order = np.argsort(points)
    word, lane = np.divmod(order, LANES)
    prefixes = np.zeros((len(points) + 1, math.ceil(len(points) / LANES)), np.uint64)
    prefixes[np.arange(1, len(points) + 1), word] = np.uint64(1) << lane.astype(
        np.uint64
    )
    np.bitwise_or.accumulate(prefixes, out=prefixes)
    starts = np.searchsorted(points[order], centres - radius, "left")
    ends = np.searchsorted(points[order], centres + radius, "right")
    return prefixes[ends] ^ prefixes[starts]


def _cosine_similarities(
    queries: np.ndarray, targets: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Return the cosine similarity of each (`left`, `right`) index pair.

    One matrix product over the vectors involved is cheaper than copying them for each pair.
    """
    rows, row_idx = np.unique(left, return_inverse=True)
    columns, col_idx = np.unique(right, return_inverse=True)
    queries, targets = queries[rows], targets[columns]
    return (queries @ targets.T)[row_idx, col_idx] / (
        _l2_norms(queries)[row_idx] * _l2_norms(targets)[col_idx]
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_scaled_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix with each row scaled by a power of two.

    This prevents overflow when squaring, without losing precision.
    """
    vectors = _to_matrix(list_array).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
