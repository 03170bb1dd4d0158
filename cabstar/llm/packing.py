"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

A gap is the remaining capacity of a sequence. These steps repeat until every piece is placed:

1. Open new sequences, as many as the lower bound for the pending pieces.
2. Range-sort pieces and gaps together by descending size.
3. Compute a prefix sum (the depth) over that order, with +1 per gap and -1 per piece. A piece then
   has the same depth as its best-fit gap, the smallest one that holds it. If several pieces compete
   for a gap, the first in sort order gets it and the others get the next larger gaps.
4. Assign depths to tasks round-robin, which co-locates each piece with its best-fit gap and spreads
   sizes evenly across tasks. Each task places its pieces in sort order and updates gaps
   immediately, so a gap can take many short pieces in one pass.

Each pass places at least a fixed fraction of the pending tokens, and usually nearly all of them.
"""

import math
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from cabstar.llm import tables
from cabstar.llm.columns import nest_with_row_id, row_hash, unnest_row
from cabstar.llm.sweeps import with_prefix_sum
from cabstar.llm.vocabularies import vocabulary_file
from cabstar.llm.word_shuffle import BLOCK_BYTES, encode_by_words
from cabstar.operators.joins import union_all
from cabstar.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
ROWS_PER_TASK = 32_768

# Sorted descending: largest first, with a gap ahead of the pieces that fill it exactly.
_SORT_COLUMNS = ("size", "is_gap", "tie_break", "key")
_PLACEMENT_SCHEMA = pa.schema(
    {"key": pa.int64(), "size": pa.int64(), "is_gap": pa.bool_()}
    | dict.fromkeys(("tie_break", "sequence_id", "room"), pa.int64())
)


def tokenize(
    docs: DataFrame, tokenizer: Tokenizer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per document. The tokenizer must drop all whitespace."""

    def encode(shared_tokenizer: Tokenizer, words: list[str]) -> Iterator[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (
            encoding.ids
            for encoding in shared_tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        )

    return encode_by_words(
        docs, pc.ascii_split_whitespace, tokenizer, encode, block_bytes
    )


def split_into_pieces(
    tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Append `end_id` to each document's ``ids`` and split only those that exceed `capacity`.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Every piece except a document's
    last has `capacity` tokens. Null or empty ids produce one piece containing only `end_id`.
    """
    terminated_ids = F.array_append(F.coalesce("ids", F.array()), end_id)
    starts = F.sequence(F.lit(0), F.size("ids") - 1, F.lit(capacity))
    return (
        tokenized.select("doc_id", terminated_ids.alias("ids"))
        .select("doc_id", "ids", F.posexplode(starts).alias("piece", "start"))
        .withColumn("ids", F.slice("ids", F.col("start") + 1, capacity))
        .withColumns(
            {"start": F.col("start").cast("long"), "length": F.size("ids").cast("long")}
        )
        .select("doc_id", "piece", "start", "length", "ids")
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces in a sequence are contiguous from offset 0; sequence ids may not be consecutive. Ties
    are broken by row hash, so the result is independent of partitioning. Duplicate rows are placed
    separately. A null or non-positive length yields nulls, and a length above `capacity` raises
    ValueError. Input columns are preserved unless they share a name with an added column.
    """
    length = F.col("length").cast("long")
    rows = materialize(
        nest_with_row_id(pieces, size=length, tie_break=row_hash(pieces))
    )
    pending = rows.where("size > 0").selectExpr("row_id AS key", "size", "tie_break")
    gaps = _new_sequences(pieces.sparkSession, 0, 0, capacity)
    placements = [gaps.selectExpr("key", "key AS sequence_id", "size AS room")]
    next_sequence_id = 0
    while length_counts := dict(
        pending.groupBy(F.least("size", F.lit(capacity + 1))).count().collect()
    ):
        if max(length_counts) > capacity:
            raise ValueError(f"a piece is longer than a sequence of {capacity} tokens")
        num_new_sequences = sequence_count_lower_bound(length_counts, capacity)
        gaps = gaps.where(F.col("size") >= min(length_counts)).unionByName(
            _new_sequences(
                pieces.sparkSession, next_sequence_id, num_new_sequences, capacity
            )
        )
        next_sequence_id += num_new_sequences
        num_tasks = math.ceil(
            (sum(length_counts.values()) + gaps.count()) / rows_per_task
        )
        result = materialize(_match_pieces_to_gaps(pending, gaps, num_tasks))
        placements.append(
            result.where("sequence_id IS NOT NULL").select("key", "sequence_id", "room")
        )
        pending = result.where("sequence_id IS NULL AND NOT is_gap").select(
            pending.columns
        )
        gaps = result.where(F.col("is_gap") & (F.col("size") < capacity)).select(
            gaps.columns
        )
    offset = capacity - F.col("room")
    joined = rows.join(union_all(placements), F.col("row_id") == F.col("key"), "left")
    return unnest_row(joined.withColumn("offset", offset), "sequence_id", "offset")


def sequence_count_lower_bound(length_counts: dict[int, int], capacity: int) -> int:
    """Return a lower bound on the sequences needed, from total tokens and pieces per sequence."""
    token_bound = math.ceil(
        sum(length * count for length, count in length_counts.items()) / capacity
    )
    lengths_desc = sorted(length_counts, reverse=True)
    cumulative_counts = zip(
        lengths_desc, accumulate(length_counts[length] for length in lengths_desc)
    )
    return max(
        token_bound,
        *(
            math.ceil(count / (capacity // length))
            for length, count in cumulative_counts
        ),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack documents into training sequences with ``sequence_id``, ``ids`` and source ``pieces``.

    Texts are not truncated, and every token appears in exactly one sequence. A null text is treated
    as empty and contributes only `end_id`. Null and duplicate document ids are passed through,
    other columns are ignored, and empty input produces empty output.
    """
    placed = place_pieces(
        split_into_pieces(tokenize(docs, tokenizer), capacity, end_id), capacity
    )
    piece = F.struct("offset", "doc_id", "start", "length")
    parts = F.sort_array(F.collect_list(F.struct(piece.alias("piece"), "ids")))
    sequences = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.selectExpr(
        "sequence_id", "flatten(parts.ids) AS ids", "parts.piece AS pieces"
    )


def packing_manifest(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the placement of each document piece, with ``ids_crc32`` instead of its token ids.

    Edge cases are handled as in `pack_documents`. Carrying only checksums avoids shuffling the
    tokens to their sequences.
    """
    pieces = split_into_pieces(tokenize(docs, tokenizer))
    return place_pieces(
        pieces.withColumn("ids_crc32", _crc32(F.col("ids"))).drop("ids")
    )


def read_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(TOKENIZER_FILE, tokenizer_dir)))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the manifest for packing all documents in a corpus into 4,096-token sequences."""
    return packing_manifest(
        tables.documents(spark, data_dir), read_tokenizer(tokenizer_dir)
    )


def _new_sequences(
    spark: SparkSession, start_id: int, count: int, capacity: int
) -> DataFrame:
    gap_size = F.lit(capacity).cast("long").alias("size")
    return spark.range(start_id, start_id + count).select(
        F.col("id").alias("key"), gap_size
    )


def _match_pieces_to_gaps(
    pending: DataFrame, gaps: DataFrame, num_tasks: int
) -> DataFrame:
    entries = pending.withColumn("is_gap", F.lit(False)).unionByName(
        gaps.withColumns({"is_gap": F.lit(True), "tie_break": -F.col("key")})
    )
    is_gap = F.col("is_gap").cast("int")
    prefix_sums, _ = with_prefix_sum(
        entries, F.lit(0), [F.desc(name) for name in _SORT_COLUMNS], 2 * is_gap - 1
    )
    depth = F.col("before") + is_gap
    assigned = prefix_sums.select(
        *_SORT_COLUMNS, F.pmod(depth, F.lit(num_tasks)).alias("task")
    )
    return assigned.groupBy("task").applyInArrow(
        _fill_gaps, from_arrow_schema(_PLACEMENT_SCHEMA)
    )


def _fill_gaps(entries: pa.Table) -> pa.Table:
    """Place pieces by best fit and return all pieces along with the remaining gaps.

    Each placed piece gets a ``sequence_id`` and ``room``, the size of its gap before placement.
    """
    sorted_entries = (
        entries.sort_by([(name, "descending") for name in _SORT_COLUMNS])
        .select(_SORT_COLUMNS)
        .to_pylist()
    )
    gaps = sorted(
        (entry["size"], entry["key"]) for entry in sorted_entries if entry["is_gap"]
    )
    pieces = [entry for entry in sorted_entries if not entry["is_gap"]]
    for piece in pieces:
        best_fit_index = bisect_left(gaps, (piece["size"],))
        if best_fit_index < len(gaps):
            piece["room"], piece["sequence_id"] = gaps.pop(best_fit_index)
            if piece["room"] > piece["size"]:
                insort(gaps, (piece["room"] - piece["size"], piece["sequence_id"]))
    remaining_gaps = [{"key": key, "size": size, "is_gap": True} for size, key in gaps]
    return pa.Table.from_pylist(pieces + remaining_gaps, _PLACEMENT_SCHEMA)


def _crc32(ids: Column) -> Column:
    @F.arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        id_arrays = (id_list.values.to_numpy().astype("<u4") for id_list in id_lists)
        return pa.array(map(zlib.crc32, id_arrays), pa.int64())

    return compute_checksums(ids)
