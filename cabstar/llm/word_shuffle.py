"""Tokenize a corpus by encoding each of its distinct words once.

1. Each block of texts is split into words and dictionary-encoded: the distinct words, plus a
   dictionary index for every word position in the block.
2. The distinct words are hash-partitioned into shards. A word is shuffled once per block
   regardless of its frequency, which avoids skew.
3. Each shard encodes its words once and returns the token ids to the requesting blocks.
4. Each block is joined to its responses and reassembles its texts by position.

A corpus has a word every few bytes, while a shuffled row costs about 50 bytes. Words, positions and
ids are therefore shuffled as compressed columns, with one row per block and shard.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.llm.columns import text_or_empty
from cabstar.session import materialize

BLOCK_BYTES = 32 << 20

# Split maps texts to a word list per text. Encode maps a tokenizer and words to token ids per word.
Split = Callable[[pa.Array], pa.ListArray]
Encode = Callable[[Any, list[str]], Iterable[list[int]]]

# The document ids, word counts and dictionary-encoded words of a range of texts.
Slice = tuple[pa.Array, pa.Array, pa.DictionaryArray]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20
_ROW_BYTES = 16
_POSITIONS_PER_BATCH = 1 << 17
_WORDS_PER_BATCH = 1 << 12

# monotonically_increasing_id stores the row index in these low bits and the partition id above them.
_POSITION_BITS = 33

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

_ESCAPE = 255
_IDS_TYPE = pa.list_(pa.int32())
_REQUEST_TYPE = pa.struct({"shard": pa.int32(), "words": pa.binary()})


def encode_by_words(
    docs: DataFrame,
    split: Split,
    tokenizer: Any,
    encode: Encode,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and the ordered token ``ids`` of its ``text``.

    The tokenizer is broadcast, so it should be about the size of a vocabulary. Each task holds one
    block or one shard of the distinct words; there are ``spark.sql.shuffle.partitions`` shards.

    Token ids use more memory than their texts, and both the JVM and the Python worker buffer several
    copies of a batch. A small Arrow batch size is therefore set if the session has none configured.
    """
    spark = docs.sparkSession
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    id_type = docs.select("doc_id").dtypes[0][1]

    def encode_shard(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encode_requests(
            requests, partial(encode, broadcast_tokenizer.value)
        )
        pa.default_memory_pool().release_unused()

    raw_blocks = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        partial(
            _split_into_blocks, split=split, shards=shards, block_bytes=block_bytes
        ),
        f"doc_ids array<{id_type}>, word_counts binary, positions binary, shard_of_word binary, "
        "requests array<struct<shard int, words binary>>",
    )
    blocks = materialize(
        raw_blocks.withColumn("block", F.monotonically_increasing_id())
    )
    # Partitioning by this id returns each block to its original partition; hashing would cause skew.
    num_partitions = max(blocks.rdd.getNumPartitions(), 1)
    block_id = F.shiftright("block", _POSITION_BITS) + num_partitions * (
        F.col("block") % (1 << _POSITION_BITS)
    )
    blocks = blocks.withColumn("block", block_id.cast("int"))
    responses = (
        blocks.select("block", F.inline("requests"))
        .repartitionById(shards, "shard")
        .mapInArrow(encode_shard, "block int, shard int, id_counts binary, ids binary")
        .repartitionById(num_partitions, "block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("shard", "id_counts", "ids")).alias("answers"))
    )
    partitioned_blocks = blocks.drop("requests").repartitionById(
        num_partitions, "block"
    )
    encoded_blocks = partitioned_blocks.join(responses.hint("merge"), "block", "left")
    return encoded_blocks.mapInArrow(_reassemble, f"doc_id {id_type}, ids array<int>")


def batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return contiguous (start, end) ranges whose total size exceeds `limit` by at most one item."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], split: Split, shards: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for slices in _sliced_blocks(batches, split, block_bytes):
        block = _build_block(slices, shards)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain this block's memory.
        slices.clear()
        pa.default_memory_pool().release_unused()
        yield block


def _sliced_blocks(
    batches: Iterator[pa.RecordBatch], split: Split, block_bytes: int
) -> Iterator[list[Slice]]:
    slices, buffered_bytes = [], 0
    for batch in batches:
        doc_ids, texts = batch.columns
        row_sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
        for start, end in batch_ranges(row_sizes, min(_SLICE_BYTES, block_bytes)):
            words = split(texts[start:end])
            # Copy the ids, since a zero-copy slice would keep the whole batch in memory.
            slice_doc_ids = pa.concat_arrays([doc_ids[start:end]])
            slices.append(
                (
                    slice_doc_ids,
                    words.value_lengths(),
                    words.flatten().dictionary_encode(),
                )
            )
            buffered_bytes += row_sizes[start:end].sum()
            if buffered_bytes >= block_bytes:
                yield slices
                slices, buffered_bytes = [], 0
    if slices:
        yield slices


def _build_block(slices: list[Slice], shards: int) -> pa.RecordBatch:
    doc_ids, word_counts, dict_array = (
        pa.chunked_array(part).combine_chunks() for part in zip(*slices)
    )
    words = dict_array.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    positions = dict_array.indices.to_numpy()
    shard_ids = np.fromiter(map(zlib.crc32, words), np.int64) % shards
    # Positions compress best when frequent words have low indices; words compress best when sorted.
    neg_frequency = -np.bincount(positions, minlength=len(words))
    sort_keys = pa.table(
        {"rarity": neg_frequency, "shard": shard_ids, "word": dict_array.dictionary}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    words, shard_ids = words[order], shard_ids[order]
    used_shards, counts = np.unique(shard_ids, return_counts=True)
    words_by_shard = np.split(
        words[np.argsort(shard_ids, kind="stable")], np.cumsum(counts)[:-1]
    )
    payloads = (
        zstandard.compress(_SEPARATOR.join(shard_words), 6)
        for shard_words in words_by_shard
    )
    requests = pa.array(list(zip(used_shards, payloads)), _REQUEST_TYPE)
    return pa.record_batch(
        {
            "doc_ids": _singleton_list(doc_ids),
            "word_counts": [_pack(word_counts.to_numpy())],
            "positions": [_pack(_invert_permutation(order)[positions])],
            "shard_of_word": [_pack(shard_ids)],
            "requests": _singleton_list(requests),
        }
    )


def _encode_requests(
    requests: Iterator[pa.RecordBatch],
    encode: Callable[[list[str]], Iterable[list[int]]],
) -> Iterator[pa.RecordBatch]:
    cache = pa.table(
        {"word": pa.array([], pa.binary()), "ids": pa.array([], _IDS_TYPE)}
    )
    for batch in requests:
        decompressed = (
            zstandard.decompress(request.as_py()) for request in batch["words"]
        )
        word_lists = pc.split_pattern(pa.array(decompressed, pa.binary()), _SEPARATOR)
        words = word_lists.flatten()
        uncached = words.filter(pc.invert(pc.is_in(words, cache["word"]))).unique()
        strings = uncached.cast(pa.string()).to_numpy(zero_copy_only=False)
        chunks = np.split(
            strings, range(_WORDS_PER_BATCH, len(strings), _WORDS_PER_BATCH)
        )
        encoded = pa.chunked_array(
            [pa.array(encode(list(chunk)), _IDS_TYPE) for chunk in chunks]
        )
        cache = pa.concat_tables(
            [cache, pa.table([uncached, encoded], schema=cache.schema)]
        )
        ids_by_word = (
            cache["ids"].take(pc.index_in(words, cache["word"])).combine_chunks()
        )
        responses = [
            ids_by_word[start:end]
            for start, end in pairwise(word_lists.offsets.to_numpy())
        ]
        yield pa.record_batch(
            {
                "block": batch["block"],
                "shard": batch["shard"],
                "id_counts": [
                    _pack(ids.value_lengths().to_numpy()) for ids in responses
                ],
                "ids": [_pack(ids.flatten().to_numpy()) for ids in responses],
            }
        )


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            packed = (
                block[name].as_py()
                for name in ("word_counts", "positions", "shard_of_word")
            )
            word_counts, positions, shard_ids = map(_unpack, packed)
            ids_by_word = _ids_in_shard_order(block["answers"].as_py() or []).take(
                _invert_permutation(np.argsort(shard_ids, kind="stable"))
            )
            word_offsets = _offsets(word_counts)
            for start, end in batch_ranges(word_counts + 1, _POSITIONS_PER_BATCH):
                ids = ids_by_word.take(
                    positions[word_offsets[start] : word_offsets[end]]
                )
                token_offsets = ids.offsets.take(
                    word_offsets[start : end + 1] - word_offsets[start]
                )
                ids_by_doc = pa.ListArray.from_arrays(token_offsets, ids.values)
                yield pa.record_batch(
                    {"doc_id": block["doc_ids"].values[start:end], "ids": ids_by_doc}
                )
        pa.default_memory_pool().release_unused()


def _ids_in_shard_order(responses: list[dict]) -> pa.ListArray:
    """Return the token ids of each distinct word in a block, in request order."""
    id_lists = (
        pa.ListArray.from_arrays(
            _offsets(_unpack(response["id_counts"])), _unpack(response["ids"])
        )
        for response in sorted(responses, key=lambda response: response["shard"])
    )
    return pa.chunked_array(list(id_lists), _IDS_TYPE).combine_chunks()


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(0, lengths), dtype=np.int32)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    return np.argsort(order).astype(np.int32)


def _singleton_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _pack(values: np.ndarray) -> bytes:
    """Compress an array of mostly small 32-bit integers.

    Each value is written as one byte, or as an escape marker if too large. The escaped values follow,
    with their bytes grouped by significance so that high-order zeros compress well.
    """
    codes = np.minimum(values, _ESCAPE).astype(np.uint8)
    escaped_bytes = values[codes == _ESCAPE].astype("<i4").view(np.uint8).reshape(-1, 4)
    length_header = len(values).to_bytes(4, "little")
    return zstandard.compress(
        b"".join([length_header, codes.tobytes(), escaped_bytes.T.tobytes()]), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    buffer = np.frombuffer(zstandard.decompress(packed), np.uint8)
    codes, escaped_bytes = np.split(buffer[4:], buffer[:4].view("<i4"))
    values = codes.astype(np.int32)
    values[codes == _ESCAPE] = (
        np.stack(escaped_bytes.reshape(4, -1), axis=1).view("<i4").ravel()
    )
    return values
