"""Byte-level BPE: encode by shuffling distinct pre-tokens, and decode with a broadcast lookup."""

import base64
from collections.abc import Iterator, Mapping
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import tables
from cabstar.llm.vocabularies import vocabulary_file
from cabstar.llm.word_shuffle import BLOCK_BYTES, encode_by_words, batch_ranges

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

_DECODE_BATCH_SIZE = 1 << 19


def read_ranks(path: str | Path) -> Ranks:
    """Read a ranks file with one Base64-encoded token and its rank (token id) per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document's full ``text``, returning its ``doc_id`` and token ``ids``.

    BPE merges run once per distinct pre-token in the corpus; see `encode_by_words`. Special token
    strings are treated as ordinary text. Null or empty text produces no ids. Rows with null or
    duplicate ``doc_id`` are preserved, other columns are ignored, and empty input gives no rows.
    """
    split_regex = regex.compile(pattern)

    def pre_tokenize(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [split_regex.findall(text.as_py()) for text in texts], pa.list_(pa.string())
        )

    def encode_words(
        encoder: tiktoken.Encoding, words: list[str]
    ) -> Iterator[list[int]]:
        return map(encoder.encode_ordinary, words)

    # The pattern matches each pre-token in full, so the encoder only applies BPE merges.
    encoder = tiktoken.Encoding(
        "pre-tokens", pat_str="(?s).+", mergeable_ranks=dict(ranks), special_tokens={}
    )
    return encode_by_words(docs, pre_tokenize, encoder, encode_words, block_bytes)


def with_decoded(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    The token lookup table is broadcast because its size is bounded by the vocabulary. Each task
    flattens its ids, looks up their bytes and concatenates them per row, avoiding a shuffle.

    An empty list decodes to empty bytes. The result is null if the list is null or contains a null
    or unknown id. All rows and other columns are preserved, and empty input gives no rows.
    """
    token_lookup = encoded_df.sparkSession.sparkContext.broadcast(
        pa.record_batch({"token": list(ranks.values()), "bytes": list(ranks)})
    )

    def decode_batch(ids: pa.ListArray) -> pa.Array:
        indices = pc.index_in(ids.flatten(), token_lookup.value["token"])
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        parts = token_lookup.value["bytes"].take(indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, parts, mask=ids.is_null()), b""
        )

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        ranges = batch_ranges(np.diff(ids.offsets), _DECODE_BATCH_SIZE)
        return pa.concat_arrays([decode_batch(ids[start:end]) for start, end in ranges])

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    ranks = read_ranks(vocabulary_file(RANKS_FILE, tokenizer_dir))
    return with_decoded(
        encode_texts(tables.documents(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def _sha256(content: Column) -> Column:
    """Hash the bytes in the Python worker that decoded them, to avoid sending them to the JVM."""

    @F.arrow_udf("string")
    def compute_digests(values: pa.Array) -> pa.Array:
        return pa.array(
            [sha256(value.as_py()).hexdigest() for value in values], pa.string()
        )

    return compute_digests(content)
