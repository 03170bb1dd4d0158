import struct
import zlib
from collections import defaultdict
from random import Random

import pytest

from cabstar.llm import packing, tables
from cabstar.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    with_conflicting_columns,
)

PIECES = {"name": "bigint", "length": "bigint"}


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer()


def encode_document(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def expected_pieces(tokenizer, rows):
    for doc_id, text, *_ in rows:
        token_ids = encode_document(tokenizer, text)
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            yield doc_id, piece_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def validate_and_count_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(placements, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return len(remaining_capacities)


def place(spark, lengths, num_partitions=2, **options):
    pieces_df = create_small_dataframe(
        spark, list(enumerate(lengths)), PIECES
    ).repartition(num_partitions)
    return packing.place_pieces(pieces_df, 1000, **options).collect()


def test_manifest_covers_all_tokens_for_edge_cases_and_boundary_lengths(
    spark, tokenizer
):
    rows = [
        *((word_count, "a " * word_count) for word_count in (4094, 4095, 4096, 8191)),
        *edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    placements = packing.packing_manifest(docs_df, tokenizer).collect()
    assert sorted_tuples(row[:5] for row in placements) == sorted_tuples(
        expected_pieces(tokenizer, rows)
    )
    validate_and_count_sequences(placements, 4096)


def test_corpus_query_uses_no_more_sequences_than_best_fit_decreasing(
    spark, small_extract, tokenizer
):
    placements = packing.packed_pieces(spark, small_extract).collect()
    expected = list(
        expected_pieces(tokenizer, tables.documents(spark, small_extract).collect())
    )
    assert sorted_tuples(row[:5] for row in placements) == sorted_tuples(expected)
    baseline_count = best_fit_decreasing([piece[3] for piece in expected], 4096)
    assert validate_and_count_sequences(placements, 4096) <= baseline_count


@pytest.mark.parametrize(
    "lengths",
    [
        [
            min(1000, round(Random(seed).lognormvariate(5, 1)) + 1)
            for seed in range(4000)
        ],
        [1] * 3000 + [334] * 600 + [501] * 300,
    ],
    ids=["spread", "ties"],
)
def test_parallel_packing_is_within_one_percent_of_sequential(spark, lengths):
    placements = place(spark, lengths, rows_per_task=700)
    assert sorted(row.name for row in placements) == list(range(len(lengths)))
    assert validate_and_count_sequences(placements, 1000) <= 1.01 * best_fit_decreasing(
        lengths, 1000
    )


def test_assigns_piece_to_best_fit_sequence(spark):
    by_length = {row.length: row for row in place(spark, [700, 600, 350, 40])}
    assert (
        by_length[40].sequence_id
        == by_length[350].sequence_id
        == by_length[600].sequence_id
    )
    assert [by_length[length].offset for length in (700, 600, 350, 40)] == [
        0,
        0,
        600,
        950,
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    lengths = [300, 200, 500] * 20
    assert sorted_tuples(place(spark, lengths, 1)) == sorted_tuples(
        place(spark, lengths, 5)
    )


def test_null_and_zero_lengths_are_unassigned_and_oversized_pieces_raise(spark):
    pieces_df = with_conflicting_columns(
        create_small_dataframe(spark, [(1, None), (2, 0), (3, 5), (3, 5)], PIECES)
    )
    placements_df = packing.place_pieces(pieces_df, 10).select(
        "name", "sequence_id", "offset", "key"
    )
    expected = [(1, None, None), (2, None, None), (3, 0, 0), (3, 0, 5)]
    assert sorted_tuples(placements_df.collect()) == [
        (*row, "theirs") for row in expected
    ]
    with pytest.raises(ValueError, match="longer than a sequence"):
        place(spark, [1001])


def test_packed_sequences_preserve_document_token_ids(spark, tokenizer):
    texts = {1: "one two three four five six seven", 2: "eight", 3: None}
    rebuilt = defaultdict(dict)
    for sequence in packing.pack_documents(
        documents(spark, texts.items()), tokenizer, 6
    ).collect():
        for offset, doc_id, start, length in sequence.pieces:
            rebuilt[doc_id].update(
                enumerate(sequence.ids[offset : offset + length], start)
            )
    assert rebuilt == {
        doc_id: dict(enumerate(encode_document(tokenizer, texts[doc_id])))
        for doc_id in texts
    }


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert packing.packing_manifest(documents(spark, []), tokenizer).collect() == []
