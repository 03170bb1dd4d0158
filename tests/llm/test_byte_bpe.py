import unicodedata
from hashlib import sha256

import pyarrow.compute as pc
import pytest
import tiktoken

from cabstar.errors import SetupError
from cabstar.llm import byte_bpe, tables
from cabstar.llm.vocabularies import vocabulary_file
from cabstar.llm.word_shuffle import encode_by_words
from cabstar.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(vocabulary_file(byte_bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def encode_whole(ranks):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("block_bytes", [1, 3000, byte_bpe.BLOCK_BYTES])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, ranks, encode_whole, block_bytes
):
    chars = (
        chr(code) for code in range(0x3100) if unicodedata.category(chr(code)) != "Cn"
    )
    unicode_text = "".join(f"a{char}1{char} {char}{char}'s" for char in chars)
    rows = [
        *((doc_id, generate_text(doc_id)) for doc_id in range(20)),
        (20, unicode_text),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    encoded = byte_bpe.encode_texts(docs, ranks, block_bytes=block_bytes)
    expected = [
        (doc_id, encode_whole(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted_tuples(
        byte_bpe.with_decoded(encoded, ranks).collect()
    ) == sorted_tuples(expected)


def test_each_distinct_word_is_encoded_once(spark):
    num_encoded = spark.sparkContext.accumulator(0)

    def fake_encode(_, words):
        num_encoded.add(len(words))
        return [[len(word)] for word in words]

    docs = documents(spark, [(doc_id, "to be or not to be") for doc_id in range(50)])
    encoded = encode_by_words(
        docs, pc.ascii_split_whitespace, None, fake_encode, block_bytes=100
    )
    assert [row.ids for row in encoded.collect()] == [[2, 2, 2, 3, 2, 2]] * 50
    assert num_encoded.value == 4


def test_decoding_handles_empty_null_and_invalid_ids(spark, ranks):
    lead_id = ranks["é".encode()[:1]]
    rows = [
        ([],),
        (None,),
        ([lead_id],),
        ([lead_id, None],),
        ([-1],),
        ([len(ranks)],),
        ([lead_id],),
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, {"ids": "array<int>"})
    ).coalesce(1)
    decoded = [row.decoded for row in byte_bpe.with_decoded(df, ranks).collect()]
    assert decoded == [b"", None, b"\xc3", None, None, None, b"\xc3"]


def test_corpus_query_hashes_ids_and_decoded_bytes(spark, small_extract, encode_whole):
    def compute_digests(text):
        ids = encode_whole(text)
        contents = (" ".join(map(str, ids)), text)
        return len(ids), *(sha256(content.encode()).hexdigest() for content in contents)

    docs = tables.documents(spark, small_extract).collect()
    actual = byte_bpe.byte_bpe_round_trip(spark, small_extract).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (doc.doc_id, *compute_digests(doc.text)) for doc in docs
    )


def test_round_trip_plan_has_three_exchanges_and_one_arrow_eval(spark, small_extract):
    plan = get_physical_plan(byte_bpe.byte_bpe_round_trip(spark, small_extract))
    assert plan.count("Exchange") == 3
    assert plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark, ranks):
    encoded = byte_bpe.encode_texts(documents(spark, []), ranks)
    assert byte_bpe.with_decoded(encoded, ranks).collect() == []


def test_missing_tokenizer_dir_raises_setup_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SetupError, match="TOKENIZER_DIR"):
        vocabulary_file(byte_bpe.RANKS_FILE)
