import pytest

import corpus_pipeline
from cabstar.llm import packing
from cabstar.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_and_count_sequences, expected_pieces
from tests.llm.test_quality_rules import make_corrupted_text
from tests.llm.test_toxicity import make_toxic_text

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows, labels):
        docs_df = with_conflicting_columns(documents(spark, rows))
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        create_small_dataframe(spark, labels, LABEL_SCHEMA).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run_pipeline


def test_packed_output_reflects_every_pipeline_stage(run):
    clean = [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
    corrupted = [(doc_id, make_corrupted_text(doc_id)) for doc_id in range(200, 240)]
    toxic = [(doc_id, make_toxic_text(doc_id)) for doc_id in range(240, 300)]
    duplicates = [
        (300, generate_text(7)),
        (301, generate_text(8).replace(" ", "\n", 3)),
    ]
    # The password is fake.
    unredacted, redacted = (
        f"{generate_text(302)} {suffix}"
        for suffix in ("password=made-up-1234", "[SECRET]")
    )
    labels = [
        (doc_id, int(not 200 <= doc_id < 240), int(doc_id >= 240))
        for doc_id in range(290)
    ]
    packed = run(
        [*clean, *corrupted, *toxic, *duplicates, (302, unredacted), *edge_case_rows()],
        labels,
    )
    valid_edge_cases = [
        (9004, generate_text("long", 60_000)),
        (9007, generate_text("repeated")),
        (9007, generate_text("same id")),
        (None, generate_text("no id")),
    ]
    expected = expected_pieces(
        packing.read_tokenizer(), [*clean, (302, redacted), *valid_edge_cases]
    )
    assert sorted_tuples(row[:5] for row in packed) == sorted_tuples(expected)
    validate_and_count_sequences(packed, packing.SEQUENCE_TOKENS)


def test_empty_corpus_returns_no_rows(run):
    assert run([], []) == []
