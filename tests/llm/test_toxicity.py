import math
import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cabstar.llm import tables, toxicity
from cabstar.llm.fitting import bounded_sample
from cabstar.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}

# Synthetic insults used only in these tests.
INSULTS = ["zorkwit", "blaxhead", "quzzard", "wryxling"]


def make_toxic_text(seed):
    return f"{generate_text(seed, 60)} {' '.join(Random(seed).sample(INSULTS, 2))} {generate_text(-seed, 60)}"


ROWS = [
    (doc_id, make_toxic_text(doc_id) if doc_id % 4 == 0 else generate_text(doc_id))
    for doc_id in range(240)
]
TOXICITY_LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (3, 0),
        (9001, 0),
        (9002, 0),
        (12345, 1),
    ]
    labels_df = create_small_dataframe(
        spark, TOXICITY_LABELS + edge_case_labels, LABEL_SCHEMA
    )
    docs_df = with_conflicting_columns(documents(spark, ROWS + edge_case_rows()))
    return toxicity.train_toxicity(docs_df, labels_df)


def test_drop_toxic_removes_insults_even_at_end_of_long_text_and_keeps_edge_cases(
    spark, model
):
    clean_rows = [
        *((doc_id, generate_text(doc_id)) for doc_id in range(300, 330)),
        *edge_case_rows(),
    ]
    toxic_rows = [(doc_id, make_toxic_text(doc_id)) for doc_id in range(400, 430)]
    toxic_rows.append((500, generate_text(500, 30_000) + " ZORKWITS,\nBlaxheads!" * 20))
    docs_df = with_conflicting_columns(documents(spark, clean_rows + toxic_rows))
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == sorted_tuples(clean_rows)


def test_scoring_depends_only_on_text_and_does_not_shuffle(spark, model):
    rows = [
        (1, None, "en"),
        (2, "", "de"),
        (3, make_toxic_text(3), "en"),
        (None, make_toxic_text(3), None),
    ]
    scored_df = toxicity.with_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert 0 < scores[1] == scores[2] < 0.5 < scores[3] == scores[None] <= 1
    assert "Exchange" not in get_physical_plan(scored_df)


def test_log_count_ratios_use_smoothed_document_counts(spark):
    # A single-letter text padded with a space on each side has exactly one n-gram.
    rows = [("a", 1)] * 5 + [("a", 0), ("b", 1)] + [("b", 0)] * 11
    labelled_df = create_small_dataframe(
        spark, rows, {"text": "string", "toxic": "int"}
    )
    ratios = sorted(
        row.ratio for row in toxicity.log_count_ratios(labelled_df, 0).collect()
    )
    assert ratios == pytest.approx(
        [math.log(2 / 6 / (12 / 12)), math.log(6 / 6 / (2 / 12))]
    )


def test_model_without_labels_scores_one_half_and_handles_empty_input(spark):
    empty_model = toxicity.train_toxicity(
        documents(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    scored_rows = toxicity.with_toxicity(
        documents(spark, ROWS[:3]), empty_model
    ).collect()
    assert {row.score for row in scored_rows} == {0.5}
    assert toxicity.with_toxicity(documents(spark, []), empty_model).collect() == []


def test_model_trained_on_only_clean_labels_drops_nothing(spark):
    docs_df = documents(spark, ROWS[:8])
    clean_only_model = toxicity.train_toxicity(
        docs_df, create_small_dataframe(spark, [(1, 0), (2, 0)], LABEL_SCHEMA)
    )
    assert toxicity.drop_toxic(docs_df, clean_only_model).count() == 8


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    held_out_df = create_small_dataframe(spark, TOXICITY_LABELS, LABEL_SCHEMA).filter(
        toxicity.is_held_out()
    )
    held_out_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert {
        row.score for row in toxicity.toxicity_scores(spark, str(tmp_path)).collect()
    } == {0.5}


def test_held_out_auc_accuracy_and_false_positive_rate_meet_thresholds(
    spark, medium_extract
):
    scores_df = toxicity.toxicity_scores(spark, medium_extract).filter("held_out")
    rows = scores_df.join(tables.labels(spark, medium_extract), "doc_id").collect()
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.85
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.92
    assert np.mean(clean_scores >= toxicity.THRESHOLD) < 0.02


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    sample, other_sample = (
        bounded_sample(spark.range(0, 5000, 1, partitions), 100).collect()
        for partitions in (1, 7)
    )
    assert sample == other_sample
    assert 70 <= len(sample) <= 100


def test_fit_uses_less_memory_than_sample_and_is_independent_of_batching():
    indices = [
        np.arange(row % 2, 1000, 1 + row % 2, dtype=np.int32) for row in range(2000)
    ]
    counts = [np.ones(len(row_indices), np.float32) for row_indices in indices]
    features = pa.StructArray.from_arrays([indices, counts], ["places", "values"])
    table = pa.table({"toxic": np.arange(2000) % 2, "features": features})
    batched_table = pa.Table.from_batches(table.to_batches(50))
    scales = np.full(1000, 0.5)
    tracemalloc.start()
    try:
        weights, bias = toxicity._fit_regression(batched_table, scales, 0.3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < table.nbytes / 2
    unbatched_weights, unbatched_bias = toxicity._fit_regression(table, scales, 0.3)
    assert np.array_equal(weights, unbatched_weights) and bias == unbatched_bias
