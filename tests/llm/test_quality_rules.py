import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from cabstar.llm import quality_rules, tables
from cabstar.llm.quality_rules import RiskBudget
from cabstar.llm.text_counts import WORD, text_counts
from cabstar.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def make_corrupted_text(seed):
    """Generate text corrupted in one of three ways, selected by the seed."""
    text = generate_text(seed)
    return (text.replace(" ", "### "), text.upper(), text.replace(" ", " | "))[seed % 3]


def test_counts_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = Random(1)
    fragments = ["a", "b", "A", "é😀", "<#>", " ", " ", " ", "\n", "\r\n", "\t", " "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ]
    rows = [
        *enumerate([*random_texts, "a", "a a", "a a a", "a a a a", "x\n \nx\n \nx "]),
        *edge_case_rows(),
    ]
    counts_df = text_counts(
        with_conflicting_columns(documents(spark, rows)), doc_id=F.col("doc_id")
    )
    expected = [
        (doc_id, *compute_reference_counts(text or "")) for doc_id, text in rows
    ]
    assert sorted_tuples(
        counts_df.select("doc_id", *COUNT_COLUMNS).collect()
    ) == sorted_tuples(expected)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(counts_df))


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 100), (10, 10), (950, 20_000)]
    cases_df = create_small_dataframe(
        spark, cases, {"errors": "bigint", "trials": "bigint"}
    )
    cdf_df = cases_df.select(
        quality_rules.binomial_cdf(F.col("errors"), F.col("trials"), 0.05)
    )
    for (errors, trials), (probability,) in zip(cases, cdf_df.collect()):
        numerator = sum(
            math.comb(trials, k) * 19 ** (trials - k) for k in range(errors + 1)
        )
        assert probability == pytest.approx(
            float(Fraction(numerator, 20**trials)), rel=1e-9
        )


def test_drops_corrupted_text_only_in_strata_with_sufficient_labels(spark):
    ids_by_lang = {"en": range(200), None: range(200, 400), "rare": range(400, 430)}
    good_rows = [
        (doc_id, generate_text(doc_id), lang)
        for lang, doc_ids in ids_by_lang.items()
        for doc_id in doc_ids
    ]
    bad_rows = [
        (doc_id + 1000, make_corrupted_text(doc_id), lang)
        for doc_id, _, lang in good_rows[::5]
    ]
    labels = [(row[0], 1) for row in good_rows] + [(row[0], 0) for row in bad_rows[::2]]
    labels_df = create_small_dataframe(
        spark, [*labels, (0, 1), (1, 0), (2, None), (None, 0)], LABEL_SCHEMA
    )
    short = (2000, generate_text(1, 49), "en")
    repetitive = (2001, "again and again " * 40, "en")
    valid_edge_cases = [
        (2002, generate_text(1, 50), "en"),
        (None, generate_text("x"), "en"),
        (1000, generate_text("y"), "en"),
    ]
    rows = [
        *good_rows,
        good_rows[0],
        *bad_rows,
        bad_rows[0],
        short,
        repetitive,
        *valid_edge_cases,
        (2003, None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = quality_rules.drop_low_quality(docs_df, labels_df)
    uncalibrated_rows = [row for row in bad_rows if row[2] == "rare"]
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted_tuples(
        filtered_df.select("doc_id", "text", "lang").collect()
    ) == sorted_tuples(
        [*good_rows, good_rows[0], *valid_edge_cases, *uncalibrated_rows]
    )


def test_cutoffs_bound_false_rejection_rate_in_all_strata(spark):
    # Symbol counts in good texts are exponentially distributed, so the true rejection rate is known.
    symbol_count_expr = "-20 * ln(1 - rand(1)) + if(id % 7 < 4, 0, 75)"
    counts_df = spark.range(0, 42_000, 1, 4).selectExpr(
        "string(id % 20) AS stratum",
        "xxhash64(id) AS content",
        "id % 7 < 4 AS good",
        f"{symbol_count_expr} AS n_symbols",
        "1000 AS word_chars",
        "200 AS n_words",
        *(
            f"0 AS n_{name}"
            for name in ("capitals", "non_letters", "dup_lines", "repeat_words")
        ),
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        counts_df, RiskBudget(false_rejection=0.03)
    ).collect()
    assert len(cutoffs) == 20
    for stratum in cutoffs:
        assert math.exp(-1000 * stratum.symbols / 20) <= 0.03
        assert stratum.p_value <= 0.1 / 20
        assert stratum.bad_rejected > stratum.good_rejected > 0


def test_corpus_query_matches_reference_counts_and_classifies_quality(
    spark, medium_extract
):
    texts = dict(
        tables.documents(spark, medium_extract).select("doc_id", "text").collect()
    )
    quality_labels = dict(
        tables.labels(spark, medium_extract).select("doc_id", "quality").collect()
    )
    rows = quality_rules.quality_verdicts(spark, medium_extract).collect()
    assert {row[0]: row[1:6] for row in rows} == {
        doc_id: compute_reference_counts(texts[doc_id]) for doc_id in texts
    }
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
    assert not any(row.kept for row in rows if row.base_failed)


def test_empty_input_returns_no_rows(spark):
    result_df = quality_rules.evaluate_quality(
        documents(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert result_df.collect() == []
