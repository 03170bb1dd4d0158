"""All addresses and numbers in these tests are fake."""

import re
from hashlib import sha256
from random import Random

import pytest

from cabstar.llm import pii, tables
from cabstar.llm.pii_patterns import KINDS
from cabstar.llm.pii_training import generate_synthetic_sentences
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    reversed_digits = digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_model(spark)


def redact_texts(spark, model, texts):
    pii_df = pii.with_pii(documents(spark, enumerate(texts)), model)
    return dict(pii_df.select("text", "redacted").collect())


def test_base_spans_match_brute_force_and_are_always_retained(spark, model):
    rng = Random(1)
    fragments = (
        "a@b.c|@|.|_|-| | |😀|+1|(2)|0|0255|256|1.2|4111111111111111|555 0100|x".split(
            "|"
        )
    )
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ]
    rows = [
        *enumerate([*random_texts, "a@b.c_d@e.f", f"1.2.3.{'9' * 400}"]),
        *edge_case_rows(),
    ]
    pii_df = pii.with_pii(with_conflicting_columns(documents(spark, rows)), model)
    results = pii_df.collect()
    assert sorted_tuples((row.doc_id, row.text) for row in results) == sorted_tuples(
        rows
    )
    for row in results:
        assert row.base_spans == sorted(find_reference_spans(row.text or ""))
        assert set(row.base_spans) <= set(row.spans)
        assert (row.redacted == row.text) == (not row.spans)
    assert {span.kind for row in results for span in row.base_spans} == set(KINDS)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(pii_df))


def test_tree_model_detects_pii_missed_by_base_patterns(spark, model):
    expected = {
        "Ask jane [at] example [dot] com today": "Ask [EMAIL] today",
        "Ask rené.roy@example.org today": "Ask [EMAIL] today",
        "It came from 2001:db8::8a2e:370:7334 again": "It came from [IP] again",
        "Block 192[.]0[.]2[.]17 now": "Block [IP] now",
        "Paid by 4111.1111.1111.1111 twice": "Paid by [CARD] twice",
        "Both 4111111111111111 5500005555555559 work": "Both [CARD] [CARD] work",
        "My card number is 4111 1111 1111 1112, I think": "My card number is [CARD], I think",
        "Ring (212) 555-0147 or 212-555-0198.": "Ring [PHONE] or [PHONE].",
        "Phone: 2125550147": "Phone: [PHONE]",
        "Then +1 (212) 555-0147 192.0.2.17 left": "Then [PHONE] [IP] left",
    }
    assert redact_texts(spark, model, expected) == expected


def test_non_pii_numbers_are_not_redacted(spark, model):
    texts = [
        "Your order number: 212-555-0198 has left",
        "The count was 2125550147 by 2021-03-14 at 12:30:45",
        "It cost 12.500.000 in 1998-2004, see ISBN 978-3-161-48410-0",
        "We met at noon.Then we left, for build 4111111111111112",
        "Commit 9f3ab18769629843cd calls abc::def",
    ]
    assert redact_texts(spark, model, texts) == dict(zip(texts, texts))


def test_detects_pii_after_long_repeated_prefix_without_stack_overflow(spark, model):
    prefixes = [
        "7" * 150_000,
        "1 " * 20_000,
        "a" * 150_000,
        "a@b" + ".c" * 50_000,
        "+1" + "(" * 99_000,
    ]
    redacted = redact_texts(
        spark, model, [f"{prefix}, so ask a@example.com" for prefix in prefixes]
    )
    assert all(text.endswith(", so ask [EMAIL]") for text in redacted.values())


def test_precision_and_recall_on_held_out_sentences(spark, model):
    held_out_df = generate_synthetic_sentences(
        spark, 3000, first=pii.TRAINING_SENTENCES
    )
    rows = pii.with_pii(
        held_out_df.withColumnRenamed("spans", "truth"), model
    ).collect()
    model_span_correct = [
        span in row.truth
        for row in rows
        for span in set(row.spans) - set(row.base_spans)
    ]
    true_span_detected = [span in row.spans for row in rows for span in row.truth]
    assert sum(model_span_correct) / len(model_span_correct) > 0.96
    assert sum(true_span_detected) / len(true_span_detected) > 0.9


def test_untrained_model_adds_no_spans_and_empty_input_returns_no_rows(spark):
    empty_model = pii.train_pii(generate_synthetic_sentences(spark, 0))
    text = "(212) 555-0147 or a@example.com"
    assert redact_texts(spark, empty_model, [text]) == {
        text: "(212) 555-0147 or [EMAIL]"
    }
    assert pii.with_pii(documents(spark, []), empty_model).collect() == []


def test_corpus_query_matches_brute_force(spark, medium_extract, model, monkeypatch):
    def summarize_spans(text):
        spans = sorted(find_reference_spans(text), key=lambda span: span[0])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        return *map(serialized.count, KINDS), sha256(serialized.encode()).hexdigest()

    monkeypatch.setattr(pii, "default_model", lambda _: model)
    texts = dict(
        tables.documents(spark, medium_extract).select("doc_id", "text").collect()
    )
    findings = pii.personal_data_findings(spark, medium_extract).collect()
    assert {row.doc_id: row[1:6] for row in findings} == {
        doc_id: summarize_spans(texts[doc_id]) for doc_id in texts
    }
    assert all(
        re.search("[0-9]{3}|@", texts[row.doc_id]) for row in findings if row.spans
    )
