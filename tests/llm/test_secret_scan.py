"""All credentials in these tests are fake."""

import re
from hashlib import sha256

import pytest

from cabstar.llm import secret_scan, tables
from cabstar.llm.secret_scan import BASE_RULES, BlobLedger, Rule
from cabstar.session import create_small_dataframe
from cabstar.sources.storage import StoragePath
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    with_conflicting_columns,
)

HISTORY_SCHEMA = {"path": "string", "commit": "int", "text": "string"}
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

EDGE_CASE_TEXTS = [
    "😀 PassWord = 'abcdefgh' and apikey:1234567",
    "token=token = abcdefgh",
    f'"api_key": "{"0f" * 16}" {"a" * 31} {"B" * 40}',
    f"{ACCESS_KEY}x AKIA01234567890 AKIAAKIA01234567",
    "ſecret=abcdefgh toKen=abcdefgh",
    "f" * 200_000 + " secret" + " " * 50_000 + "eyJ" * 30_000,
]


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(StoragePath(spark, str(tmp_path / "ledger")))


def find_reference_spans(text):
    matches_by_kind = {
        "assign": (
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 8
        ),
        "access": (
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ),
        "hex": (
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ),
    }
    return [
        (*match.span(), kind)
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def test_spans_match_brute_force_on_edge_cases(spark, ledger):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, EDGE_CASE_TEXTS[0]), *edge_case_rows()]
    scanned_df = secret_scan.scan_versions(
        with_conflicting_columns(documents(spark, rows)), ledger
    )
    actual = [
        (row.doc_id, row.blob, list(map(tuple, row.secrets)))
        for row in scanned_df.collect()
    ]
    expected = [
        (doc_id, "theirs", sorted(find_reference_spans(text or "")))
        for doc_id, text in rows
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    secret_text = f"key {ACCESS_KEY} pin 1234"
    initial_rows = [
        ("a", 1, secret_text),
        ("copy of a", 1, secret_text),
        ("a", 2, "mended"),
    ]
    history_df = create_small_dataframe(
        spark, [*initial_rows, ("a", 3, secret_text), ("b", 3, "new")], HISTORY_SCHEMA
    )
    old_pin_rule = Rule("pin", "[0-9]{4}$")
    new_pin_rule = Rule("pin", "pin [0-9]{4}")
    assert (
        ledger.update(
            create_small_dataframe(spark, initial_rows, HISTORY_SCHEMA),
            [*BASE_RULES, old_pin_rule],
        )
        == 2
    )
    assert ledger.update(history_df, [*BASE_RULES, old_pin_rule]) == 1
    assert ledger.update(history_df, BASE_RULES) == 0

    scanned_rows = secret_scan.scan_versions(
        history_df, ledger, [*BASE_RULES, new_pin_rule]
    ).collect()
    applied_rules = [entry.rules for entry in ledger.entries().collect()]
    assert len(applied_rules) == 6 and applied_rules.count([new_pin_rule.version]) == 3
    assert {
        row[:2]: row.secrets for row in scanned_rows if row.secrets
    } == dict.fromkeys(
        [("a", 1), ("copy of a", 1), ("a", 3)], [(4, 24, "access"), (25, 33, "pin")]
    )


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, ledger):
    history_df = create_small_dataframe(spark, [("a", 1, ACCESS_KEY)], HISTORY_SCHEMA)
    ledger.update(history_df)
    ledger.entries().write.mode("append").parquet(ledger.folder.uri)
    (row,) = secret_scan.scan_versions(history_df, ledger).collect()
    assert row.secrets == [(0, 20, "access")]


def test_redaction_changes_only_secrets_and_text_length(spark, ledger):
    pem_header, pem_footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    redactions = {
        f"é token={'ab' * 20} rest": "é [SECRET] rest",
        f"a {pem_header}\nbWFkZSB1cA==\n{pem_footer} b": "a [SECRET] b",
        f"cut {pem_header}\n{'bWFk' * 8}\nshort": "cut [SECRET]\nshort",
        f"use ghp_{'X' * 36}.": "use [SECRET].",
        f"Bearer eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}": "Bearer [SECRET]",
        "https://host.example:80/a@b": "https://host.example:80/a@b",
        "": "",
        None: None,
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in redactions] * 2)
    )
    redacted_df = secret_scan.redact_secrets(docs_df, ledger)
    expected_df = documents(spark, [(None, text) for text in redactions.values()] * 2)
    assert redacted_df.dtypes == docs_df.dtypes
    assert sorted_tuples(redacted_df.collect()) == sorted_tuples(
        with_conflicting_columns(expected_df).collect()
    )


def test_corpus_query_matches_brute_force(spark, medium_extract):
    def summarize_spans(text):
        spans = sorted(find_reference_spans(text), key=lambda span: span[0])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = (serialized.count(rule.kind) for rule in BASE_RULES)
        return *counts, sha256(serialized.encode()).hexdigest(), serialized

    docs = tables.documents(spark, medium_extract).collect()
    findings = secret_scan.secret_findings(spark, medium_extract).collect()
    assert sorted_tuples(findings) == sorted_tuples(
        (doc.doc_id, *summarize_spans(doc.text)) for doc in docs
    )
    assert any(row.spans for row in findings)


def test_empty_input_returns_no_rows(spark, ledger):
    assert secret_scan.scan_versions(documents(spark, []), ledger).collect() == []
