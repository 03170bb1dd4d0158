"""The pages and reader comments in these tests are synthetic."""

import re
from collections import Counter
from html import unescape
from itertools import pairwise, product

import numpy as np
import pytest

from cabstar.llm import html_extraction, tables
from cabstar.llm.crf import Crf, fit_crf
from cabstar.llm.html_blocks import parse_leaf_blocks
from cabstar.llm.html_training import made_up_page, generate_synthetic_pages
from cabstar.session import create_small_dataframe
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import get_physical_plan

TITLE = "A quiet day"
ONE = generate_text(1, 50)
TWO = generate_text(2, 35)
OTHER = generate_text(3, 40)
BODY = f"<p>{ONE}</p><p>Yes.</p><h2>Later</h2><p>{TWO}</p>"
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>The Site</h1><p>News for all.</p></header><nav>{LINKS}</nav><main>"
    f"<article><header><h1>{TITLE}</h1></header>{BODY}</article><aside><p>{OTHER}</p></aside>"
    f'<section id="comments"><article><p>{OTHER * 4}</p></article></section></main>'
    f"<footer><p>{OTHER}</p></footer>",
    "named": f'<div id="cookieConsent"><p>{OTHER}</p><button>OK</button></div><div class=menu>'
    f'{LINKS}</div><div class="wrap has-sidebar"><div class="post-body">{ARTICLE}</div>'
    f'<div class="sidebar"><p>{OTHER}</p></div></div><div class="comment-content">{OTHER}</div>',
    "insets": f'<article><h1>{TITLE}</h1><p>{ONE}</p><div class="ad">{OTHER}</div><p>Yes.</p>'
    f"<form><p>Get our letter every week.</p><input></form><h2>Later</h2><p>{TWO}</p>"
    f'<div class="comments"><p>{OTHER}</p></div></article>',
    "unnamed": f"<div><div>{LINKS}</div><div><div>{ARTICLE}</div></div><div><h3>More</h3>{LINKS}"
    "</div><div>© 2021 The Site. All rights reserved.</div></div>",
    "unnamed comments": f"<div class=x1>{LINKS}</div><div class=x2>{ARTICLE}</div><div class=x3>"
    f"<h3>2 comments</h3>{f'<div><b>Sam</b><p>{OTHER}</p></div>' * 2}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>© 2003 The Site</table>",
    "inside a form": f"<form><nav>{LINKS}</nav><div id=content>{ARTICLE}</div></form>",
    "nested comments": f"<article>{ARTICLE}<section><article><p>{OTHER}</article></section>",
    "paragraphs as divs": f"<div>{LINKS}</div><div>"
    + ARTICLE.replace("<p>", "<div class=x9>").replace("</p>", "</div>"),
    "bare": ARTICLE,
}


@pytest.fixture(scope="module")
def model(spark):
    return html_extraction.default_extractor(spark)


def extract(spark, model, html_pages):
    pages_df = create_small_dataframe(
        spark, [(html, 1) for html in html_pages], {"html": "string", "text": "int"}
    )
    extracted_df = html_extraction.with_main_text(
        with_conflicting_columns(pages_df), model
    )
    assert "Exchange" not in get_physical_plan(extracted_df)
    return [row.text for row in extracted_df.collect()]


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>un<b>bro</b>ken &amp;lt; &#x1F600;\n\t x<br>y<P>z",
            ["unbroken &lt; 😀 x y", "z"],
        ),
        ('<script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no -->a < b', ["a < b"]),
        (
            '<title>no</title><div title="a>b">one<div>two</div>three</div>',
            ["one", "two", "three"],
        ),
        (
            "<p>a <svg><text>no</text></svg>b<svg/> c<select><option>no</select>",
            ["a b c"],
        ),
        ("</div></b><b><p>a</b>b</p>c<!-- never closed <p>no", ["ab", "c"]),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"], id="endless references"
        ),
        ("<p>cut <a href='/", ["cut"]),
    ],
)
def test_parses_leaf_blocks_from_edge_case_markup(html, texts):
    assert [block.text for block in parse_leaf_blocks(html)[0]] == texts


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    crf = Crf(
        {"a": 0, "b": 1, "c": 2}, rng.normal(size=(4, 3)), rng.normal(size=(4, 4))
    )
    sequences = [
        [[feature] for feature in rng.choice(list("abc"), size)]
        for size in (5, 0, 1, 6, 3)
    ]

    def score_path(sequence, path):
        emission_score = sum(
            crf.emissions[crf.features[feature], state]
            for (feature,), state in zip(sequence, path)
        )
        return emission_score + sum(
            crf.transitions[transition] for transition in pairwise([-1, *path, -1])
        )

    for sequence, decoded_path in zip(sequences, crf.decode(sequences), strict=True):
        best_score = max(
            score_path(sequence, path)
            for path in product(range(3), repeat=len(sequence))
        )
        assert score_path(sequence, decoded_path) == pytest.approx(best_score)


def test_crf_learns_transitions_when_features_are_identical():
    sequences = [[["same"]] * size for size in range(1, 9)]
    crf = fit_crf(
        sequences, [[i % 2 for i in range(len(sequence))] for sequence in sequences], 2
    )
    assert crf.decode([[["same", "unknown"]] * 11])[0].tolist() == [0, 1] * 5 + [0]


def test_extracts_only_article_text_from_handwritten_layouts(spark, model):
    actual = dict(zip(LAYOUTS, extract(spark, model, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, f"{TITLE} {ONE} Yes. Later {TWO}")


def test_precision_and_recall_on_held_out_pages(spark, model):
    pages = [made_up_page(seed) for seed in range(10**6, 10**6 + 300)]
    actual_counts = [
        Counter(text.split())
        for text in extract(spark, model, (p["html"] for p in pages))
    ]
    expected_counts = [Counter(" ".join(page["article"]).split()) for page in pages]
    true_positives = sum(
        (actual & expected).total()
        for actual, expected in zip(actual_counts, expected_counts)
    )
    assert true_positives > 0.97 * sum(counts.total() for counts in actual_counts)
    assert true_positives > 0.97 * sum(counts.total() for counts in expected_counts)


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article>{f'<p>{TWO}' * 12_000}"
    nested_page = f"{'<div>' * 30_000}<article><p>{ONE}"
    pages = [
        None,
        "",
        " <html></html>",
        f"<nav>{LINKS}</nav>",
        long_page,
        nested_page,
        ONE,
        ONE,
    ]
    assert extract(spark, model, pages) == [
        "",
        "",
        "",
        "",
        " ".join([TWO] * 12_000),
        ONE,
        ONE,
        ONE,
    ]
    assert extract(spark, model, []) == []


def test_model_trained_on_empty_data_extracts_no_text(spark):
    empty_model = html_extraction.train_extractor(generate_synthetic_pages(spark, 0))
    assert extract(spark, empty_model, [ARTICLE]) == [""]


def test_corpus_query_extracts_article_from_every_page(spark, medium_extract):
    def extract_reference_article(html):
        article_html = re.search("(?s)<article>(.*)</article>", html)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return text, len(text)

    pages = tables.read_pages(spark, medium_extract).collect()
    actual = html_extraction.page_texts(spark, medium_extract).collect()
    assert sorted(actual) == sorted(
        (page.page_id, page.url, *extract_reference_article(page.html))
        for page in pages
    )
