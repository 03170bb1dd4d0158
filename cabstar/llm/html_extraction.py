"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Each page is a sequence of blocks, with features derived from their text and their ancestors' tags
and attributes. Each block has one of four states: before the article, in it, an inset within it,
or after it. This lets the model keep a one-word paragraph inside the article and drop a long
comment after it. Viterbi decoding selects the most likely states. Extraction takes a single pass
over the pages and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import tables
from cabstar.llm.columns import text_or_empty
from cabstar.llm.crf import Chain, Crf, fit_crf
from cabstar.llm.fitting import bounded_sample
from cabstar.llm.html_blocks import parse_leaf_blocks
from cabstar.llm.html_features import block_features
from cabstar.llm.html_training import generate_synthetic_pages

TRAINING_PAGES = 2000

_STATES = _BEFORE, _ARTICLE, _INSET, _AFTER = range(4)
_BLOCKS_PER_BATCH = 10_000
_LABELLED_CHAIN = pa.struct(
    {"features": pa.list_(pa.list_(pa.string())), "states": pa.list_(pa.int64())}
)


def train_extractor(labelled_pages: DataFrame, max_fit_pages: int = 2000) -> Crf:
    """Fit the model to a sample of at most `max_fit_pages` labelled pages.

    The input needs an ``html`` column and an ``article`` array with the text of each block to
    keep. Nulls in either are treated as empty. A model trained on no pages extracts no text.
    """

    @F.arrow_udf("features array<array<string>>, states array<long>")
    def build_labelled_sequences(html_array: pa.Array, articles: pa.Array) -> pa.Array:
        texts, features = zip(*map(_featurize_page, html_array.to_pylist()))
        states = list(map(_label_states, texts, articles.to_pylist()))
        return pa.array(zip(features, states), _LABELLED_CHAIN)

    pages = labelled_pages.select(text_or_empty("html").alias("html"), "article")
    sample = bounded_sample(pages, max_fit_pages)
    rows = (
        sample.select(build_labelled_sequences("html", "article").alias("chain"))
        .select("chain.*")
        .collect()
    )
    return fit_crf(
        [row.features for row in rows], [row.states for row in rows], len(_STATES)
    )


def default_extractor(spark: SparkSession) -> Crf:
    """Train a model on pages from `generate_synthetic_pages`.

    Training on labelled pages from the actual crawl gives better results.
    """
    return train_extractor(generate_synthetic_pages(spark, TRAINING_PAGES))


def with_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add or replace the ``text`` column with the article from each full ``html`` document.

    Character references are decoded, whitespace is collapsed, and article blocks are joined with
    a single space in document order. Malformed markup is parsed on a best-effort basis. Pages
    that are null, empty or have no article yield an empty string. Identical pages yield identical
    text. All rows and other columns are preserved, and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract_texts(html_array: pa.Array) -> pa.Array:
        chunks = (
            _extract_main_text(batch, model) for batch in _batch_pages(html_array)
        )
        return pa.chunked_array(list(chunks), pa.string()).combine_chunks()

    return pages.withColumn("text", extract_texts(text_or_empty("html")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in a corpus."""
    extracted = with_main_text(
        tables.read_pages(spark, data_dir), default_extractor(spark)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _featurize_page(html: str) -> tuple[list[str], Chain]:
    blocks, elements = parse_leaf_blocks(html)
    return [block.text for block in blocks], block_features(blocks, elements)


def _label_states(
    texts: Sequence[str], article: Sequence[str | None] | None
) -> list[int]:
    article_texts = {" ".join(text.split()) for text in article or () if text}
    indices = [index for index, text in enumerate(texts) if text in article_texts]
    if not indices:
        return [_BEFORE] * len(texts)
    span_states = [
        _ARTICLE if text in article_texts else _INSET
        for text in texts[indices[0] : indices[-1] + 1]
    ]
    return (
        [_BEFORE] * indices[0] + span_states + [_AFTER] * (len(texts) - indices[-1] - 1)
    )


def _batch_pages(html_array: pa.Array) -> Iterator[list[tuple[list[str], Chain]]]:
    batch, num_blocks = [], 0
    for html in html_array:
        batch.append(_featurize_page(html.as_py()))
        num_blocks += len(batch[-1][0])
        if num_blocks >= _BLOCKS_PER_BATCH:
            yield batch
            batch, num_blocks = [], 0
    yield batch


def _extract_main_text(batch: list[tuple[list[str], Chain]], model: Crf) -> pa.Array:
    decoded = model.decode([features for _, features in batch])
    article_texts = (
        compress(texts, states == _ARTICLE)
        for (texts, _), states in zip(batch, decoded)
    )
    return pa.array(map(" ".join, article_texts), pa.string())
