import re
from random import Random

from pyspark.sql import functions as F

from cabstar.llm import spans
from cabstar.session import create_small_dataframe

ANNOTATED_TEXT_SCHEMA = {
    "text": "string",
    "spans": "array<struct<start:int,end:int,kind:string>>",
}


def make_annotated_df(spark, text, *span_tuples):
    span_dicts = [dict(zip(("start", "end", "kind"), span)) for span in span_tuples]
    return create_small_dataframe(spark, [(text, span_dicts)], ANNOTATED_TEXT_SCHEMA)


def test_span_offsets_use_code_points_for_any_match_count(spark):
    rng = Random(1)
    texts = ["".join(rng.choices("😀é1 \n", k=size)) for size in (*range(40), 200_000)]
    df = create_small_dataframe(spark, [(text,) for text in texts], {"text": "string"})
    results = df.select(spans.Pattern("ones", "1+").spans(F.col("text"))).collect()
    for text, (actual_spans,) in zip(texts, results):
        assert [span[:2] for span in actual_spans] == [
            match.span() for match in re.finditer("1+", text)
        ]


def test_redaction_removes_every_character_of_nested_and_overlapping_spans(spark):
    df = make_annotated_df(
        spark, "😀123456789", (7, 10, "d"), (1, 4, "a"), (2, 3, "b"), (3, 6, "c")
    )
    redacted_col = spans.redacted(F.col("text"), F.col("spans"), F.upper)
    assert df.select(redacted_col).first()[0] == "😀AC6D"


def test_serialized_spans_are_sorted_by_start_then_kind_priority(spark):
    df = make_annotated_df(
        spark, "", (10, 11, "z"), (2, 3, "other"), (2, 4, "a"), (2, 9, "z")
    )
    serialized = df.select(spans.listing(F.col("spans"), ["z", "a"])).first()[0]
    assert serialized == "z:2:9,a:2:4,other:2:3,z:10:11"
