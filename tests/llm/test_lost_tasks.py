"""Test operators when tasks fail midway and are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cabstar.llm import packing, secret_scan, sharding, simhash
from cabstar.session import create_work_folder
from tests.llm.corpus import documents, sorted_tuples, generate_text

OPERATORS = {
    "near copies": simhash.drop_near_copies,
    "packing": lambda df: packing.packing_manifest(df, packing.read_tokenizer()),
    "sharding": lambda df: sharding.assign_shards(df, F.col("text"), shards=3),
    "secrets": lambda df: secret_scan.scan_versions(
        df, secret_scan.BlobLedger(create_work_folder(df.sparkSession))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, tmp_path, name):
    @F.udf("string", useArrow=False)
    def fail_on_first_attempt(text, doc_id):
        if doc_id % 20 == 15 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise RuntimeError("made-up failure")
        return text

    # The token is fake.
    texts = (f"{generate_text(i % 25)} token=madeup123" for i in range(60))
    docs_df = documents(spark, enumerate(texts))
    actual = OPERATORS[name](
        docs_df.withColumn("text", fail_on_first_attempt("text", "doc_id"))
    ).collect()
    assert (tmp_path / "failed").exists()
    assert sorted_tuples(actual) == sorted_tuples(OPERATORS[name](docs_df).collect())
