"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory, whose ``labels`` train the first two stages. Every stage but the
last preserves its input columns. See each operator for its handling of null and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from cabstar.llm import packing, quality_rules, secret_scan, simhash, tables, toxicity
from cabstar.session import create_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or that a calibrated rule rejects."""
    return quality_rules.drop_low_quality(docs, tables.labels(spark, sf_dir))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return toxicity.drop_toxic(docs, toxicity.train_corpus_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each group."""
    return simhash.drop_near_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the text with a placeholder, without dropping any documents."""
    return secret_scan.redact_secrets(
        docs, secret_scan.BlobLedger(create_work_folder(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 4,096-token sequence."""
    return packing.packing_manifest(docs, packing.read_tokenizer())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the shared work folder."""
    folder = create_work_folder(spark)
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet((folder / name).uri)
        docs = tables.read_repartitioned(spark, (folder / name).uri)
    return docs
