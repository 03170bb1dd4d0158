"""Readers for text corpus tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cabstar.sources.storage import StoragePath

# A Parquet file up to this size often has a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_repartitioned(spark, f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return read_repartitioned(spark, f"{data_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, by ``doc_id``, for a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_repartitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data, repartitioning across all cores if it consists of a few small files."""
    df = spark.read.parquet(path)
    num_files = len(df.inputFiles())
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        2 * num_files <= num_cores
        and StoragePath(spark, path).size() <= num_files * _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores) if needs_repartition else df
