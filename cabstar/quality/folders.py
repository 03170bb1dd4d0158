"""Audit monthly partitions and find leftover files using the lake's object listing."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.times import has_reached_age
from cabstar.periods import Period, get_periods
from cabstar.schemas import PERIOD, STORED_OBJECTS
from cabstar.sources import extracts
from cabstar.sources.lake import DEFAULT_SUBJECT

SMALL_FILE_BYTES = 16 << 20

# Newer objects may belong to a write that is still in progress.
LEFTOVER_AGE_DAYS = 7


def data_files(objects: DataFrame, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Return the trip data files Spark reads, with their layer, period and month directory."""
    subject = re.escape(subject)
    pattern = (
        rf"\A(bronze/{subject}/trip_data|gold/{subject}/fact_trip)"
        r"/year=[0-9]{4}/month=(0?[1-9]|1[0-2])/[^/._][^/]*\.parquet\z"
    )
    layer, year, month = (
        F.split_part("object_path", F.lit("/"), F.lit(i)) for i in (1, -3, -2)
    )
    path_columns = {
        "layer": layer,
        "year": F.substring_index(year, "=", -1).try_cast("int"),
        "month": F.substring_index(month, "=", -1).try_cast("int"),
        "month_folder": month,
    }
    return objects.filter(F.col("object_path").rlike(pattern)).withColumns(path_columns)


def folder_health(objects: DataFrame, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Summarize file counts and sizes per layer and month to identify partitions to compact.

    ``spellings`` counts a month's distinct directory names, such as ``month=1`` and ``month=01``.
    """
    size = F.col("size_bytes")
    by_partition = data_files(objects, subject).groupBy("layer", *PERIOD)
    return by_partition.agg(
        F.count("*").alias("data_files"),
        F.sum(size).alias("total_bytes"),
        F.count_if(size < SMALL_FILE_BYTES).alias("small_files"),
        F.count_if(size == 0).alias("empty_files"),
        F.count_distinct("month_folder").cast("int").alias("spellings"),
    )


def gold_freshness(objects: DataFrame, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Return each month's latest bronze and gold write times and its freshness status."""
    bronze_written = F.col("bronze_written")
    gold_written = F.col("gold_written")
    status = (
        F.when(gold_written.isNull(), "gold_missing")
        .when(bronze_written.isNull(), "bronze_missing")
        .when(bronze_written > gold_written, "stale")
        .otherwise("current")
    )
    aggs = (
        F.max(F.when(F.col("layer") == layer, F.col("created_at"))).alias(
            f"{layer}_written"
        )
        for layer in ("bronze", "gold")
    )
    return (
        data_files(objects, subject)
        .groupBy(*PERIOD)
        .agg(*aggs)
        .withColumn("status", status)
    )


def months_to_build(objects: DataFrame, subject: str = DEFAULT_SUBJECT) -> list[Period]:
    """Return the bronze months whose fact table partition is missing or stale."""
    needs_build = F.col("status").isin("gold_missing", "stale")
    return get_periods(gold_freshness(objects, subject).filter(needs_build))


def find_leftover_objects(
    objects: DataFrame, as_of: datetime, min_age_days: int = LEFTOVER_AGE_DAYS
) -> DataFrame:
    """Return unused objects, classified by ``kind``, for manual cleanup.

    These are files from uncommitted task attempts, zero-byte data files and orphaned checksums.
    """
    path = F.col("object_path")
    # Map each checksum to its data file. Other objects map to themselves, so they always match.
    target_path = F.regexp_replace(path, r"/\.([^/]+)\.crc\z", "/$1")
    existing_paths = objects.select(path.alias("present_path"))
    kind = (
        F.when(path.contains("/_temporary/"), "abandoned_attempt")
        .when((F.col("size_bytes") == 0) & path.endswith(".parquet"), "empty_data_file")
        .when(F.col("present_path").isNull(), "orphaned_checksum")
    )
    return (
        objects.filter(has_reached_age("created_at", min_age_days, as_of))
        .join(existing_paths, target_path == F.col("present_path"), "left")
        .select(*STORED_OBJECTS, kind.alias("kind"))
        .filter(F.col("kind").isNotNull())
    )


def storage_leftovers(
    spark: SparkSession, data_dir: str, as_of: datetime = extracts.AS_OF
) -> DataFrame:
    """List files left by failed writes, which the retention policy would keep for five years."""
    return find_leftover_objects(extracts.bucket_objects(spark, data_dir), as_of)


def month_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit monthly partitions for inconsistent directory names and small files."""
    return folder_health(extracts.bucket_objects(spark, data_dir))


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fact partitions are missing or older than bronze, to plan the next build."""
    return gold_freshness(extracts.bucket_objects(spark, data_dir))
