"""Readers for extracts: folders with one ``<table>.parquet`` file or folder per table.

Every job has a ``(spark, data_dir)`` entry point that runs on an extract. Extracts are read-only;
jobs that write tables use a scratch lake.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabstar.schemas import (
    BRONZE,
    FACT,
    FILE_LINES,
    LOCATION_ATTRIBUTES,
    STORED_OBJECTS,
    Schema,
    ddl,
)
from cabstar.sources.storage import StoragePath

# Fixed reference time for age calculations on an extract, so that results are reproducible.
AS_OF = datetime(2027, 7, 1)


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "bronze_trips", BRONZE)


def gold_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "gold_trips", FACT)


def landing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw landing rows in the current schema, each with its ``file_name``."""
    return spark.read.parquet(f"{data_dir}/landing_trips.parquet")


def landing_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw landing rows in the legacy schema, each with its ``file_name``."""
    return spark.read.parquet(f"{data_dir}/landing_legacy.parquet")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current zone lookup table, using the location dimension's column names."""
    lookup = _read(
        spark, data_dir, "zone_lookup", {"locationid": "bigint", **LOCATION_ATTRIBUTES}
    )
    return lookup.withColumnRenamed("locationid", "location_id")


def zone_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "zone_csv_lines", FILE_LINES)


def bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "bucket_objects", STORED_OBJECTS)


def table_path(spark: SparkSession, data_dir: str, table: str) -> StoragePath:
    return StoragePath(spark, data_dir) / f"{table}.parquet"


def table_pattern(data_dir: str, table: str) -> str:
    """Return a glob matching only this table. File streams reject a plain path to a single file."""
    return f"{data_dir}/{{{table}.parquet}}"


def _read(spark: SparkSession, data_dir: str, table: str, schema: Schema) -> DataFrame:
    return spark.read.schema(ddl(schema)).parquet(f"{data_dir}/{table}.parquet")
