"""Read and write Parquet in the hybrid Julian/Gregorian calendar used by Hive and Spark 2.

These files encode dates before October 1582 differently from modern writers. Without the correct
rebase mode, a timestamp from a reset clock shifts by several days or fails the scan.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.times import instant_as_utc, utc_as_instant
from cabstar.operators.joins import union_all
from cabstar.schemas import PICKUP
from cabstar.session import session_settings, create_work_folder

# Per-scan reader options. They only affect files whose metadata does not specify a calendar.
HYBRID_CALENDAR = {"datetimeRebaseMode": "LEGACY", "int96RebaseMode": "LEGACY"}

# Spark's outputTimestampType values for the two timestamp encodings that legacy writers use.
ENCODINGS = {"int96": "INT96", "int64": "TIMESTAMP_MICROS"}


def read_legacy_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read legacy files in either encoding, converting timestamps to ``timestamp_ntz``."""
    df = spark.read.options(**HYBRID_CALENDAR).parquet(path)
    return _convert_time_columns(df, "timestamp", instant_as_utc)


def write_legacy_parquet(df: DataFrame, path: str, encoding: str) -> None:
    """Write to a new folder in the hybrid calendar, for compatibility with legacy readers.

    Spark has no writer options for this, so session settings are overridden during the write.
    """
    settings = {
        "spark.sql.parquet.outputTimestampType": ENCODINGS[encoding],
        "spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY",
        "spark.sql.parquet.int96RebaseModeInWrite": "LEGACY",
        "spark.sql.session.timeZone": "UTC",
    }
    with session_settings(df.sparkSession, settings):
        _convert_time_columns(df, "timestamp_ntz", utc_as_instant).write.parquet(path)


def pickups_after_round_trip(trips: DataFrame) -> DataFrame:
    """Round-trip pickup times through each encoding and summarize the result by date.

    Returns the row count and earliest time per encoding and date. A shifted date means that the
    cluster's settings would corrupt data exchanged with legacy systems.
    """
    pickups = trips.select(PICKUP).dropna()
    folder = create_work_folder(trips.sparkSession)

    def round_trip(encoding: str) -> DataFrame:
        path = (folder / encoding).uri
        write_legacy_parquet(pickups, path, encoding)
        return read_legacy_parquet(trips.sparkSession, path).withColumn(
            "encoding", F.lit(encoding)
        )

    time_of_day = F.substring_index(F.min(PICKUP).cast("string"), " ", -1)
    return (
        union_all(map(round_trip, ENCODINGS))
        .groupBy("encoding", F.col(PICKUP).cast("date").alias("pickup_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.substring_index(time_of_day, ".", 1).alias("first_time"),
        )
        .withColumn("pickup_day", F.col("pickup_day").cast("string"))
    )


def _convert_time_columns(
    df: DataFrame, source_type: str, convert: Callable[[Column], Column]
) -> DataFrame:
    time_columns = [name for name, dtype in df.dtypes if dtype == source_type]
    return df.withColumns({name: convert(F.col(name)) for name in time_columns})
