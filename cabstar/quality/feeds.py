"""Vendor and publisher feed checks: late-arriving trips, gaps and changes in redelivered files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.numbers import sum_if
from cabstar.functions.rows import fingerprint
from cabstar.functions.times import HOUR, elapsed, interval, time_bucket, whole_seconds
from cabstar.functions.trips import all_not_null, reporting_lag
from cabstar.operators.counts import count_by
from cabstar.periods import in_periods, month_number, period_number_column, get_periods
from cabstar.schemas import PERIOD, PICKUP, TRIP
from cabstar.sources import extracts
from cabstar.sources.landing import conform_landing_trips


def reporting_lags(trips: DataFrame) -> DataFrame:
    """Count each monthly file's trips by vendor and reporting lag in months (negative if early)."""
    lag_counts = count_by(
        trips, *PERIOD, "vendorid", reporting_lag().alias("lag_months")
    )
    vendor_total = F.sum("row_count").over(Window.partitionBy(*PERIOD, "vendorid"))
    return lag_counts.withColumn("share", F.col("row_count") / vendor_total)


def feed_gaps(trips: DataFrame, threshold_seconds: int = 6 * HOUR) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a vendor's consecutive pickups.

    Only pickups within their file's month are considered. A gap cannot fit inside a time bucket
    as wide as the threshold, so each bucket is reduced to its first and last pickup. By default,
    a vendor's window partition therefore holds four rows per day regardless of trip volume.
    """
    buckets = (
        trips.filter(
            all_not_null("vendorid") & (month_number(PICKUP) == period_number_column())
        )
        .groupBy("vendorid", time_bucket(PICKUP, threshold_seconds).alias("slot"))
        .agg(F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup"))
    )
    previous_pickup = F.lag("last_pickup").over(
        Window.partitionBy("vendorid").orderBy("slot")
    )
    return (
        buckets.withColumns(
            {"gap_start": previous_pickup, "gap_end": F.col("first_pickup")}
        )
        .select("vendorid", "gap_start", "gap_end")
        .filter(elapsed("gap_start", "gap_end") > interval(threshold_seconds))
        .withColumn("gap_seconds", whole_seconds("gap_start", "gap_end"))
    )


def delivery_changes(trips: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return trips whose existing and incoming row counts differ, for months present in both."""
    existing = trips.filter(in_periods(get_periods(incoming)))
    incoming = incoming.filter(in_periods(get_periods(existing)))
    combined = existing.select(
        *PERIOD, *TRIP, F.lit(True).alias("is_stored")
    ).unionByName(incoming.select(*PERIOD, *TRIP, F.lit(False).alias("is_stored")))
    row_counts = combined.groupBy(*PERIOD, *TRIP).agg(
        F.count_if("is_stored").alias("stored_copies"),
        F.count_if(~F.col("is_stored")).alias("delivered_copies"),
    )
    return row_counts.filter(F.col("stored_copies") != F.col("delivered_copies"))


def load_overlaps(trips: DataFrame) -> DataFrame:
    """Count each load's new trips, duplicates of those trips, and previously loaded rows.

    A load is identified by month, ingestion timestamp and source file. All months in a run share
    a timestamp, so month and then file break ties. Trips are identified by a 128-bit hash of all
    their columns, and each trip's window partition has one row per load.
    """
    load_key = [*PERIOD, "ingestion_timestamp", "source_file"]
    trip_hashes = {f"hash_{seed}": fingerprint(TRIP, seed) for seed in range(2)}
    window = Window.partitionBy(*trip_hashes).orderBy(
        "ingestion_timestamp", *PERIOD, "source_file"
    )
    is_first = F.col("is_first")
    row_count = F.col("row_count")
    return (
        count_by(trips.withColumns(trip_hashes), *load_key, *trip_hashes)
        .withColumn("is_first", F.row_number().over(window) == 1)
        .groupBy(*load_key)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.count_if(is_first).alias("new_trips"),
            sum_if(is_first, row_count - 1).alias("own_copies"),
            sum_if(~is_first, row_count).alias("loaded_before"),
        )
    )


def repeated_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect loads containing trips already in bronze, such as a file ingested twice."""
    return load_overlaps(extracts.bronze_trips(spark, data_dir))


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each vendor's trips arrive in another month's file."""
    return reporting_lags(extracts.bronze_trips(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over six hours in a vendor's pickups, which suggest missing records."""
    return feed_gaps(extracts.bronze_trips(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows each corrected file would add to or remove from its bronze partition."""
    landing = conform_landing_trips(extracts.landing_trips(spark, data_dir))
    return delivery_changes(extracts.bronze_trips(spark, data_dir), landing)
