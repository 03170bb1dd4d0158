"""Validate the warehouse's primary and foreign key constraints in Spark before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.errors import KeyViolationError
from cabstar.functions.rows import explode_records
from cabstar.functions.trips import all_not_null
from cabstar.operators.joins import broadcast_if_small
from cabstar.periods import period_number_column, period_text
from cabstar.schemas import LOCATION_ROLES, PERIOD
from cabstar.session import limit_task_size
from cabstar.sources import extracts


def require_unique(df: DataFrame, *keys: str) -> None:
    """Raise `KeyViolationError` if any key column is null or the key is not unique."""
    key_counts = df.groupBy(*keys).count()
    with limit_task_size(df.sparkSession, df.count()):
        violation = key_counts.filter(
            (F.col("count") > 1) | ~all_not_null(*keys)
        ).first()
    if violation:
        value = ", ".join(str(violation[name]) for name in keys)
        raise KeyViolationError(
            f"{', '.join(keys)} is no key: {value} is in {violation['count']} row(s)"
        )


def repeated_trip_ids(fact: DataFrame) -> DataFrame:
    """Return duplicate trip IDs with their row count and the first and last month they occur in."""
    id_counts = fact.groupBy("trip_id").agg(
        F.count("*").alias("row_count"),
        F.min(period_number_column()).alias("first_period"),
        F.max(period_number_column()).alias("last_period"),
    )
    formatted_periods = {
        name: period_text(F.col(name)) for name in ("first_period", "last_period")
    }
    return id_counts.filter(F.col("row_count") > 1).withColumns(formatted_periods)


def orphaned_locations(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per pickup or dropoff whose non-null location ID is missing from `zones`."""
    refs = (
        {"role": role, "location_id": F.col(f"{role}_location_id")}
        for role in LOCATION_ROLES
    )
    return (
        fact.select(*PERIOD, "trip_id", explode_records(refs))
        .filter(F.col("location_id").isNotNull())
        .join(
            broadcast_if_small(zones.select("location_id")), "location_id", "left_anti"
        )
        .select(*PERIOD, "trip_id", "role", "location_id")
    )


def with_unknown_location_flags(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``unknown_pickup`` and ``unknown_dropoff`` flags for non-null IDs not in `zones`."""
    zone_ids = broadcast_if_small(zones.select("location_id"))
    for role in LOCATION_ROLES:
        fact_key = F.col(f"{role}_location_id")
        zone_key = F.col(f"listed_{role}")
        fact = (
            fact.join(zone_ids.toDF(f"listed_{role}"), fact_key == zone_key, "left")
            .withColumn(f"unknown_{role}", fact_key.isNotNull() & zone_key.isNull())
            .drop(f"listed_{role}")
        )
    return fact


def trip_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trip IDs that would violate the warehouse's primary key."""
    return repeated_trip_ids(extracts.gold_trips(spark, data_dir))


def location_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that would violate the warehouse's foreign keys to the location dimension."""
    return orphaned_locations(
        extracts.gold_trips(spark, data_dir), extracts.zones(spark, data_dir)
    )
