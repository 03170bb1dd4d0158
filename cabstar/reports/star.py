"""A denormalized view of the star schema, for reporting tools that do not support joins."""

from pyspark.sql import DataFrame, SparkSession

from cabstar.operators.joins import broadcast_if_small, with_zone_attributes
from cabstar.schemas import LOCATION, LOCATION_ROLES, LOCATION_ATTRIBUTES, PERIOD
from cabstar.sources import extracts


def with_locations(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough, zone and service zone. Both joins reuse one broadcast."""
    zones = broadcast_if_small(zones)
    for role in LOCATION_ROLES:
        aliases = {
            f"{role}_{attribute}": attribute for attribute in LOCATION_ATTRIBUTES
        }
        fact = with_zone_attributes(fact, zones, f"{role}_location_id", **aliases)
    return fact


def trip_star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip in the fact table with its pickup and dropoff location attributes."""
    enriched = with_locations(
        extracts.gold_trips(spark, data_dir), extracts.zones(spark, data_dir)
    )
    location_columns = (
        f"{role}_{name}" for role in LOCATION_ROLES for name in LOCATION
    )
    return enriched.select(
        *PERIOD, "trip_id", "pickup_time", "total_amount", *location_columns
    )
