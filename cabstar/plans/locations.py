"""Build the location dimension from a zone file, or upsert a newer zone file into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.trips import all_not_null, is_valid, revenue, trip_count
from cabstar.operators.conform import conform_to_schema
from cabstar.schemas import LOCATION, LOCATION_ROLES, LOCATION_ATTRIBUTES
from cabstar.session import materialize
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.tables import UnpartitionedTable
from cabstar.sources.zone_file import REJECTED_LINES, parse_zone_lines


def as_dimension(zones: DataFrame) -> DataFrame:
    """Conform zones to the dimension's 32-bit key, dropping larger IDs no trip can reference."""
    return conform_to_schema(zones, LOCATION).filter(all_not_null("location_id"))


def rejected_zone_lines_table(lake: Lake) -> UnpartitionedTable:
    return UnpartitionedTable(lake.path("quarantine", "zone_lines"), REJECTED_LINES)


def ingest_zone_file(lines: DataFrame, lake: Lake) -> DataFrame:
    """Parse the zone file, quarantine rejected and superseded lines, and return the zones."""
    zones, rejected_lines = parse_zone_lines(lines)
    rejected_zone_lines_table(lake).replace(rejected_lines)
    return zones


def merge_locations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming zones into existing ones, recording each ID's change type in ``change``.

    IDs missing from the incoming data are retained because stored trips may still reference them.
    """
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "retained")
        .when(old == new, "same")
        .otherwise("updated")
    )
    merged = _join_old_and_new_attributes(existing, incoming).withColumn(
        "texts", F.coalesce(new, old)
    )
    return merged.select("location_id", "texts.*", change_type.alias("change"))


def upsert_locations(dimension: UnpartitionedTable, incoming: DataFrame) -> DataFrame:
    """Upsert incoming zones into the dimension and return it with each ID's change type."""
    merged = materialize(merge_locations(dimension.read(), incoming))
    dimension.replace(merged)
    return merged


def change_impact(
    existing: DataFrame, incoming: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return the zones that differ in the incoming data, with their pickup counts and revenue.

    The dimension keeps no history, so all past trips of a ``moved`` zone are reported under its
    new borough. The other change types are ``added``, ``dropped`` and ``relabelled``.
    """
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old["borough"].eqNullSafe(new["borough"]), "relabelled")
        .otherwise("moved")
    )
    changed_zones = _join_old_and_new_attributes(existing, incoming).filter(
        ~old.eqNullSafe(new)
    )
    changes = changed_zones.select(
        "location_id",
        change_type.alias("change"),
        old["borough"].alias("old_borough"),
        new["borough"].alias("new_borough"),
    )
    by_zone = trips.filter(is_valid()).groupBy(
        F.col("pulocationid").alias("location_id")
    )
    zone_totals = by_zone.agg(trip_count(), revenue())
    return changes.join(zone_totals, "location_id", "left").fillna(
        0, ["trips", "revenue"]
    )


def infer_locations(dimension: UnpartitionedTable, fact_df: DataFrame) -> DataFrame:
    """Add an inferred member with null attributes for each fact location ID not in the dimension.

    This stops the warehouse from rejecting those trips, and a later zone file fills in the
    attributes. Returns the dimension with an ``inferred`` flag and a ``trip_ends`` count per ID.
    """
    location_ids = F.explode(
        F.array(*(f"{role}_location_id" for role in LOCATION_ROLES))
    )
    reference_counts = (
        fact_df.select(location_ids.alias("location_id"))
        .filter(all_not_null("location_id"))
        .groupBy("location_id")
        .agg(F.count("*").alias("trip_ends"))
    )
    existing = dimension.read().withColumn("inferred", F.lit(False))
    members = existing.join(reference_counts, "location_id", "full").fillna(
        {"inferred": True, "trip_ends": 0}
    )
    members = materialize(members)
    dimension.replace(members)
    return members


def _join_old_and_new_attributes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    def nest_attributes(zones: DataFrame, alias: str) -> DataFrame:
        return zones.select("location_id", F.struct(*LOCATION_ATTRIBUTES).alias(alias))

    return nest_attributes(existing, "old").join(
        nest_attributes(incoming, "new"), "location_id", "full"
    )


def gold_location_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the incoming zone file and return its contents."""
    lake = Lake.scratch(spark)
    lake.locations.replace(
        ingest_zone_file(extracts.zone_csv_lines(spark, data_dir), lake)
    )
    return lake.locations.read()


def location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming zone file into the current zones, preserving their 64-bit key."""
    lake = Lake.scratch(spark)
    current_zones = extracts.zones(spark, data_dir)
    dimension = UnpartitionedTable(lake.locations.path, dict(current_zones.dtypes))
    dimension.replace(current_zones)
    incoming = ingest_zone_file(extracts.zone_csv_lines(spark, data_dir), lake)
    return upsert_locations(dimension, incoming)


def zone_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how much historical data merging the incoming zone file would restate."""
    incoming, _ = parse_zone_lines(extracts.zone_csv_lines(spark, data_dir))
    trips = extracts.bronze_trips(spark, data_dir)
    return change_impact(extracts.zones(spark, data_dir), incoming, trips)


def inferred_location_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add inferred members to the dimension so that no fact row violates a foreign key."""
    dimension = Lake.scratch(spark).locations
    dimension.replace(as_dimension(extracts.zones(spark, data_dir)))
    return infer_locations(dimension, extracts.gold_trips(spark, data_dir))
