"""SCD Type 2 location dimension, for joining trips to the zone versions valid at pickup time.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null in either
column means the interval is unbounded on that side.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.errors import JobError
from cabstar.functions.times import timestamp_literal
from cabstar.functions.trips import is_fact_eligible
from cabstar.operators.conform import conform_to_schema
from cabstar.operators.joins import broadcast_if_small
from cabstar.plans.locations import ingest_zone_file, merge_locations
from cabstar.schemas import (
    LOCATION_ROLES,
    LOCATION_ATTRIBUTES,
    PERIOD,
    PICKUP,
    ROUTE,
    Schema,
)
from cabstar.session import materialize
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.tables import UnpartitionedTable

HISTORY: Schema = {
    "location_id": "bigint",
    "version": "int",
    **LOCATION_ATTRIBUTES,
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}

# Effective date of an extract's zone file.
ZONE_FILE_EFFECTIVE = datetime(2023, 1, 1)


def location_history_table(lake: Lake) -> UnpartitionedTable:
    return UnpartitionedTable(lake.path("gold", "dim_location_history"), HISTORY)


def initialize_history(history: UnpartitionedTable, zones: DataFrame) -> None:
    """Write each zone as version 1, unless the history table already exists."""
    if not history.path.exists():
        _write_history(
            history, conform_to_schema(zones.withColumn("version", F.lit(1)), HISTORY)
        )


def update_history(
    history: UnpartitionedTable, incoming: DataFrame, effective_at: datetime
) -> None:
    """Apply a zone snapshot: open versions for new and changed IDs, close replaced or missing ones.

    A snapshot that matches the versions valid at ``effective_at`` is a no-op. Otherwise,
    ``effective_at`` must not precede the latest recorded change.
    """
    existing = history.read()
    effective_ts = timestamp_literal(effective_at)
    diff = merge_locations(existing.filter(_is_valid_at(effective_ts)), incoming)
    changes = materialize(diff.filter(F.col("change") != "same"))
    if changes.isEmpty():
        return
    if not existing.filter(
        F.greatest("valid_from", "valid_to") > effective_ts
    ).isEmpty():
        raise JobError(f"the history has changes after {effective_at}")

    should_close = F.col("valid_to").isNull() & F.col("change").isNotNull()
    joined = existing.join(
        changes.select("location_id", "change"), "location_id", "left"
    )
    updated = joined.withColumn(
        "valid_to", F.when(should_close, effective_ts).otherwise(F.col("valid_to"))
    )
    latest_versions = existing.groupBy("location_id").agg(
        F.max("version").alias("version")
    )
    new_versions = (
        changes.filter(F.col("change") != "retained")
        .join(latest_versions, "location_id", "left")
        .withColumns(
            {"version": F.coalesce("version", F.lit(0)) + 1, "valid_from": effective_ts}
        )
    )
    _write_history(
        history,
        conform_to_schema(updated, HISTORY).unionByName(
            conform_to_schema(new_versions, HISTORY)
        ),
    )


def with_zones_at_pickup(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Join fact-eligible trips to the version and attributes of both zones as of pickup time."""
    versions = broadcast_if_small(history)
    trips = trips.filter(is_fact_eligible())
    output_columns = [*PERIOD, "vendorid", PICKUP, "total_amount"]
    for role, join_key in zip(LOCATION_ROLES, ROUTE):
        renames = {name: f"{role}_{name}" for name in ("version", *LOCATION_ATTRIBUTES)}
        join_condition = (F.col(join_key) == F.col("location_id")) & _is_valid_at(
            F.col(PICKUP)
        )
        trips = trips.join(
            versions.withColumnsRenamed(renames), join_condition, "left"
        ).drop(*HISTORY)
        output_columns += [join_key, *renames.values()]
    return trips.select(*output_columns)


def location_history_star(
    spark: SparkSession, data_dir: str, effective_at: datetime = ZONE_FILE_EFFECTIVE
) -> DataFrame:
    """Apply the incoming zone file to the history and join trips to their zones as of pickup."""
    lake = Lake.scratch(spark)
    history = location_history_table(lake)
    initialize_history(history, extracts.zones(spark, data_dir))
    incoming = ingest_zone_file(extracts.zone_csv_lines(spark, data_dir), lake)
    update_history(history, incoming, effective_at)
    return with_zones_at_pickup(extracts.bronze_trips(spark, data_dir), history.read())


def _is_valid_at(timestamp: Column) -> Column:
    """Check if a version is valid at ``timestamp``. Null input yields null, even if unbounded."""
    has_started = F.coalesce("valid_from", timestamp) <= timestamp
    return has_started & (F.col("valid_to").isNull() | (timestamp < F.col("valid_to")))


def _write_history(history: UnpartitionedTable, versions: DataFrame) -> None:
    versions = materialize(versions)
    version_window = Window.partitionBy("location_id").orderBy("version")
    follows_previous = (
        F.lag("valid_to").over(version_window) <= F.col("valid_from")
    ).eqNullSafe(True)
    overlaps = (F.row_number().over(version_window) > 1) & ~follows_previous
    if (
        overlapping_row := versions.withColumn("overlaps", overlaps)
        .filter(F.col("overlaps"))
        .first()
    ):
        raise JobError(
            f"two versions of location {overlapping_row.location_id} overlap"
        )
    history.replace(versions)
