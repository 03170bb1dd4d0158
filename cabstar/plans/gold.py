"""Bronze to gold: build the cleaned, typed trip fact table and its location dimension."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.trips import STRICT_POSITIVE_COLUMNS, control_totals
from cabstar.operators.cleaning import clean_trips, with_boolean_flag, with_travel_time
from cabstar.operators.conform import conform_to_schema
from cabstar.operators.placement import rebalance_if_many_months
from cabstar.operators.trip_ids import (
    id_block,
    allocate_id_ranges,
    reassign_trip_ids,
    get_next_free_serials,
    offset_id_ranges,
    with_positions,
    with_trip_ids,
)
from cabstar.periods import (
    Period,
    in_periods,
    parse_periods,
    period_number_column,
    get_periods,
)
from cabstar.plans.locations import as_dimension
from cabstar.quality.keys import require_unique
from cabstar.schemas import DROPOFF, FACT, PERIOD, PICKUP, Schema
from cabstar.session import materialize, limit_task_size
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.landing import conform_landing_trips
from cabstar.sources.tables import MonthlyTable

log = logging.getLogger(__name__)

# Maps bronze column names to their names in the fact table.
FACT_COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    PICKUP: "pickup_time",
    DROPOFF: "dropoff_time",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

EXPLORATION_FACT: Schema = {
    **{name: dtype for name, dtype in FACT.items() if name not in PERIOD},
    "passenger_count": "double",
    "rate_code_id": "double",
}

ID_MAPPING: Schema = {"old_trip_id": "bigint", "trip_id": "bigint", **PERIOD}


def as_fact(trips: DataFrame, schema: Schema = FACT) -> DataFrame:
    """Conform bronze rows that already have a ``trip_id`` to the fact schema."""
    enriched = trips.transform(with_travel_time).transform(with_boolean_flag)
    return conform_to_schema(enriched.withColumnsRenamed(FACT_COLUMN_RENAMES), schema)


def fact_rows(
    trips_with_positions: DataFrame, id_ranges: DataFrame | None = None
) -> DataFrame:
    """Assign IDs to bronze rows, filter them and convert them to fact rows without a shuffle."""
    return as_fact(clean_trips(with_trip_ids(trips_with_positions, id_ranges)))


def strict_fact_rows(trips_with_positions: DataFrame) -> DataFrame:
    """Build exploration fact rows: only trips with passengers, with counts and codes untruncated.

    Trip IDs match those in the main fact table.
    """
    return as_fact(
        clean_trips(with_trip_ids(trips_with_positions), STRICT_POSITIVE_COLUMNS),
        EXPLORATION_FACT,
    )


def build_fact(
    trips_with_positions: DataFrame,
    fact_table: MonthlyTable,
    periods: Sequence[Period] | None = None,
) -> list[Period]:
    """Build fact partitions for the given months (default: all) and return those that had rows.

    The table may contain IDs from a different numbering scheme. If any fall within the ID block
    of a month being built, that month's IDs start above them.
    """
    trips = (
        trips_with_positions
        if periods is None
        else trips_with_positions.filter(in_periods(periods))
    )
    id_ranges = allocate_id_ranges(trips)
    periods = get_periods(id_ranges) if periods is None else periods
    if fact_table.folders():
        out_of_block_rows = fact_table.read().filter(
            id_block() != period_number_column()
        )
        id_ranges = offset_id_ranges(
            id_ranges, get_next_free_serials(out_of_block_rows, periods)
        )
    built_periods = fact_table.replace_months(
        rebalance_if_many_months(fact_rows(trips, id_ranges), periods)
    )
    for period in periods:
        if period in built_periods:
            log.info("%s: built", period)
        else:
            log.warning("%s: skipped, bronze has no rows for the fact", period)
    return built_periods


def build_gold(
    trips_with_positions: DataFrame,
    zones: DataFrame,
    lake: Lake,
    periods: Sequence[Period] | None = None,
) -> list[Period]:
    """Overwrite the location dimension, even if there are no trips, then build the fact table."""
    lake.locations.replace(as_dimension(zones))
    return build_fact(trips_with_positions, lake.fact, periods)


def rekey_fact(fact_df: DataFrame, lake: Lake) -> MonthlyTable:
    """Write a copy of the fact table with IDs unique across months, plus an old-to-new ID mapping.

    The copy, ``fact_trip_rekeyed``, keeps ``old_trip_id`` as an extra column.
    """
    rekeyed_table = MonthlyTable(
        lake.path("gold", "fact_trip_rekeyed"), {**FACT, **ID_MAPPING}
    )
    mapping_table = MonthlyTable(lake.path("gold", "trip_id_mapping"), ID_MAPPING)
    periods = rekeyed_table.replace_months(reassign_trip_ids(fact_df))
    mapping_table.replace_months(rekeyed_table.read(periods))
    require_unique(mapping_table.read(), "trip_id")
    return rekeyed_table


def gold_fact_build(
    spark: SparkSession, data_dir: str, months: str | None = None
) -> DataFrame:
    """Build the star schema for the given months (default: all) and return the fact table."""
    bronze = extracts.bronze_trips(spark, data_dir)
    periods = None if months is None else parse_periods(months)
    lake = Lake.scratch(spark)
    build_gold(with_positions(bronze), extracts.zones(spark, data_dir), lake, periods)
    return lake.fact.read()


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table from bronze, then newer landing files, and return monthly totals."""
    fact_table = Lake.scratch(spark).fact
    fact_table.replace_months(extracts.gold_trips(spark, data_dir))
    sources = {
        "bronze": extracts.bronze_trips(spark, data_dir),
        "landing": conform_landing_trips(extracts.landing_trips(spark, data_dir)),
    }
    origin = F.lit("gold")
    for source_name, trips in sources.items():
        built_periods = build_fact(with_positions(trips), fact_table)
        origin = F.when(in_periods(built_periods), source_name).otherwise(origin)

    row_count, total_amount = control_totals()
    distinct_id_count = F.count_distinct("trip_id").alias("distinct_trip_ids")
    fact_df = fact_table.read()
    by_month = fact_df.groupBy(*PERIOD, origin.alias("origin"))
    with limit_task_size(spark, fact_df.count()):
        return materialize(by_month.agg(row_count, distinct_id_count, total_amount))


def strict_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploration fact table: only trips with passengers, and no integer truncation."""
    return strict_fact_rows(with_positions(extracts.bronze_trips(spark, data_dir)))


def gold_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey a fact table whose IDs collide across months and return each trip's old and new ID."""
    rekeyed_table = rekey_fact(
        extracts.gold_trips(spark, data_dir), Lake.scratch(spark)
    )
    return rekeyed_table.read().select(
        *PERIOD, "old_trip_id", "trip_id", "pickup_time", "total_amount"
    )
