"""Trip correction jobs: upsert, deduplicate, repartition by pickup month and quarantine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.rows import fingerprint
from cabstar.functions.times import timestamp_literal, utc_now
from cabstar.functions.trips import (
    is_fact_eligible,
    control_totals,
    has_plausible_pickup,
    reporting_lag,
)
from cabstar.operators.conform import conform_to_schema
from cabstar.operators.joins import upsert_by_key
from cabstar.operators.placement import (
    repartition_by_month_size,
    rebalance_by_month,
    rebalance_if_many_months,
)
from cabstar.periods import (
    Period,
    in_periods,
    month_number,
    period_columns,
    get_periods,
    count_rows_by_period,
)
from cabstar.plans.bronze import create_lake_with_bronze
from cabstar.schemas import BRONZE, PERIOD, PICKUP, TRIP, TRIP_NATURAL_KEY, Schema
from cabstar.session import limit_task_size
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.landing import conform_landing_trips
from cabstar.sources.tables import MonthlyTable

DISTINCT_TRIPS: Schema = {
    **TRIP,
    **PERIOD,
    "ingestion_timestamp": "timestamp_ntz",
    "copies": "bigint",
}
RESTATED_TRIPS: Schema = {
    **BRONZE,
    "filed_year": "int",
    "filed_month": "int",
    "undated": "boolean",
}
REJECTED_TRIPS: Schema = {**BRONZE, "distance_fault": "string", "total_fault": "string"}


def merge_corrections(bronze: MonthlyTable, corrections: DataFrame) -> list[Period]:
    """Upsert corrections by natural key and month, rewriting only the affected partitions.

    All existing rows for a matched key are replaced by all incoming rows for that key. Unmatched
    trips are retained with their IDs, so repeating the merge changes only the ingestion
    timestamps and IDs of the corrected trips.
    """
    correction_counts = count_rows_by_period(corrections)
    periods = list(correction_counts)
    bronze.require_unstreamed(periods)
    existing = bronze.read_for_rewrite(periods)
    timestamped = corrections.withColumn(
        "ingestion_timestamp", timestamp_literal(utc_now())
    )
    changes = conform_to_schema(timestamped, dict(existing.dtypes))
    with limit_task_size(
        bronze.spark, existing.count() + sum(correction_counts.values())
    ):
        return bronze.replace_months(
            upsert_by_key(existing, changes, [*TRIP_NATURAL_KEY, *PERIOD])
        )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate on all trip columns, keeping the earliest row by period and ingestion time.

    Partial aggregation combines duplicates before the shuffle, so repeated trips cause no skew.
    """
    # This is a sort-based aggregate, so put the most selective key, the pickup time, first.
    group_keys = [PICKUP, *(name for name in TRIP if name != PICKUP)]
    earliest = F.min(F.struct(*PERIOD, "ingestion_timestamp")).alias("earliest")
    deduplicated = trips.groupBy(*group_keys).agg(
        earliest, F.count("*").alias("copies")
    )
    return deduplicated.select(*TRIP, "earliest.*", "copies")


def store_distinct_trips(trips: DataFrame, lake: Lake) -> MonthlyTable:
    """Rebuild the distinct trips table from the full history."""
    table = MonthlyTable(lake.path("silver", "distinct_trips"), DISTINCT_TRIPS)
    row_counts = count_rows_by_period(trips)
    distinct_trips = repartition_by_month_size(
        deduplicate_trips(trips), row_counts, fingerprint(TRIP)
    )
    with limit_task_size(trips.sparkSession, sum(row_counts.values())):
        table.replace_months(distinct_trips, table.folders())
    return table


def store_by_pickup_month(trips: DataFrame, lake: Lake) -> MonthlyTable:
    """Rebuild the table of fact-eligible trips partitioned by pickup month.

    Trips without a plausible pickup time are flagged ``undated`` and stay in their source month.
    Only the few trips that change partition are shuffled, unless the rest mix many months.
    """
    is_dated = has_plausible_pickup()
    needs_reassignment = is_dated & (reporting_lag() != 0)
    flagged = trips.filter(is_fact_eligible()).withColumns(
        {
            "filed_year": F.col("year"),
            "filed_month": F.col("month"),
            "undated": ~is_dated,
        }
    )
    reassigned = rebalance_by_month(
        flagged.filter(needs_reassignment).withColumns(
            period_columns(month_number(PICKUP))
        )
    )
    unchanged = rebalance_if_many_months(flagged.filter(~needs_reassignment))
    table = MonthlyTable(lake.path("silver", "trips_by_pickup_month"), RESTATED_TRIPS)
    table.replace_months(unchanged.unionByName(reassigned), table.folders())
    return table


def quarantine_rejects(
    trips: DataFrame, lake: Lake, periods: Sequence[Period]
) -> tuple[MonthlyTable, MonthlyTable]:
    """Split the given months into clean and rejected tables using the fact table's quality rule.

    Each month's partition is overwritten in both tables, even if one of them gets no rows.
    """

    def rejection_reason(column_name: str) -> Column:
        value = F.col(column_name)
        when_missing = F.when(value.isNull(), "missing")
        return when_missing.when(value == 0, "zero").when(value < 0, "negative")

    trips = trips.filter(in_periods(periods))
    clean_table = MonthlyTable(lake.path("silver", "clean_trips"), BRONZE)
    rejected_table = MonthlyTable(
        lake.path("quarantine", "rejected_trips"), REJECTED_TRIPS
    )
    reasons = {
        "distance_fault": rejection_reason("trip_distance"),
        "total_fault": rejection_reason("total_amount"),
    }
    rejected_trips = trips.filter(~is_fact_eligible()).withColumns(reasons)
    clean_table.replace_months(
        rebalance_if_many_months(trips.filter(is_fact_eligible()), periods), periods
    )
    rejected_table.replace_months(rebalance_by_month(rejected_trips), periods)
    return clean_table, rejected_table


def restatement_summary(restated_trips: DataFrame) -> DataFrame:
    """Return monthly control totals with counts of reassigned and undated trips."""
    row_count, total_amount = control_totals()
    is_reassigned = (F.col("year") != F.col("filed_year")) | (
        F.col("month") != F.col("filed_month")
    )
    return restated_trips.groupBy(*PERIOD).agg(
        row_count,
        F.count_if(is_reassigned).alias("moved_in"),
        F.count_if("undated").alias("undated_rows"),
        total_amount,
    )


def trip_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trips from the landing files into bronze and return the full table."""
    bronze = create_lake_with_bronze(spark, data_dir).bronze
    merge_corrections(
        bronze, conform_landing_trips(extracts.landing_trips(spark, data_dir))
    )
    return bronze.read().drop("ingestion_timestamp")


def duplicate_trip_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze trips deduplicated across all loads and months."""
    return store_distinct_trips(
        extracts.bronze_trips(spark, data_dir), Lake.scratch(spark)
    ).read()


def pickup_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition bronze trips by pickup month and report total and reassigned trips per month."""
    table = store_by_pickup_month(
        extracts.bronze_trips(spark, data_dir), Lake.scratch(spark)
    )
    return restatement_summary(table.read())


def rejected_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return bronze rows excluded from the fact table, with rejection reasons."""
    trips = extracts.bronze_trips(spark, data_dir)
    _, rejected_table = quarantine_rejects(
        trips, Lake.scratch(spark), get_periods(trips)
    )
    return rejected_table.read().drop("ingestion_timestamp")
