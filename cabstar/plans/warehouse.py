"""Gold to warehouse: validate and load the star schema, read it back and reconcile it with gold."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.rows import fingerprint, reasons
from cabstar.functions.trips import sum_columns, trip_count
from cabstar.operators.conform import conform_to_schema
from cabstar.operators.joins import (
    broadcast_if_small,
    lookup_join,
    union_all,
    with_zone_attributes,
)
from cabstar.operators.placement import rebalance_by_month
from cabstar.periods import Period, in_periods, period_number_column
from cabstar.plans.locations import as_dimension
from cabstar.quality.keys import require_unique, with_unknown_location_flags
from cabstar.schemas import FACT, LOCATION, LOCATION_ROLES, PERIOD, Schema
from cabstar.session import materialize, create_small_dataframe, materialize_as_parquet
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.tables import MonthlyTable
from cabstar.warehouses.base import Load, OverwriteScope, SqlTable, Warehouse
from cabstar.warehouses.scratch import scratch_catalog, scratch_warehouse

log = logging.getLogger(__name__)

TRAVEL_TIME_MAX_LENGTH = 20

DIM_LOCATION = SqlTable("dim_location", LOCATION, key=("location_id",))

FACT_TRIP = SqlTable(
    "fact_trip",
    {**FACT, "vendor_id": "int", "payment_type": "double"},
    key=("trip_id",),
    foreign_keys={f"{role}_location_id": DIM_LOCATION for role in LOCATION_ROLES},
    text_limits={"total_time_travel": TRAVEL_TIME_MAX_LENGTH},
)

# The fact table with gold column types and no constraints, as is usual in analytical warehouses.
PLAIN_FACT = SqlTable("fact_trip", FACT)

REJECTED_FACT: Schema = {**FACT, "reasons": "array<string>"}

DISPOSITIONS = {
    "append": OverwriteScope.NOTHING,
    "truncate": OverwriteScope.EVERYTHING,
    "empty": OverwriteScope.NOTHING,
}

LOAD_REPORT: Schema = {
    "load_no": "int",
    "disposition": "string",
    "outcome": "string",
    "table_rows": "bigint",
}


class LoadResult(NamedTuple):
    outcome: str
    table_rows: int


def refused_trips(lake: Lake) -> MonthlyTable:
    return MonthlyTable(lake.path("quarantine", "refused_trips"), REJECTED_FACT)


def with_rejection_reasons(
    fact: DataFrame, dimension: DataFrame, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Return fact rows, optionally limited to `periods`, with their constraint violations.

    Nulls are allowed except in the trip ID. An ID belongs to the earliest month it appears in,
    whether or not that row loads. If it is duplicated within that month, the correct row cannot
    be determined, so all of them are rejected.
    """
    to_validate = duplicate_candidates = fact
    if periods is not None:
        to_validate = fact.filter(in_periods(periods))
        min_id, max_id = to_validate.agg(F.min("trip_id"), F.max("trip_id")).first()
        # The range filter enables file skipping for months whose IDs fall in other blocks.
        duplicate_candidates = fact.filter(F.col("trip_id").between(min_id, max_id))
    duplicate_ids = broadcast_if_small(
        materialize(_find_duplicate_ids(duplicate_candidates))
    )

    months_since_first = period_number_column() - F.col("first_period")
    vendor_id = F.col("vendor_id")
    violations = {
        "no_trip_id": F.col("trip_id").isNull(),
        "trip_id_in_earlier_month": months_since_first > 0,
        "trip_id_twice_in_month": (months_since_first == 0) & (F.col("first_uses") > 1),
        **{
            f"unknown_{role}_location": F.col(f"unknown_{role}")
            for role in LOCATION_ROLES
        },
        "vendor_id_too_large": ~vendor_id.try_cast("int").eqNullSafe(vendor_id),
        "travel_text_too_long": F.length("total_time_travel") > TRAVEL_TIME_MAX_LENGTH,
    }
    return (
        with_unknown_location_flags(to_validate, dimension)
        .join(duplicate_ids, "trip_id", "left")
        .select(*FACT, reasons(violations).alias("reasons"))
    )


def _find_duplicate_ids(fact: DataFrame) -> DataFrame:
    """Find duplicate IDs in one shuffle, then count only their rows in each ID's earliest month."""
    ids = fact.select("trip_id", period_number_column().alias("first_period"))
    id_counts = ids.groupBy("trip_id").agg(
        F.min("first_period").alias("first_period"), trip_count()
    )
    duplicate_ids = materialize(id_counts.filter(F.col("trips") > 1).drop("trips"))
    first_period_rows = lookup_join(ids, duplicate_ids, ids.columns, "left_semi")
    return first_period_rows.groupBy(*ids.columns).agg(F.count("*").alias("first_uses"))


def load_star(
    warehouse: Warehouse,
    fact: DataFrame,
    dimension: DataFrame,
    refused: MonthlyTable,
    periods: Sequence[Period] | None = None,
) -> dict[str, int]:
    """Load the dimension and then the fact table, and return the warehouse row counts.

    Rows that violate key or type constraints are quarantined in `refused` with their reasons.
    Without `periods`, both tables are overwritten. Otherwise only those months are overwritten
    and the dimension is upserted. Both modes are idempotent, and a failure never leaves a month
    partially loaded.
    """
    require_unique(dimension, "location_id")
    validated = materialize_as_parquet(with_rejection_reasons(fact, dimension, periods))
    is_valid = F.size("reasons") == 0
    revalidated_periods = refused.folders() if periods is None else periods
    refused.replace_months(
        rebalance_by_month(validated.filter(~is_valid)), revalidated_periods
    )

    if periods is None:
        warehouse.load(
            Load(DIM_LOCATION, dimension, OverwriteScope.EVERYTHING),
            Load(FACT_TRIP, validated.filter(is_valid), OverwriteScope.EVERYTHING),
        )
    else:
        warehouse.load(
            Load(DIM_LOCATION, dimension, OverwriteScope.SAME_KEYS),
            Load(FACT_TRIP, validated.filter(is_valid), OverwriteScope.MONTHS, periods),
        )
    return report_row_counts(warehouse, DIM_LOCATION, FACT_TRIP)


def load_table(
    warehouse: Warehouse, table: SqlTable, df: DataFrame, disposition: str = "append"
) -> LoadResult:
    """Load rows without validation and return the outcome and the table's row count.

    The table is created if missing. ``append`` adds the rows, ``truncate`` overwrites the table,
    and ``empty`` loads only if the table is empty.
    """
    if disposition not in DISPOSITIONS:
        raise ValueError(f"the disposition must be one of {', '.join(DISPOSITIONS)}")
    warehouse.create_missing(table)
    if disposition == "empty" and not warehouse.read(table).isEmpty():
        outcome = "refused"
    else:
        warehouse.load(Load(table, df, DISPOSITIONS[disposition]))
        outcome = "loaded"
    return LoadResult(outcome, report_row_counts(warehouse, table)[table.name])


def report_row_counts(warehouse: Warehouse, *tables: SqlTable) -> dict[str, int]:
    """Log and return the row counts of the given warehouse tables."""
    counts = dict(warehouse.row_counts(*tables).collect())
    log.info("rows in the warehouse: %s", counts)
    return counts


def star_summary(
    warehouse: Warehouse, fact: SqlTable = FACT_TRIP, dimension: SqlTable = DIM_LOCATION
) -> DataFrame:
    """Read the full star schema from the warehouse and aggregate by month and pickup borough."""
    report_row_counts(warehouse, dimension, fact)
    trips = warehouse.read(fact)
    zones = broadcast_if_small(warehouse.read(dimension))
    enriched = with_zone_attributes(
        trips, zones, "pickup_location_id", pickup_borough="borough"
    )
    return enriched.groupBy(*PERIOD, "pickup_borough").agg(
        trip_count(),
        F.count_if("store_fwd_bool").alias("forwarded_trips"),
        F.count_if(F.col("store_fwd_bool").isNull()).alias("unflagged_trips"),
        F.min("pickup_time").alias("first_pickup"),
        F.sum("total_amount").alias("total_amount_sum"),
    )


def reconcile_fact_content(
    warehouse: Warehouse,
    fact: DataFrame,
    table: SqlTable = FACT_TRIP,
    refused: DataFrame | None = None,
) -> DataFrame:
    """Count matching, changed, missing and extra warehouse trips per month, relative to gold.

    Duplicates are counted, so a row loaded twice yields one extra trip. Rows quarantined in
    `refused` are reported separately so that they do not mask real data loss. Each row is reduced
    to its ID and a hash of all its values to minimise shuffle size.
    """
    sources = {
        "expected": fact,
        "refused": fact.limit(0) if refused is None else refused,
    }
    sources = {
        source: table.as_stored(conform_to_schema(df, table.schema))
        for source, df in sources.items()
    }
    sources["found"] = warehouse.read(table)
    row_hash = fingerprint(table.schema).alias("content")
    hash_counts = (
        union_all(
            df.select(*PERIOD, "trip_id", row_hash, F.lit(source).alias("side"))
            for source, df in sources.items()
        )
        .groupBy(*PERIOD, "trip_id", "content")
        .agg(*(F.count_if(F.col("side") == source).alias(source) for source in sources))
    )
    matched_count = F.least("expected", "found")
    rejected_count = F.least(F.col("expected") - matched_count, "refused")
    trip_diffs = hash_counts.groupBy(*PERIOD, "trip_id").agg(
        F.sum(matched_count).alias("matching_trips"),
        F.sum(rejected_count).alias("refused_trips"),
        F.sum(F.col("expected") - matched_count - rejected_count).alias("lacking"),
        F.sum(F.col("found") - matched_count).alias("surplus"),
    )
    changed_count = F.least("lacking", "surplus")
    return trip_diffs.groupBy(*PERIOD).agg(
        *sum_columns("matching_trips"),
        F.sum(changed_count).alias("changed_trips"),
        F.sum(F.col("lacking") - changed_count).alias("missing_trips"),
        F.sum(F.col("surplus") - changed_count).alias("extra_trips"),
        *sum_columns("refused_trips"),
    )


@contextmanager
def _scratch_star_warehouse(
    spark: SparkSession, data_dir: str, **login: str
) -> Iterator[tuple[Warehouse, MonthlyTable]]:
    fact = extracts.gold_trips(spark, data_dir)
    zones = extracts.zones(spark, data_dir)
    quarantine = refused_trips(Lake.scratch(spark))
    with scratch_warehouse(spark, DIM_LOCATION, FACT_TRIP, **login) as warehouse:
        load_star(warehouse, fact, as_dimension(zones), quarantine)
        yield warehouse, quarantine


def warehouse_load(spark: SparkSession, data_dir: str, **login: str) -> DataFrame:
    """Load the star schema into empty tables with key constraints and read the fact table back."""
    with _scratch_star_warehouse(spark, data_dir, **login) as (warehouse, _):
        return materialize(warehouse.read(FACT_TRIP))


def warehouse_content_audit(
    spark: SparkSession, data_dir: str, **login: str
) -> DataFrame:
    """Load the star schema, then reconcile the warehouse's row contents against gold."""
    fact = extracts.gold_trips(spark, data_dir)
    with _scratch_star_warehouse(spark, data_dir, **login) as (warehouse, quarantine):
        return materialize(
            reconcile_fact_content(warehouse, fact, refused=quarantine.read())
        )


def warehouse_read_back(spark: SparkSession, data_dir: str, **login: str) -> DataFrame:
    """Copy gold into warehouse tables without constraints, then read back and summarise them."""
    fact = extracts.gold_trips(spark, data_dir)
    zones = extracts.zones(spark, data_dir)
    dimension = SqlTable("dim_location", dict(zones.dtypes))
    with scratch_warehouse(spark, dimension, PLAIN_FACT, **login) as warehouse:
        warehouse.load(Load(dimension, zones), Load(PLAIN_FACT, fact))
        return materialize(star_summary(warehouse, PLAIN_FACT, dimension))


def warehouse_load_dispositions(
    spark: SparkSession,
    data_dir: str,
    dispositions: Sequence[str] = ("empty", "append", "empty", "truncate"),
) -> DataFrame:
    """Load a new catalog fact table once per disposition and report its row count each time."""
    fact = extracts.gold_trips(spark, data_dir)
    with scratch_catalog(spark) as warehouse:
        load_results = [
            (
                load_number,
                disposition,
                *load_table(warehouse, PLAIN_FACT, fact, disposition),
            )
            for load_number, disposition in enumerate(dispositions, start=1)
        ]
    return create_small_dataframe(spark, load_results, LOAD_REPORT)
