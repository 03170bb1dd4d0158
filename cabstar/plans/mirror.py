"""Warehouse mirror of the fact table: reload months or resume an interrupted load."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cabstar.errors import LoadError
from cabstar.operators.placement import rebalance_by_month
from cabstar.operators.trip_ids import with_positions
from cabstar.periods import Period, in_periods, get_periods, count_rows_by_period
from cabstar.plans.gold import fact_rows
from cabstar.schemas import FACT, PERIOD
from cabstar.session import create_small_dataframe, materialize_as_parquet
from cabstar.sources import extracts
from cabstar.sources.landing import conform_landing_trips
from cabstar.warehouses.base import Load, OverwriteScope, SqlTable, Warehouse
from cabstar.warehouses.scratch import scratch_warehouse

# Mirror tables use the gold column types and have no foreign keys, so no rows are rejected.
FACT_MIRROR = SqlTable("fact_trip_mirror", FACT, key=("trip_id",))
FACT_MIRROR_BY_MONTH = replace(FACT_MIRROR, key=(*PERIOD, "trip_id"))


def reload_months(
    warehouse: Warehouse, table: SqlTable, fact: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Atomically overwrite the given months of a warehouse table and reconcile monthly counts."""
    fact = fact.filter(in_periods(periods))
    counts_before = _month_counts(warehouse, table)
    warehouse.load(Load(table, fact, OverwriteScope.MONTHS, periods))

    deleted = {
        period: count for period, count in counts_before.items() if period in periods
    }
    retained = {
        period: count
        for period, count in counts_before.items()
        if period not in periods
    }
    inserted = count_rows_by_period(fact)
    step_counts = {
        "rows_before": counts_before,
        "rows_deleted": deleted,
        "rows_inserted": inserted,
    }
    return _verify_and_report(warehouse, table, retained | inserted, step_counts)


def load_missing_rows(
    warehouse: Warehouse, table: SqlTable, fact: DataFrame
) -> DataFrame:
    """Insert rows whose keys are missing from the warehouse table and reconcile monthly counts.

    Only the key columns are read from the warehouse. Existing rows are left unchanged.
    """
    counts_before = _month_counts(warehouse, table)
    loaded_keys = warehouse.read(table, table.key)
    missing_rows = materialize_as_parquet(
        rebalance_by_month(fact.join(loaded_keys, list(table.key), "left_anti"))
    )
    step_counts = {
        "rows_found": counts_before,
        "rows_added": count_rows_by_period(missing_rows),
    }
    warehouse.load(Load(table, missing_rows))
    return _verify_and_report(warehouse, table, count_rows_by_period(fact), step_counts)


def _month_counts(warehouse: Warehouse, table: SqlTable) -> dict[Period, int]:
    warehouse.create_missing(table)
    totals = warehouse.month_totals(table).collect()
    return {Period(row.year, row.month): row.row_count for row in totals}


def _verify_and_report(
    warehouse: Warehouse,
    table: SqlTable,
    expected_counts: Mapping[Period, int],
    step_counts: Mapping[str, Mapping[Period, int]],
) -> DataFrame:
    """Validate the warehouse's monthly row counts and report them with each load step's counts."""
    totals_after = {
        Period(year, month): (count, total)
        for year, month, count, total in warehouse.month_totals(table).collect()
    }
    rows = []
    for period in sorted(
        set(totals_after).union(expected_counts, *step_counts.values())
    ):
        (count, total), expected = totals_after.get(
            period, (0, None)
        ), expected_counts.get(period, 0)
        if count != expected:
            raise LoadError(
                f"{table.name} has {count} rows for {period}, not {expected}"
            )
        rows.append(
            (
                *period,
                *(step.get(period, 0) for step in step_counts.values()),
                count,
                total,
            )
        )
    count_schema = dict.fromkeys([*step_counts, "rows_after"], "bigint")
    return create_small_dataframe(
        warehouse.spark, rows, {**PERIOD, **count_schema, "total_amount_sum": "double"}
    )


def warehouse_month_reload(
    spark: SparkSession, data_dir: str, **login: str
) -> DataFrame:
    """Load the warehouse fact mirror from bronze, then overwrite months that have a newer file."""
    bronze = extracts.bronze_trips(spark, data_dir)
    landing = conform_landing_trips(extracts.landing_trips(spark, data_dir))
    with scratch_warehouse(spark, FACT_MIRROR, **login) as warehouse:
        warehouse.load(Load(FACT_MIRROR, fact_rows(with_positions(bronze))))
        corrected_fact = fact_rows(with_positions(landing))
        return reload_months(
            warehouse, FACT_MIRROR, corrected_fact, get_periods(landing)
        )
