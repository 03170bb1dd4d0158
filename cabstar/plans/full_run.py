"""Run all three stages from landing to the warehouse and reconcile row counts across layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.numbers import sum_if
from cabstar.operators.counts import count_by
from cabstar.operators.joins import union_all
from cabstar.periods import Period, in_periods, parse_periods
from cabstar.plans.bronze import read_landing_tables, ingest_months, require_ingested
from cabstar.plans.gold import build_gold
from cabstar.plans.warehouse import DIM_LOCATION, FACT_TRIP, load_star, refused_trips
from cabstar.schemas import PERIOD
from cabstar.session import materialize
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.landing import LandingSource
from cabstar.warehouses.base import Warehouse
from cabstar.warehouses.scratch import scratch_warehouse


def run_all_stages(
    landing: LandingSource,
    zones: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    periods: Sequence[Period],
) -> DataFrame:
    """Ingest, build and load the given months. Each stage reads the previous one's stored output.

    If a month fails to ingest, the run fails after the other months are written to bronze.
    """
    require_ingested(ingest_months(landing, lake, periods))
    build_gold(
        lake.bronze.read_conformed(periods, positions=True), zones, lake, periods
    )
    load_star(
        warehouse, lake.fact.read(), lake.locations.read(), refused_trips(lake), periods
    )
    return materialize(reconcile_layer_counts(lake, warehouse, periods))


def reconcile_layer_counts(
    lake: Lake, warehouse: Warehouse, periods: Sequence[Period]
) -> DataFrame:
    """Return the bronze, gold, warehouse and rejected row counts for each month."""
    lake_tables = {
        "bronze": lake.bronze,
        "gold": lake.fact,
        "refused": refused_trips(lake),
    }
    lake_rows = union_all(
        table.read(periods).select(*PERIOD, F.lit(layer).alias("layer"))
        for layer, table in lake_tables.items()
    )
    warehouse_totals = warehouse.month_totals(FACT_TRIP).filter(in_periods(periods))
    layer_counts = count_by(lake_rows, *PERIOD, "layer").unionByName(
        warehouse_totals.withColumn("layer", F.lit("warehouse")),
        allowMissingColumns=True,
    )
    return layer_counts.groupBy(*PERIOD).agg(
        *(
            sum_if(F.col("layer") == layer, F.col("row_count")).alias(f"{layer}_rows")
            for layer in ("bronze", "gold", "warehouse", "refused")
        ),
        F.sum("total_amount_sum").alias("warehouse_total"),
    )


def landing_to_warehouse_run(
    spark: SparkSession, data_dir: str, months: str | None = None, **login: str
) -> DataFrame:
    """Run the pipeline from empty layers for the given months (default: all with a landing file)."""
    landing = read_landing_tables(spark, data_dir)
    periods = landing.periods if months is None else parse_periods(months)
    zones = extracts.zones(spark, data_dir)
    with scratch_warehouse(spark, DIM_LOCATION, FACT_TRIP, **login) as warehouse:
        return run_all_stages(landing, zones, Lake.scratch(spark), warehouse, periods)
