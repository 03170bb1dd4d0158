"""Approximate percentiles and distinct counts using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.numbers import finite_or_null
from cabstar.functions.rows import explode_records, fingerprint
from cabstar.operators.placement import rebalance_by_month
from cabstar.schemas import MEASURES, PERIOD, ROUTE, TRIP_NATURAL_KEY, Schema
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.tables import MonthlyTable

PERCENTILES = (1, 25, 50, 75, 95, 99)

# The relative rank error of an estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# 2**15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
REGISTER_BITS = 15

DISTINCT_COUNTS = {"distinct_trips": TRIP_NATURAL_KEY, "distinct_routes": ROUTE}
SKETCHES: Schema = {
    "row_count": "bigint",
    **dict.fromkeys(DISTINCT_COUNTS, "binary"),
    **PERIOD,
}


def measure_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of finite distances, fares and totals, without interpolation."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(finite_or_null(name)).alias("value_count"),
            F.percentile_approx(finite_or_null(name), quantiles, RANK_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in MEASURES
    )
    exploded_estimates = explode_records(
        {"percentile": percentile, "estimate": F.col("estimates")[index]}
        for index, percentile in enumerate(percentiles)
    )
    return (
        trips.groupBy(*PERIOD)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*PERIOD, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select("*", exploded_estimates)
        .select(*PERIOD, "measure", "percentile", "value_count", "estimate")
    )


def store_distinct_sketches(trips: DataFrame, lake: Lake) -> MonthlyTable:
    """Overwrite the stored HyperLogLog sketches for the months present in `trips`."""
    sketches = (
        F.hll_sketch_agg(fingerprint(columns), REGISTER_BITS).alias(name)
        for name, columns in DISTINCT_COUNTS.items()
    )
    monthly = trips.groupBy(*PERIOD).agg(F.count("*").alias("row_count"), *sketches)
    table = MonthlyTable(lake.path("gold", "distinct_sketches"), SKETCHES)
    table.replace_months(rebalance_by_month(monthly))
    return table


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct trips and routes per month, per year and overall."""
    aggs = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in DISTINCT_COUNTS
        ),
    ]
    # A rollup returns no grand total for empty input, so that level is added separately.
    subtotals = sketches.groupingSets([["year", "month"], ["year"]], *PERIOD).agg(*aggs)
    return subtotals.unionByName(sketches.agg(*aggs), allowMissingColumns=True)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly medians and tail percentiles, which are robust to a few outliers."""
    return measure_quantiles(extracts.bronze_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct trips and routes."""
    table = store_distinct_sketches(
        extracts.bronze_trips(spark, data_dir), Lake.scratch(spark)
    )
    return distinct_estimates(table.read())
