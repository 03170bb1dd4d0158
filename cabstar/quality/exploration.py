"""Exploratory analysis of bronze: schema, preview, counts, summary statistics and sampling."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.numbers import finite_or_null, all_positive, is_finite
from cabstar.functions.rows import explode_records
from cabstar.functions.times import DAY
from cabstar.functions.trips import is_fact_eligible, is_strictly_clean, sum_columns
from cabstar.operators.cleaning import with_travel_time
from cabstar.operators.counts import count_by
from cabstar.operators.sampling import stratified_sample
from cabstar.periods import period_columns, period_number_column
from cabstar.quality.layouts import read_stored_layouts
from cabstar.schemas import BRONZE, MEASURES, PERIOD, TRIP, TRIP_NATURAL_KEY
from cabstar.session import create_small_dataframe
from cabstar.sources import extracts

log = logging.getLogger(__name__)


def preview(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return up to `count` arbitrary rows. With no sort, Spark can stop scanning early."""
    return trips.limit(count)


def value_counts(trips: DataFrame) -> DataFrame:
    """Count rows by month number and strictly clean rows overall, by code and flag, in one scan."""
    is_clean = F.col("clean")
    flag_column = "store_and_fwd_flag"

    def build_record(
        dimension: str, condition: Column, code: str = "NULL", text: str = "NULL"
    ) -> dict:
        return {
            "dimension": dimension,
            "code": F.expr(code).cast("double"),
            "flag": F.expr(text).cast("string"),
            "row_count": F.when(condition, F.col("row_count")).otherwise(0),
        }

    dimension_records = [
        build_record("month", F.lit(True), code="month"),
        build_record("clean", is_clean),
        build_record("ratecodeid", is_clean, code="ratecodeid"),
        build_record("payment_type", is_clean, code="payment_type"),
        build_record(flag_column, is_clean, text=flag_column),
    ]
    validated = trips.withColumn("clean", is_strictly_clean())
    group_counts = count_by(
        validated, "month", "ratecodeid", "payment_type", flag_column, is_clean
    )
    unpivoted = group_counts.select(explode_records(dimension_records))
    zero_clean_count = create_small_dataframe(
        trips.sparkSession, [("clean", None, None, 0)], dict(unpivoted.dtypes)
    )
    return (
        unpivoted.filter(F.col("row_count") > 0)
        .unionByName(zero_clean_count)
        .groupBy("dimension", "code", "flag")
        .agg(*sum_columns("row_count"))
    )


def measure_statistics(
    trips: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute count, mean, sample standard deviation and range of each measure's finite values."""

    def build_stats(name: str) -> Column:
        value = finite_or_null(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.count_if(~is_finite(name)).alias("non_finite_count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    aggregated = trips.agg(F.array(*map(build_stats, measures)).alias("measures"))
    return aggregated.select(F.inline("measures"))


def cleaning_funnel(trips: DataFrame) -> DataFrame:
    """Count rows passing each cleaning rule per month, including empty months within the range."""
    rules = {
        "bronze_rows": F.lit(True),
        "distance_rows": all_positive("trip_distance"),
        "fact_rows": is_fact_eligible(),
        "strict_rows": is_strictly_clean(),
    }
    monthly_counts = trips.groupBy(period_number_column().alias("period")).agg(
        *(F.count_if(rule).alias(name) for name, rule in rules.items())
    )
    period_range = trips.agg(
        F.sequence(F.min(period_number_column()), F.max(period_number_column())).alias(
            "periods"
        )
    )
    return (
        period_range.select(F.explode("periods").alias("period"))
        .join(monthly_counts, "period", "left")
        .withColumns(period_columns(F.col("period")))
        .withColumn(
            "status", F.when(F.col("bronze_rows").isNull(), "empty").otherwise("ready")
        )
        .fillna(0, list(rules))
        .select(*PERIOD, "status", *rules)
    )


def true_durations(trips: DataFrame) -> DataFrame:
    """Return signed trip durations with the fact table's time string, which omits sign and days."""
    seconds = F.col("total_time_seconds")
    durations = with_travel_time(trips.select(*TRIP_NATURAL_KEY))
    return durations.withColumn("text_misleads", (seconds < 0) | (seconds >= DAY))


def exploration_sample(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Return a deterministic stratified sample covering every month and payment type."""
    return stratified_sample(
        trips.select(*TRIP, *PERIOD), [*PERIOD, "payment_type"], one_in, seed
    )


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten bronze rows without a full table scan."""
    return preview(extracts.bronze_trips(spark, data_dir))


def exploration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by month, and strictly clean rows by rate code, flag and payment type."""
    return value_counts(extracts.bronze_trips(spark, data_dir))


def exploration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the bronze file schemas and return statistics for raw distances, fares and totals."""
    for schema in read_stored_layouts(
        [extracts.table_path(spark, data_dir, "bronze_trips")], BRONZE
    ):
        log.info("schema of bronze:\n%s", "\n".join(map(str, schema)))
    return measure_statistics(extracts.bronze_trips(spark, data_dir))


def gold_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months present in bronze and how many rows in each qualify for the fact table."""
    return cleaning_funnel(extracts.bronze_trips(spark, data_dir))


def travel_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip durations and flag those that the ``HH:MM:SS`` format misrepresents."""
    return true_durations(extracts.bronze_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of bronze for exploration."""
    return exploration_sample(extracts.bronze_trips(spark, data_dir))
