"""Column-level checks: schema drift, lossy type conversions and distribution drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.rows import explode_records
from cabstar.functions.trips import flag_as_boolean, is_valid
from cabstar.operators.conform import columns_by_lower_name
from cabstar.operators.joins import union_all
from cabstar.schemas import PERIOD, TRIP, Schema
from cabstar.sources import extracts

# Bronze columns that are downcast to 32-bit integers in the fact table or the warehouse.
NARROWED_COLUMNS = ("vendorid", "passenger_count", "ratecodeid")

DRIFT_BIN_WIDTHS = {"trip_distance": 1, "total_amount": 5}
DRIFT_BINS = 21


def detect_schema_drift(
    tables: Mapping[str, DataFrame], schema: Schema = TRIP
) -> DataFrame:
    """Report the actual type, null count and failed integer casts per table and declared column."""

    def check_column(
        name: str, source_name: str | None, actual_type: str | None
    ) -> Column:
        expected_type = schema[name]
        value = F.col(source_name) if source_name else F.lit(None)
        cast_fails = F.lit(False)
        if expected_type in ("int", "bigint"):
            cast_fails = value.isNotNull() & value.try_cast(expected_type).isNull()
        status = (
            "missing"
            if actual_type is None
            else "same" if actual_type == expected_type else "retyped"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(expected_type).alias("declared_type"),
            F.lit(actual_type).cast("string").alias("found_type"),
            F.lit(status).alias("status"),
            F.count_if(value.isNull()).alias("null_rows"),
            F.count_if(cast_fails).alias("unfit_values"),
        )

    def check_table(table_name: str, df: DataFrame) -> DataFrame:
        actual_columns = columns_by_lower_name(df)
        checks = F.array(
            *(
                check_column(name, *actual_columns.get(name, (None, None)))
                for name in schema
            )
        )
        aggregated = df.agg(checks.alias("columns"))
        return aggregated.select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return union_all(check_table(name, df) for name, df in tables.items())


def conversion_losses(trips: DataFrame) -> DataFrame:
    """Count null, preserved, truncated and lost values per month and converted column."""

    def audit_cast(name: str, converted: Column, is_truncated: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("null_values"),
            (F.count(converted) - F.count_if(is_truncated)).alias("kept_values"),
            F.count_if(is_truncated).alias("cut_values"),
            (F.count(name) - F.count(converted)).alias("lost_values"),
        )

    int_casts = {name: F.col(name).try_cast("int") for name in NARROWED_COLUMNS}
    audits = [
        audit_cast(name, value, value != F.col(name))
        for name, value in int_casts.items()
    ]
    audits.append(
        audit_cast(
            "store_and_fwd_flag", flag_as_boolean("store_and_fwd_flag"), F.lit(False)
        )
    )
    monthly_audits = trips.groupBy(*PERIOD).agg(F.array(*audits).alias("audits"))
    return monthly_audits.select(*PERIOD, F.inline("audits"))


def column_profiles(trips: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per month and trip column.

    Values are unpivoted into one column per data type, which avoids casting to string and keeps
    shuffled rows narrow. Partial aggregation combines duplicate values before the shuffle.

    Timestamps have high cardinality, so those differing only in whole seconds share a bitmap with
    one bit per second. Without fractional seconds, that is one row per minute at any trip volume.
    """
    dtypes = sorted(set(TRIP.values()))
    value_columns = [f"as_{dtype}" for dtype in dtypes]

    def build_stack_args(index: int, name: str) -> str:
        value, bitmask = name, "1L"
        if TRIP[name] == "timestamp_ntz":
            value = f"{name} - second({name}) * INTERVAL 1 SECOND"
            bitmask = f"shiftleft(1L, second({name}))"
        values = (
            value if dtype == TRIP[name] else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        )
        return f"{index}, {bitmask}, {', '.join(values)}"

    stack_args = ", ".join(
        build_stack_args(index, name) for index, name in enumerate(TRIP)
    )
    unpivot_expr = (
        f"stack({len(TRIP)}, {stack_args}) AS (place, bit, {', '.join(value_columns)})"
    )
    is_null = F.expr(" AND ".join(f"{column} IS NULL" for column in value_columns))
    return (
        trips.selectExpr(*PERIOD, unpivot_expr)
        .groupBy(*PERIOD, "place", *value_columns)
        .agg(F.count("*").alias("count"), F.bit_or("bit").alias("bits"))
        .groupBy(*PERIOD, F.lit(list(TRIP))[F.col("place")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
            F.sum(F.when(is_null, 0).otherwise(F.bit_count("bits"))).alias(
                "distinct_count"
            ),
        )
    )


def measure_drift(trips: DataFrame) -> DataFrame:
    """Compute each measure's population stability index (PSI) against the prior month with trips.

    Add-one smoothing prevents an empty bin from making the index infinite.
    """
    bins = explode_records(
        {
            "measure": name,
            "bin": F.floor(F.least(F.col(name) / width, F.lit(DRIFT_BINS - 1))),
        }
        for name, width in DRIFT_BIN_WIDTHS.items()
    )
    histograms = (
        trips.filter(is_valid())
        .select(*PERIOD, bins)
        .groupBy(*PERIOD, "measure", "bin")
        .count()
        .groupBy(*PERIOD, "measure")
        .agg(
            F.sum("count").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "in_bin"
            ),
        )
    )

    def smoothed_share(bin_number: Column) -> Column:
        count = F.coalesce(F.try_element_at("in_bin", bin_number), F.lit(0))
        return (count + 1) / (F.col("trips") + DRIFT_BINS)

    shares = F.transform(F.sequence(F.lit(0), F.lit(DRIFT_BINS - 1)), smoothed_share)
    previous_shares = F.lag("shares").over(
        Window.partitionBy("measure").orderBy(*PERIOD)
    )
    psi_terms = F.zip_with(
        "shares", "earlier", lambda curr, prev: (curr - prev) * F.log(curr / prev)
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    distributions = histograms.withColumn("shares", shares).withColumn(
        "earlier", previous_shares
    )
    return distributions.select(*PERIOD, "measure", "trips", psi.alias("drift"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both landing schemas with the bronze schema to detect data loss on ingestion."""
    landing_tables = {
        "landing_trips": extracts.landing_trips(spark, data_dir),
        "landing_legacy": extracts.landing_legacy(spark, data_dir),
    }
    return detect_schema_drift(landing_tables)


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per month that are truncated or lost when downcast to the star schema types."""
    return conversion_losses(extracts.bronze_trips(spark, data_dir))


def monthly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's completeness and cardinality by month to detect broken feeds."""
    return column_profiles(extracts.bronze_trips(spark, data_dir))


def monthly_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in distances and totals to detect tariff changes and bad files."""
    return measure_drift(extracts.bronze_trips(spark, data_dir))
