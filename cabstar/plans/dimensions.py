"""Code and date dimensions, which have no source feed and are derived from the trip data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.rows import explode_records
from cabstar.functions.times import is_weekend, iso_weekday
from cabstar.functions.trips import all_not_null, sum_columns, trip_count
from cabstar.operators.cleaning import clean_trips
from cabstar.operators.joins import union_all
from cabstar.periods import period_number_column, period_text
from cabstar.schemas import DROPOFF, PERIOD, PICKUP, Schema
from cabstar.session import materialize
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.tables import UnpartitionedTable

CODE_DIMENSION: Schema = {
    "code": "int",
    "trips": "bigint",
    "first_period": "string",
    "last_period": "string",
}

# Maps each code dimension to its source column in the trip data.
CODE_COLUMNS = {"payment_type": "payment_type", "rate_code": "ratecodeid"}

DATE_DIMENSION: Schema = {
    "calendar_date": "date",
    "date_key": "int",
    "calendar_year": "int",
    "quarter": "int",
    "calendar_month": "int",
    "iso_year": "int",
    "iso_week": "int",
    "weekday": "int",
    "is_weekend": "boolean",
    "pickups": "bigint",
}


def build_code_dimensions(trips: DataFrame) -> DataFrame:
    """Return each dimension's distinct codes in fact-eligible trips. Null is the unknown member."""
    codes = [
        F.col(source).try_cast("int").alias(name)
        for name, source in CODE_COLUMNS.items()
    ]
    trip_counts = clean_trips(trips).groupBy(*PERIOD, *codes).agg(trip_count())
    members = explode_records(
        {"dimension": name, "code": F.col(name)} for name in CODE_COLUMNS
    )
    return (
        trip_counts.select(members, *PERIOD, "trips")
        .groupBy("dimension", "code")
        .agg(
            *sum_columns("trips"),
            period_text(F.min(period_number_column())).alias("first_period"),
            period_text(F.max(period_number_column())).alias("last_period"),
        )
    )


def store_code_dimensions(trips: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite ``dim_payment_type`` and ``dim_rate_code`` and return the union of both tables."""
    members = materialize(build_code_dimensions(trips))
    dimensions = []
    for name in CODE_COLUMNS:
        table = UnpartitionedTable(lake.path("gold", f"dim_{name}"), CODE_DIMENSION)
        table.replace(members.filter(F.col("dimension") == name))
        dimensions.append(
            table.read().select(F.lit(name).alias("dimension"), *CODE_DIMENSION)
        )
    return union_all(dimensions)


def build_date_dimension(trips: DataFrame) -> DataFrame:
    """Return one row per day for every month in which a fact-eligible trip starts or ends.

    This covers every pickup and dropoff date and lets reports show days without trips. An outlier
    from a clock reset adds only its own month, not the decades between it and the real trips.
    """
    trip_endpoints = [
        {"calendar_date": F.col(PICKUP).cast("date"), "pickups": 1},
        {"calendar_date": F.col(DROPOFF).cast("date"), "pickups": 0},
    ]
    trip_dates = (
        clean_trips(trips)
        .select(explode_records(trip_endpoints))
        .filter(all_not_null("calendar_date"))
    )
    trip_dates = materialize(
        trip_dates.groupBy("calendar_date").agg(*sum_columns("pickups"))
    )

    day = F.col("calendar_date")
    months = trip_dates.select(F.trunc(day, "month").alias("calendar_date")).distinct()
    date_attributes = {
        "date_key": F.year(day) * 10_000 + F.month(day) * 100 + F.day(day),
        "calendar_year": F.year(day),
        "quarter": F.quarter(day),
        "calendar_month": F.month(day),
        "iso_year": F.extract(F.lit("YEAROFWEEK"), day),
        "iso_week": F.weekofyear(day),
        "weekday": iso_weekday(day),
        "is_weekend": is_weekend(day),
    }
    return (
        months.select(
            F.explode(F.sequence(day, F.last_day(day))).alias("calendar_date")
        )
        .join(trip_dates, "calendar_date", "left")
        .fillna(0, "pickups")
        .withColumns(date_attributes)
    )


def store_date_dimension(trips: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite ``dim_date`` and return its contents."""
    table = UnpartitionedTable(lake.path("gold", "dim_date"), DATE_DIMENSION)
    table.replace(build_date_dimension(trips))
    return table.read()


def code_dimensions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment type and rate code dimensions from the codes observed in the trips."""
    return store_code_dimensions(
        extracts.bronze_trips(spark, data_dir), Lake.scratch(spark)
    )


def date_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension that reporting tools use to group trips by week and quarter."""
    return store_date_dimension(
        extracts.bronze_trips(spark, data_dir), Lake.scratch(spark)
    )
