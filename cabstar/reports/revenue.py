"""Revenue reports by borough, airfield and payment type.

Reports aggregate by zone ID before the zone lookup, so no join processes trip-level rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.numbers import is_finite, is_finite_positive, sum_if
from cabstar.functions.rows import explode_records
from cabstar.functions.trips import (
    CARD_PAYMENT,
    CASH_PAYMENT,
    is_valid,
    revenue,
    sum_columns,
    trip_count,
)
from cabstar.operators.joins import with_zone_attributes
from cabstar.periods import period_number_column
from cabstar.schemas import PERIOD, ROUTE
from cabstar.sources import extracts

AIRFIELD = "Airfield"


def revenue_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly revenue per pickup borough.

    Includes month-over-month and year-over-year ratios and a year-to-date total.
    """
    by_zone = (
        trips.filter(is_valid())
        .groupBy("pulocationid", *PERIOD)
        .agg(trip_count(), revenue())
    )
    monthly = (
        with_zone_attributes(by_zone, zones, "pulocationid", borough="borough")
        .groupBy("borough", *PERIOD)
        .agg(*sum_columns("trips", "revenue"))
    )

    def growth_ratio(lag_months: int) -> Column:
        borough_window = Window.partitionBy("borough").orderBy(period_number_column())
        prior_revenue = F.sum("revenue").over(
            borough_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.col("revenue") / prior_revenue

    ytd_window = Window.partitionBy("borough", "year").orderBy("month")
    return monthly.withColumns(
        {
            "month_ratio": growth_ratio(1),
            "year_ratio": growth_ratio(12),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def revenue_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a cube over year, pickup borough and payment type. ``rolled_up`` is the grouping ID."""
    valid_trips = trips.filter(is_valid())
    by_route = valid_trips.groupBy("year", "payment_type", *ROUTE).agg(
        trip_count(), revenue()
    )
    dimensions = ("year", "borough", "payment_type")
    return (
        with_zone_attributes(by_route, zones, "pulocationid", borough="borough")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_columns("trips", "revenue"),
            F.count_distinct(*ROUTE).alias("routes"),
        )
        .select("rolled_up", *dimensions, "trips", "revenue", "routes")
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and revenue per borough pair, with its share of origin trips."""
    passengers = sum_if(is_finite_positive("passenger_count"), F.col("passenger_count"))
    by_route = trips.filter(is_valid()).groupBy(*ROUTE)
    flows = by_route.agg(trip_count(), passengers.alias("passengers"), revenue())
    flows = with_zone_attributes(flows, zones, "pulocationid", pickup_borough="borough")
    flows = with_zone_attributes(
        flows, zones, "dolocationid", dropoff_borough="borough"
    )
    origin_total = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return (
        flows.groupBy("pickup_borough", "dropoff_borough")
        .agg(*sum_columns("trips", "passengers", "revenue"))
        .withColumn("origin_share", F.col("trips") / origin_total)
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Summarize payment types and tipping by pickup zone. Only card tips are recorded."""
    is_card, is_cash = (
        F.col("payment_type").eqNullSafe(code) for code in (CARD_PAYMENT, CASH_PAYMENT)
    )
    is_tip_eligible = (
        is_card & is_finite_positive("fare_amount") & is_finite("tip_amount")
    )
    tip = F.when(is_tip_eligible & (F.col("tip_amount") >= 0), F.col("tip_amount"))
    fare = F.when(tip.isNotNull(), F.col("fare_amount"))
    by_zone = trips.filter(is_valid()).groupBy("pulocationid")
    return by_zone.agg(
        F.count_if(is_card).alias("card_trips"),
        F.count_if(is_cash).alias("cash_trips"),
        F.count_if(~is_card & ~is_cash).alias("other_trips"),
        F.try_divide(F.count_if(tip > 0), F.count(tip)).alias("tipped_share"),
        (F.sum(tip) / F.sum(fare)).alias("tip_rate"),
    )


def airfield_traffic(
    trips: DataFrame, zones: DataFrame, service_zone: str = AIRFIELD
) -> DataFrame:
    """Aggregate monthly trips, revenue and fees by airfield and direction.

    A trip that starts and ends at an airfield is counted once in each direction.
    """
    has_fee = is_finite_positive("airport_fee")
    endpoints = [
        {"location_id": F.col("pulocationid").cast("bigint"), "direction": "from"},
        {"location_id": F.col("dolocationid").cast("bigint"), "direction": "to"},
    ]
    by_endpoint = (
        trips.filter(is_valid())
        .select(explode_records(endpoints), *PERIOD, "total_amount", "airport_fee")
        .groupBy("location_id", "direction", *PERIOD)
        .agg(
            trip_count(),
            revenue(),
            F.count_if(has_fee).alias("fee_trips"),
            sum_if(has_fee, F.col("airport_fee")).alias("fees"),
        )
    )
    airfields = zones.filter(F.col("service_zone") == service_zone)
    return by_endpoint.join(airfields, "location_id", "left_semi")


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year revenue growth by borough."""
    return revenue_trend(
        extracts.bronze_trips(spark, data_dir), extracts.zones(spark, data_dir)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of trips, revenue and routes by year, borough and payment type."""
    trips = extracts.bronze_trips(spark, data_dir)
    return revenue_subtotals(trips, extracts.zones(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough origin-destination matrix of trips, passengers and revenue."""
    return borough_flows(
        extracts.bronze_trips(spark, data_dir), extracts.zones(spark, data_dir)
    )


def payment_and_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment types and tip rates across pickup zones."""
    return payment_mix(extracts.bronze_trips(spark, data_dir))


def airfield_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airfield's monthly traffic, revenue and fees in both directions."""
    return airfield_traffic(
        extracts.bronze_trips(spark, data_dir), extracts.zones(spark, data_dir)
    )
