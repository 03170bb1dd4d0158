"""Demand reports by time and location.

Window functions run over daily or hourly aggregates, never over individual trips.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.numbers import to_decimal
from cabstar.functions.rows import explode_records
from cabstar.functions.times import HOUR, MINUTE, fractional_seconds, iso_weekday
from cabstar.functions.trips import (
    MAX_TRIP_MILES,
    all_not_null,
    has_valid_duration,
    is_valid,
    pickup_date,
    revenue,
    sum_columns,
    trip_count,
)
from cabstar.operators.joins import with_zone_attributes
from cabstar.schemas import DROPOFF, PICKUP
from cabstar.session import materialize
from cabstar.sources import extracts

# A day is a spike when trips > SPIKE_FACTOR * expected trips + SPIKE_MARGIN.
SPIKE_FACTOR = 3
SPIKE_MARGIN = 2


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup zone and date."""
    valid_trips = trips.filter(is_valid() & all_not_null(PICKUP, "pulocationid"))
    return valid_trips.groupBy("pulocationid", pickup_date()).agg(
        trip_count(), revenue()
    )


def rolling_demand(trips: DataFrame) -> DataFrame:
    """Return daily trips per zone with rolling 7-day trips and 28-day revenue (calendar days)."""
    zone_window = Window.partitionBy("pulocationid").orderBy(F.unix_date("pickup_date"))
    return daily_pickups(trips).select(
        "pulocationid",
        "pickup_date",
        "trips",
        F.sum("trips").over(zone_window.rangeBetween(-6, 0)).alias("trips_7_days"),
        F.sum("revenue")
        .over(zone_window.rangeBetween(-27, 0))
        .alias("revenue_28_days"),
    )


def demand_spikes(trips: DataFrame) -> DataFrame:
    """Find days when a zone's pickups far exceeded its expected share of that day's demand."""
    daily = materialize(daily_pickups(trips).drop("revenue"))
    marginal_totals = {
        "zone_trips": F.sum("trips").over(Window.partitionBy("pulocationid")),
        "day_trips": F.sum("trips").over(Window.partitionBy("pickup_date")),
        "all_trips": daily.agg(F.sum("trips")).scalar(),
    }
    # Cross-multiply to avoid rounding errors that could flag a day exactly at the threshold.
    scaled_trips = to_decimal(F.col("trips") - SPIKE_MARGIN) * to_decimal("all_trips")
    scaled_threshold = to_decimal(SPIKE_FACTOR * F.col("zone_trips")) * to_decimal(
        "day_trips"
    )
    expected = (
        F.col("zone_trips").cast("double") * F.col("day_trips") / F.col("all_trips")
    )
    spikes = daily.withColumns(marginal_totals).filter(scaled_trips > scaled_threshold)
    return spikes.select(*daily.columns, expected.alias("expected_trips"))


def weekly_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, mean duration and speed by pickup borough and hour of the week."""
    by_zone = (
        trips.filter(has_valid_duration() & (F.col("trip_distance") <= MAX_TRIP_MILES))
        .withColumns({"weekday": iso_weekday(PICKUP), "hour_of_day": F.hour(PICKUP)})
        .groupBy("pulocationid", "weekday", "hour_of_day")
        .agg(
            trip_count(),
            F.sum("trip_distance").alias("miles"),
            F.sum(fractional_seconds(PICKUP, DROPOFF)).alias("seconds"),
        )
    )
    with_borough = with_zone_attributes(
        by_zone, zones, "pulocationid", borough="borough"
    )
    return with_borough.groupBy("borough", "weekday", "hour_of_day").agg(
        *sum_columns("trips"),
        (F.sum("seconds") / F.sum("trips") / MINUTE).alias("mean_minutes"),
        (F.sum("miles") / F.sum("seconds") * HOUR).alias("miles_per_hour"),
    )


def net_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups for every known zone and hour of day, with a running total."""
    endpoints = [
        {
            "location_id": F.col("pulocationid"),
            "hour_of_day": F.hour(PICKUP),
            "leaves": True,
        },
        {
            "location_id": F.col("dolocationid"),
            "hour_of_day": F.hour(DROPOFF),
            "leaves": False,
        },
    ]
    hourly_counts = (
        trips.filter(is_valid())
        .select(explode_records(endpoints))
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.count_if("leaves").alias("pickups"),
            F.count_if(~F.col("leaves")).alias("dropoffs"),
        )
    )
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    zone_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        zones.select("location_id", hours)
        .join(hourly_counts, ["location_id", "hour_of_day"], "left")
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_net", F.sum("net_arrivals").over(zone_window))
    )


def zone_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's daily pickups with rolling totals that smooth weekly seasonality."""
    return rolling_demand(extracts.bronze_trips(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect local events from daily zone spikes that citywide demand does not explain."""
    return demand_spikes(extracts.bronze_trips(spark, data_dir))


def hour_of_week_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip volume, duration and speed by borough and hour of the week."""
    return weekly_traffic(
        extracts.bronze_trips(spark, data_dir), extracts.zones(spark, data_dir)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly net arrivals per zone to identify cab surpluses and shortages."""
    return net_flows(
        extracts.bronze_trips(spark, data_dir), extracts.zones(spark, data_dir)
    )
