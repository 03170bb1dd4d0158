"""Reports on routes, the ordered pairs of pickup zone and dropoff zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.numbers import is_finite
from cabstar.functions.times import whole_seconds
from cabstar.functions.trips import (
    METERED_RATE,
    all_not_null,
    has_valid_duration,
    is_valid,
    revenue,
    trip_count,
)
from cabstar.operators.joins import lookup_join, with_zone_attributes
from cabstar.operators.ranks import exact_percentiles, magnitude_bucket
from cabstar.schemas import DROPOFF, PERIOD, PICKUP, ROUTE, TRIP_NATURAL_KEY
from cabstar.session import materialize
from cabstar.sources import extracts

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3


def route_counts(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(is_valid() & all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(trip_count())
    )


def busiest_routes(trips: DataFrame, zones: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top routes by trip count, breaking ties by ascending zone IDs."""
    rank_window = Window.partitionBy(*PERIOD).orderBy(F.desc("trips"), *ROUTE)
    top_routes = (
        trips.filter(is_valid() & all_not_null(*ROUTE))
        .groupBy(*PERIOD, *ROUTE)
        .agg(trip_count(), revenue())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    top_routes = with_zone_attributes(
        top_routes, zones, "pulocationid", pickup_zone="zone"
    )
    top_routes = with_zone_attributes(
        top_routes, zones, "dolocationid", dropoff_zone="zone"
    )
    return top_routes.select(
        *PERIOD, "place", *ROUTE, "pickup_zone", "dropoff_zone", "trips", "revenue"
    )


def route_durations(trips: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip duration per route, in whole seconds.

    Valid durations are at most three hours, so every route has under 11,000 distinct values.
    """
    seconds = whole_seconds(PICKUP, DROPOFF).alias("seconds")
    durations = trips.filter(has_valid_duration() & all_not_null(*ROUTE)).select(
        *ROUTE, seconds
    )
    percentiles = {f"p{percent}_seconds": percent for percent in (50, 90, 99)}
    route_stats = exact_percentiles(durations, ROUTE, "seconds", percentiles, band=None)
    return route_stats.withColumnRenamed("group_rows", "trips")


def fare_outliers(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Return metered trips whose fare is outside Tukey's outer fences for their route and year."""
    fare = F.col("fare_amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    group_keys = ["year", *ROUTE]
    is_metered = F.col("ratecodeid") == METERED_RATE
    metered = trips.filter(
        is_valid() & is_metered & all_not_null(*ROUTE) & is_finite("fare_amount")
    )
    quartiles = exact_percentiles(
        metered,
        group_keys,
        "fare_amount",
        {"q1": 25, "q3": 75},
        magnitude_bucket("fare_amount"),
    )
    baselines = materialize(
        quartiles.filter(F.col("group_rows") >= min_trips).drop("group_rows")
    )
    margin = IQR_MULTIPLIER * (q3 - q1)
    return (
        lookup_join(metered, baselines, group_keys)
        .filter((fare > q3 + margin) | (fare < q1 - margin))
        .select(*PERIOD, *TRIP_NATURAL_KEY, fare, q1, q3)
    )


def destination_concentration(trips: DataFrame) -> DataFrame:
    """Compute destination concentration metrics for each pickup zone.

    Includes the top destination, the number of destinations that cover 80% of trips, and the
    Herfindahl index.
    """
    zone_window = Window.partitionBy("pulocationid")
    cumulative_window = zone_window.orderBy(F.desc("trips"), "dolocationid")
    totals = {
        "zone_trips": F.sum("trips").over(zone_window),
        "trips_ahead": F.sum("trips").over(cumulative_window) - F.col("trips"),
    }
    ranked = route_counts(trips).withColumns(totals)
    preceding_trips = F.col("trips_ahead")
    zone_trips = F.col("zone_trips")
    return ranked.groupBy("pulocationid").agg(
        F.sum("trips").alias("trips"),
        F.count("*").alias("destinations"),
        F.min_by("dolocationid", preceding_trips).alias("top_destination"),
        F.count_if(100 * preceding_trips < 80 * zone_trips).alias(
            "destinations_for_80"
        ),
        F.sum((F.col("trips") / zone_trips) ** 2).alias("concentration"),
    )


def frequent_route_times(trips: DataFrame, min_share: float = 0.0003) -> DataFrame:
    """Return the (route, pickup hour) combinations with at least `min_share` of all trips.

    Cardinality is bounded by zones and hours, so map-side partial aggregation does the work of a
    frequency sketch, and ``estimated_trips`` is exact.
    """
    counts = materialize(
        trips.filter(is_valid() & all_not_null(PICKUP, *ROUTE))
        .groupBy(*ROUTE, F.hour(PICKUP).alias("hour_of_day"))
        .agg(F.count("*").alias("estimated_trips"))
    )
    with_total = counts.withColumn(
        "total_trips", counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(
        F.col("estimated_trips") >= min_share * F.col("total_trips")
    )


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten busiest routes of each month."""
    return busiest_routes(
        extracts.bronze_trips(spark, data_dir), extracts.zones(spark, data_dir)
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the p50, p90 and p99 trip duration of each route."""
    return route_durations(extracts.bronze_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metered trips whose fare is an outlier for their route."""
    return fare_outliers(extracts.bronze_trips(spark, data_dir))


def zone_destination_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each pickup zone's trips are across destinations."""
    return destination_concentration(extracts.bronze_trips(spark, data_dir))


def frequent_route_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent combinations of route and pickup hour."""
    return frequent_route_times(extracts.bronze_trips(spark, data_dir))
