"""Estimate each month's effective tariff from metered trips by least squares regression."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.numbers import is_finite_positive
from cabstar.functions.times import MINUTE, fractional_seconds
from cabstar.functions.trips import (
    MAX_TRIP_MILES,
    METERED_RATE,
    has_valid_duration,
    trip_count,
)
from cabstar.schemas import DROPOFF, PERIOD, PICKUP
from cabstar.sources import extracts

# Relative magnitudes below this are treated as floating-point rounding error.
_RELATIVE_TOLERANCE = 1e-12


def monthly_tariffs(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` for each month.

    Computes the means and covariances of all months in one pass, then solves the normal equations
    in closed form. The fit is null if a month has fewer than `min_trips` trips, or if miles and
    minutes are collinear or either is constant.
    """
    is_metered = (F.col("ratecodeid") == METERED_RATE) & is_finite_positive(
        "fare_amount"
    )
    metered_trips = trips.filter(
        has_valid_duration() & is_metered & (F.col("trip_distance") <= MAX_TRIP_MILES)
    )
    terms = {
        "miles": F.col("trip_distance"),
        "minutes": fractional_seconds(PICKUP, DROPOFF) / MINUTE,
        "fare": F.col("fare_amount"),
    }
    moments = (
        metered_trips.withColumns(terms)
        .groupBy(*PERIOD)
        .agg(
            trip_count(),
            *(F.avg(term).alias(term) for term in terms),
            *(
                F.covar_pop(a, b).alias(f"{a}_{b}")
                for a, b in combinations_with_replacement(terms, 2)
            ),
        )
    )

    var_miles = F.col("miles_miles")
    var_minutes = F.col("minutes_minutes")
    cov_miles_minutes = F.col("miles_minutes")
    cov_miles_fare = F.col("miles_fare")
    cov_minutes_fare = F.col("minutes_fare")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    per_mile = F.try_divide(
        var_minutes * cov_miles_fare - cov_miles_minutes * cov_minutes_fare, determinant
    )
    per_minute = F.try_divide(
        var_miles * cov_minutes_fare - cov_miles_minutes * cov_miles_fare, determinant
    )
    residual_variance = (
        F.col("fare_fare") - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    fit = {
        "base_fare": F.col("fare")
        - per_mile * F.col("miles")
        - per_minute * F.col("minutes"),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": F.sqrt(F.greatest(residual_variance, F.lit(0.0))),
    }
    is_full_rank = (
        _has_variance("miles")
        & _has_variance("minutes")
        & (determinant > _RELATIVE_TOLERANCE * var_miles * var_minutes)
    )
    is_solvable = is_full_rank & (F.col("trips") >= min_trips)
    fit_columns = (
        F.when(is_solvable, value).alias(name) for name, value in fit.items()
    )
    return moments.select(*PERIOD, "trips", *fit_columns)


def _has_variance(term: str) -> Column:
    return F.col(f"{term}_{term}") > (_RELATIVE_TOLERANCE * F.col(term)) ** 2


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's effective base fare, per-mile rate and per-minute rate."""
    return monthly_tariffs(extracts.bronze_trips(spark, data_dir))
