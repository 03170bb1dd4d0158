"""Forecast each zone's daily pickups as the citywide level times the zone's share, by weekday."""

import logging
import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.numbers import sum_if
from cabstar.functions.trips import sum_columns
from cabstar.operators.joins import broadcast_if_small
from cabstar.reports.demand import daily_pickups
from cabstar.session import materialize
from cabstar.sources import extracts

log = logging.getLogger(__name__)

# An extract's trips before this date are the training history; the rest are used for evaluation.
FIRST_FORECAST_DAY = date(2023, 11, 1)

# Exponential decay half-lives in days, for the weekly and zone patterns and for the level.
PATTERN_HALF_LIFE = 365
LEVEL_HALF_LIFE = 14

# A day whose volume differs from the median by this factor gets about a third of the weight, and more
# extreme days almost none. They indicate missing months, bad dates, special events or a faulty feed.
OUTLIER_FACTOR = 3

# Trip count at which a zone's own weekly seasonality gets the same weight as the city's.
SHRINKAGE_TRIPS = 100

WEEKDAYS = range(7)


def demand_forecast(
    trips: DataFrame,
    start_date: date = FIRST_FORECAST_DAY,
    days: int = 28,
    pattern_half_life: float = PATTERN_HALF_LIFE,
    level_half_life: float = LEVEL_HALF_LIFE,
) -> DataFrame:
    """Return forecast and actual pickups from `start_date` for each zone with history; log the error.

    All historical days are used, weighted by recency and with outliers downweighted.
    """
    daily = materialize(daily_pickups(trips).drop("revenue"))
    history = daily.filter(F.col("pickup_date") < start_date)
    city_daily = _weighted_days(
        history, {"pattern": pattern_half_life, "level": level_half_life}
    )
    weekday_totals = _weekday_totals(city_daily)

    dates = F.sequence(F.lit(start_date), F.lit(start_date + timedelta(days - 1)))
    weekday = F.weekday("pickup_date")
    expected = (
        F.col("shares")[weekday]
        * F.lit(_city_trips_by_weekday(weekday_totals))[weekday]
    )
    forecast = (
        _zone_shares_by_weekday(history, city_daily, weekday_totals)
        .withColumn("pickup_date", F.explode(dates))
        .join(daily, ["pulocationid", "pickup_date"], "left")
        .select(
            "pulocationid",
            F.col("pickup_date").alias("forecast_date"),
            F.coalesce("trips", F.lit(0)).alias("actual_trips"),
            expected.alias("forecast_trips"),
        )
    )
    log.info(
        "sum of squared errors: %s", forecast_errors(forecast, history, start_date)
    )
    return forecast


def forecast_errors(
    forecast: DataFrame, history: DataFrame, start_date: date
) -> dict[str, float | None]:
    """Return the sum of squared errors of the forecast and of a weekly seasonal naive baseline."""
    last_week = history.filter(
        F.col("pickup_date") >= start_date - timedelta(7)
    ).select(
        "pulocationid",
        F.weekday("pickup_date").alias("weekday"),
        F.col("trips").alias("repeated"),
    )
    actual = F.col("actual_trips")
    errors = (
        forecast.withColumn("weekday", F.weekday("forecast_date"))
        .join(last_week, ["pulocationid", "weekday"], "left")
        .agg(
            F.sum((actual - F.col("forecast_trips")) ** 2).alias("model"),
            F.sum((actual - F.coalesce("repeated", F.lit(0))) ** 2).alias("baseline"),
        )
    )
    return errors.first().asDict()


def _weighted_days(history: DataFrame, half_lives: Mapping[str, float]) -> DataFrame:
    """Return daily ``city`` trip totals with one weight per half-life, normalized to a maximum of 1."""
    city_daily = materialize(
        history.groupBy("pickup_date").agg(F.sum("trips").alias("city"))
    )
    # An unweighted median would be dominated by the many bad dates, and a trip-weighted one by a few
    # days full of duplicates. Square-root weighting is robust to both.
    median_trips = (
        city_daily.agg(F.percentile("city", 0.5, F.ceil(F.sqrt("city")))).first()[0]
        or 1
    )
    outlier_penalty = (
        F.log(F.col("city") / median_trips) / math.log(OUTLIER_FACTOR)
    ) ** 4
    log_weights = {
        name: F.unix_date("pickup_date") * math.log(2) / half_life - outlier_penalty
        for name, half_life in half_lives.items()
    }
    maxima = city_daily.agg(*map(F.max, log_weights.values())).first()
    weights = {
        name: F.exp(value - maximum)
        for (name, value), maximum in zip(log_weights.items(), maxima)
    }
    return city_daily.withColumns(weights)


def _weekday_totals(city_daily: DataFrame) -> dict[int, Row]:
    weight_cols = ("pattern", "level")
    totals = city_daily.groupBy(F.weekday("pickup_date").alias("weekday")).agg(
        *sum_columns(*weight_cols),
        *(
            F.sum(F.col(name) * F.col("city")).alias(f"{name}_trips")
            for name in weight_cols
        ),
        F.sum(F.col("pattern") ** 2).alias("pattern_squares"),
    )
    return {row.weekday: row for row in totals.collect() if row.pattern > 0}


def _city_trips_by_weekday(weekday_totals: Mapping[int, Row]) -> list[float]:
    if not weekday_totals:
        return [0.0 for _ in WEEKDAYS]
    rows = weekday_totals.values()
    overall_mean = sum(row.pattern_trips for row in rows) / sum(
        row.pattern for row in rows
    )
    weekday_means = {row.weekday: row.pattern_trips / row.pattern for row in rows}
    expected = sum(row.level * weekday_means[row.weekday] for row in rows)
    level_factor = sum(row.level_trips for row in rows) / expected
    return [
        level_factor * weekday_means.get(weekday, overall_mean) for weekday in WEEKDAYS
    ]


def _zone_shares_by_weekday(
    history: DataFrame, city_daily: DataFrame, weekday_totals: Mapping[int, Row]
) -> DataFrame:
    """Return each zone's ``shares`` of citywide trips, one per day of the week."""
    weight_sum = sum(row.pattern for row in weekday_totals.values()) or 1
    squared_weight_sum = (
        sum(row.pattern_squares for row in weekday_totals.values()) or 1
    )
    weighted_trips = F.col("pattern") * F.col("trips")
    weighted_share = weighted_trips / F.col("city")
    overall_share = F.sum(weighted_share) / weight_sum
    # Effective sample size: the equivalent number of equally weighted trips.
    effective_n = F.sum(weighted_trips) * weight_sum / squared_weight_sum

    def estimate_share(weekday: int) -> Column:
        if weekday not in weekday_totals:
            return overall_share
        raw_share = (
            sum_if(F.weekday("pickup_date") == weekday, weighted_share)
            / weekday_totals[weekday].pattern
        )
        return overall_share + (raw_share - overall_share) * effective_n / (
            effective_n + SHRINKAGE_TRIPS
        )

    return (
        history.join(broadcast_if_small(city_daily), "pickup_date")
        .groupBy("pulocationid")
        .agg(F.array(*map(estimate_share, WEEKDAYS)).alias("shares"))
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of each zone's daily pickups alongside the actuals."""
    return demand_forecast(extracts.bronze_trips(spark, data_dir))
