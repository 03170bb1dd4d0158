"""Predict trip duration from route, distance and pickup time."""

import logging
import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.times import is_weekend, whole_seconds
from cabstar.functions.trips import (
    MAX_TRIP_MILES,
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    has_valid_duration,
)
from cabstar.models.cells import FIRST_SCORED_PERIOD, Features, split_by_period
from cabstar.periods import Period
from cabstar.schemas import DROPOFF, PICKUP, ROUTE, TRIP_NATURAL_KEY
from cabstar.sources import extracts

log = logging.getLogger(__name__)

FEATURES = Features(
    categories=("traffic_hour", *ROUTE),
    band_widths={"log_miles": 0.5, "log_miles_squared": math.inf},
)

# A zone's own effect outweighs the ridge penalty once it has about this many trips.
SHRINKAGE_TRIPS = 20

# Fallback pace when there is no training data: 12 mph.
DEFAULT_SECONDS_PER_MILE = 300

# Keeps the penalty nonzero when all durations are equal.
_MIN_DEVIATION = 1e-6


def predicted_durations(
    trips: DataFrame, first_scored_period: Period = FIRST_SCORED_PERIOD
) -> DataFrame:
    """Train on the months before `first_scored_period`, score the rest, and log the error.

    Traffic has a multiplicative effect on duration, so the model is a ridge regression of log
    duration on distance, weekday or weekend hour, and the pickup and dropoff zones.
    """
    valid_trips = trips.filter(
        has_valid_duration() & (F.col("trip_distance") <= MAX_TRIP_MILES)
    )
    log_miles = F.log("trip_distance")
    derived_cols = {
        "actual_seconds": whole_seconds(PICKUP, DROPOFF),
        "traffic_hour": F.hour(PICKUP) + F.when(is_weekend(PICKUP), 24).otherwise(0),
        "log_miles": log_miles,
        "log_miles_squared": log_miles * log_miles,
    }
    train_df, test_df = split_by_period(
        valid_trips.withColumns(derived_cols), first_scored_period
    )

    cells = FEATURES.cells(train_df, label=F.log("actual_seconds"))
    moments = (F.sum(F.col("trips") * F.col("label") ** power) for power in range(3))
    train_count, label_sum, sum_squares = cells.agg(*moments).first()
    if train_count:
        # Spark divides the penalty by the label's standard deviation.
        label_stddev = math.sqrt(
            max(sum_squares / train_count - (label_sum / train_count) ** 2, 0)
        )
        l2_penalty = SHRINKAGE_TRIPS / train_count * max(label_stddev, _MIN_DEVIATION)
        ridge = LinearRegression(
            weightCol="trips", regParam=l2_penalty, standardization=False
        )
        test_df = FEATURES.with_linear_score(test_df, cells, ridge)
        seconds = F.exp("linear_score")
    else:
        log.warning("no trips before %s to learn durations from", first_scored_period)
        seconds = F.col("trip_distance") * DEFAULT_SECONDS_PER_MILE

    min_seconds = F.lit(MIN_TRIP_SECONDS)
    max_seconds = F.lit(MAX_TRIP_SECONDS)
    clamped_seconds = F.least(F.greatest(seconds, min_seconds), max_seconds)
    test_df = test_df.select(
        *TRIP_NATURAL_KEY,
        "trip_distance",
        "actual_seconds",
        clamped_seconds.alias("predicted_seconds")
    )
    log.info("mean absolute error in seconds: %s", duration_errors(train_df, test_df))
    return test_df


def duration_errors(
    train_df: DataFrame, predictions: DataFrame
) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a training-median baseline."""
    actual = F.col("actual_seconds")
    # Valid durations in whole seconds have under 11,000 distinct values, bounding the aggregation buffer.
    median = (
        train_df.groupBy(actual).count().agg(F.percentile(actual, 0.5, F.col("count")))
    )
    errors = predictions.withColumn("median", median.scalar()).agg(
        F.avg(F.abs(actual - F.col("predicted_seconds"))).alias("model"),
        F.avg(F.abs(actual - F.col("median"))).alias("baseline"),
    )
    return errors.first().asDict()


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier months and predict trip durations for the latest ones."""
    return predicted_durations(extracts.bronze_trips(spark, data_dir))
