"""Estimate the probability that a card trip has a tip of at least 20% of the fare."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.numbers import is_finite, is_finite_positive
from cabstar.functions.trips import CARD_PAYMENT, all_not_null, is_valid
from cabstar.models.cells import FIRST_SCORED_PERIOD, Features, split_by_period
from cabstar.operators.joins import broadcast_if_small, with_zone_attributes
from cabstar.periods import Period
from cabstar.schemas import PICKUP, TRIP_NATURAL_KEY
from cabstar.sources import extracts

log = logging.getLogger(__name__)

FEATURES = Features(
    categories=("hour", "vendorid", "origin", "ring", "destination"),
    band_widths={"log_fare": 0.25, "log_miles": 0.5},
)

# Ensures that a tip of exactly 20% qualifies despite floating-point rounding.
TIP_TOLERANCE = 0.001

# Number of thresholds on the ROC curve, independent of the number of trips.
_ROC_STEPS = 10_000


def predict_tip_probabilities(
    trips: DataFrame, zones: DataFrame, first_scored: Period = FIRST_SCORED_PERIOD
) -> DataFrame:
    """Train on the months before `first_scored`, score the rest, and log the ROC AUC.

    The model is a logistic regression on features known before payment: fare, distance, hour,
    vendor, pickup borough and service zone, and dropoff borough.
    """
    is_card_trip = (F.col("payment_type") == CARD_PAYMENT) & all_not_null(PICKUP)
    has_valid_amounts = is_finite_positive("fare_amount") & is_finite("tip_amount")
    card_trips = trips.filter(is_valid() & is_card_trip & has_valid_amounts)
    zones = broadcast_if_small(zones)
    card_trips = with_zone_attributes(
        card_trips, zones, "pulocationid", origin="borough", ring="service_zone"
    )
    card_trips = with_zone_attributes(
        card_trips, zones, "dolocationid", destination="borough"
    )
    derived_columns = {
        "hour": F.hour(PICKUP),
        "log_fare": F.log("fare_amount"),
        "log_miles": F.log("trip_distance"),
        "generous": 5 * F.col("tip_amount") >= F.col("fare_amount") - TIP_TOLERANCE,
    }
    train_df, scored_df = split_by_period(
        card_trips.withColumns(derived_columns), first_scored
    )

    cells = FEATURES.cells(
        train_df, label=F.col("generous").cast("int"), split_by_label=True
    )
    if train_count := cells.agg(F.sum("trips")).first()[0]:
        estimator = LogisticRegression(
            weightCol="trips", family="binomial", regParam=1 / train_count, tol=1e-4
        )
        scored_df = FEATURES.with_linear_score(scored_df, cells, estimator)
        probability = 1 / (1 + F.exp(-F.col("linear_score")))
    else:
        log.warning("no trips before %s to learn tipping from", first_scored)
        probability = F.lit(0.5)

    scored_df = scored_df.select(
        *TRIP_NATURAL_KEY, "fare_amount", "generous", probability.alias("probability")
    )
    log.info("area under the ROC curve: %s", area_under_roc(scored_df))
    return scored_df


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC for the ``generous`` label, or None if either class is absent."""
    bin_counts = scored_df.groupBy(F.floor(F.col("probability") * _ROC_STEPS)).agg(
        F.count_if("generous"), F.count_if(~F.col("generous"))
    )
    concordant_pairs = cumulative_positives = cumulative_negatives = 0
    for _, positives, negatives in sorted(bin_counts.collect()):
        concordant_pairs += positives * (cumulative_negatives + negatives / 2)
        cumulative_positives += positives
        cumulative_negatives += negatives
    total_pairs = cumulative_positives * cumulative_negatives
    return concordant_pairs / total_pairs if total_pairs else None


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tip classifier on earlier months and score the latest card trips."""
    trips = extracts.bronze_trips(spark, data_dir)
    return predict_tip_probabilities(trips, extracts.zones(spark, data_dir))
