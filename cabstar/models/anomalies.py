"""Score each trip by how far it deviates from comparable trips.

A trip can be anomalous without any extreme value: two miles is normal, but not between the two
airports, in fifty minutes, or for ninety dollars. Each metric is therefore scored within a context
(a group of comparable trips) using its median and quartiles, which are robust to outliers.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.rows import explode_records, fingerprint
from cabstar.functions.times import whole_seconds
from cabstar.operators.joins import broadcast_if_small, with_zone_attributes
from cabstar.operators.ranks import exact_percentiles
from cabstar.schemas import (
    CHARGES,
    DROPOFF,
    MEASURES,
    PERIOD,
    PICKUP,
    ROUTE,
    TRIP_NATURAL_KEY,
)
from cabstar.session import materialize
from cabstar.sources import extracts

# A context with fewer trips than this falls back to the wider context.
MIN_CONTEXT_TRIPS = 20

# Deviation assigned to values with no finite logarithm: zero, negative, NaN or infinite.
IMPOSSIBLE_DEVIATION = 10.0

SUSPICIOUS_SCORE = 6.0

# Log values are quantized in 1% steps to bound the number of distinct values per context.
_STEPS_PER_LOG_UNIT = 100
_DISTANCE_BINS_PER_LOG_UNIT = 5
_MIN_SPREAD_STEPS = 8.0
_NORMAL_INTERQUARTILE_RANGE = 1.349


class TripMetric(NamedTuple):
    """A positive trip metric, its context columns, and a wider fallback context they determine."""

    figure: Column
    context: tuple[str, ...]
    wider: tuple[str, ...]


def _trip_metrics() -> dict[str, TripMetric]:
    miles = F.col("trip_distance")
    fare = F.col("fare_amount")
    charges = sum(F.coalesce(name, F.lit(0.0)) for name in CHARGES)
    tip_factor = 1 + F.try_divide("tip_amount", fare)
    total_ratio = F.try_divide("total_amount", charges)
    return {
        "distance": TripMetric(miles, ROUTE, ("from_borough", "to_borough")),
        "duration": TripMetric(
            whole_seconds(PICKUP, DROPOFF), ("reach", "hour"), ("reach",)
        ),
        "fare": TripMetric(fare, ("reach", "ratecodeid", "year"), ("reach",)),
        "tip": TripMetric(tip_factor, ("payment_type", "year"), ("payment_type",)),
        "total": TripMetric(total_ratio, ("vendorid", "year"), ("year",)),
    }


def anomaly_scores(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every trip with its ``anomaly_score``, ``oddest_aspect`` and ``suspicious`` flag.

    The score is the Euclidean norm of the metrics' robust z-scores, computed on a log scale.
    Null metrics do not contribute to it.
    """
    metrics = _trip_metrics()
    metrics_df = _with_metrics(trips, metrics)
    baselines = broadcast_if_small(
        materialize(_compute_baselines(metrics_df, zones, metrics))
    )
    for name in metrics:
        steps = F.col(f"{name}_steps")
        invalid_penalty = F.when(
            F.col(name).isNotNull() & steps.isNull(), IMPOSSIBLE_DEVIATION
        )
        deviation = F.abs(steps - F.col("centre")) / F.col("spread")
        metrics_df = (
            metrics_df.join(
                baselines, F.col(f"{name}_context") == F.col("context"), "left"
            )
            .withColumn(name, F.coalesce(invalid_penalty, deviation, F.lit(0.0)))
            .drop(*baselines.columns)
        )

    score = F.sqrt(sum(F.col(name) * F.col(name) for name in metrics))
    top_metric = F.coalesce(
        *(F.when(F.col(name) == F.col("largest"), name) for name in metrics)
    )
    return metrics_df.withColumns(
        {"anomaly_score": score, "largest": F.greatest(*metrics)}
    ).select(
        *PERIOD,
        *TRIP_NATURAL_KEY,
        *MEASURES,
        "anomaly_score",
        top_metric.alias("oddest_aspect"),
        (F.col("anomaly_score") >= SUSPICIOUS_SCORE).alias("suspicious"),
    )


def _with_metrics(trips: DataFrame, metrics: Mapping[str, TripMetric]) -> DataFrame:
    """Add each metric's value, quantized logarithm and context join key."""
    value_cols = {
        "reach": _log_steps("trip_distance", _DISTANCE_BINS_PER_LOG_UNIT),
        "hour": F.hour(PICKUP),
        **{name: metric.figure for name, metric in metrics.items()},
    }
    key_cols = {}
    for i, (name, metric) in enumerate(metrics.items()):
        key_cols[f"{name}_steps"] = _log_steps(name, _STEPS_PER_LOG_UNIT)
        key_cols[f"{name}_context"] = fingerprint(metric.context, seed=i)
    return trips.withColumns(value_cols).withColumns(key_cols)


def _log_steps(col_name: str, steps_per_log_unit: int) -> Column:
    value = F.col(col_name)
    steps = F.rint(F.log(value) * steps_per_log_unit).cast("int")
    return F.when((value > 0) & (value < math.inf), steps)


def _compute_baselines(
    metrics_df: DataFrame, zones: DataFrame, metrics: Mapping[str, TripMetric]
) -> DataFrame:
    """Compute the baseline ``centre`` and ``spread`` of each ``context`` in a single scan."""
    zones = broadcast_if_small(zones)
    enriched = with_zone_attributes(
        metrics_df, zones, "pulocationid", from_borough="borough"
    )
    enriched = with_zone_attributes(
        enriched, zones, "dolocationid", to_borough="borough"
    )
    exploded_metrics = explode_records(
        {
            "context": F.col(f"{name}_context"),
            "wider": fingerprint(metric.wider, seed=len(metrics) + i),
            "steps": F.col(f"{name}_steps"),
        }
        for i, (name, metric) in enumerate(metrics.items())
    )
    observations = enriched.select(exploded_metrics).filter(F.col("steps").isNotNull())
    histogram = materialize(observations.groupBy("context", "wider", "steps").count())

    group_counts = histogram.withColumn("group", F.explode(F.array("context", "wider")))
    percentiles = {"q1": 25, "centre": 50, "q3": 75}
    quartiles = exact_percentiles(
        group_counts, ["group"], "steps", percentiles, band=None, weight="count"
    )
    spread = (F.col("q3") - F.col("q1")) / _NORMAL_INTERQUARTILE_RANGE
    baseline = F.struct(
        "centre", F.greatest(spread, F.lit(_MIN_SPREAD_STEPS)).alias("spread")
    )
    return (
        group_counts.select("context", "group")
        .distinct()
        .join(quartiles.filter(F.col("group_rows") >= MIN_CONTEXT_TRIPS), "group")
        .groupBy("context")
        .agg(F.max_by(baseline, F.col("group") == F.col("context")).alias("norm"))
        .select("context", "norm.*")
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bronze trip for anomalous value combinations to prioritize manual review."""
    return anomaly_scores(
        extracts.bronze_trips(spark, data_dir), extracts.zones(spark, data_dir)
    )
