"""Quality gate that compares a monthly file with nearby months before it overwrites any data.

A readable file can still be truncated, contain another month's trips, have an all-null column or
report amounts in cents. Each of these problems moves one of the metrics here far from its
baseline.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.numbers import is_finite_positive
from cabstar.functions.trips import is_fact_eligible, all_not_null, reporting_lag
from cabstar.periods import Period, period_number_column, get_periods
from cabstar.schemas import MEASURES, PERIOD, TRIP, TRIP_NATURAL_KEY
from cabstar.session import materialize
from cabstar.sources import extracts
from cabstar.sources.landing import conform_landing_trips

VOLUME_METRIC = "rows_per_day"
LEVEL_METRIC_PREFIX = "level:"

# Demand changes over the years, and these charges were not always levied, so distant months are
# not a valid baseline for these metrics.
TIME_DEPENDENT_METRICS = (
    VOLUME_METRIC,
    "null_share:congestion_surcharge",
    "null_share:airport_fee",
)


class Tolerances(NamedTuple):
    """Allowed deviation of a metric from its baseline.

    Volume and level metrics may be `factor` times larger or smaller. The rate of invalid rows may
    be up to `factor` times the baseline, plus `share_margin`, plus `share_errors` standard errors
    to allow for sampling noise in small files.
    """

    factor: float = 2
    share_margin: float = 0.02
    share_errors: float = 2
    nearby_months: int = 6


def compute_monthly_metrics(trips: DataFrame) -> DataFrame:
    """Return each month's ``row_count`` and the ``observed`` value of each metric (``figure``).

    The metrics are row volume, invalid row rates, the null rate of each column and the level of
    each measure. The level is the geometric mean, which is robust to a few extreme outliers.
    """

    def row_fraction(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    def geometric_mean(name: str) -> Column:
        return F.exp(F.avg(F.when(is_finite_positive(name), F.log(name))))

    days_in_month = F.day(F.last_day(F.make_date("year", "month", F.lit(1))))
    metrics = {
        VOLUME_METRIC: F.count("*") / days_in_month,
        "rejected_share": row_fraction(~is_fact_eligible()),
        "misfiled_share": row_fraction(reporting_lag() != 0),
        "incomplete_share": row_fraction(~all_not_null(*TRIP_NATURAL_KEY)),
        **{f"null_share:{name}": row_fraction(F.col(name).isNull()) for name in TRIP},
        **{LEVEL_METRIC_PREFIX + name: geometric_mean(name) for name in MEASURES},
    }
    monthly = trips.groupBy(*PERIOD).agg(
        F.count("*").alias("row_count"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    return monthly.unpivot([*PERIOD, "row_count"], list(metrics), "figure", "observed")


def check_delivery_quality(
    trips: DataFrame, incoming_trips: DataFrame, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Return each incoming month's metrics with their baseline (``usual``) and ``passed`` flag.

    The baseline is the median of nearby stored months, so one bad month does not skew it. If there
    are none, it falls back to the median of all stored months or, for `TIME_DEPENDENT_METRICS`, of
    the other nearby incoming months. A metric with no baseline passes.
    """
    stored, incoming = (
        materialize(compute_monthly_metrics(df)) for df in (trips, incoming_trips)
    )
    factor, margin, z_score, max_offset = tolerances

    def rolling_median(
        metrics: DataFrame, name: str, include_current: bool
    ) -> DataFrame:
        offsets = [
            i for i in range(-max_offset, max_offset + 1) if i or include_current
        ]
        exploded = metrics.withColumn(
            "step", F.explode(F.lit(offsets).cast("array<int>"))
        )
        period = (period_number_column() + F.col("step")).alias("period")
        return exploded.groupBy("figure", period).agg(F.median("observed").alias(name))

    metric = F.col("figure")
    observed = F.col("observed")
    fallback = F.when(
        metric.isin(*TIME_DEPENDENT_METRICS), F.col("alongside")
    ).otherwise(F.col("overall"))
    baseline = F.coalesce("nearby", fallback)
    magnitude_ok = observed.between(baseline / factor, baseline * factor)
    rate_threshold = baseline * factor + margin
    rate_ok = observed <= rate_threshold + z_score * F.sqrt(
        rate_threshold / F.col("row_count")
    )
    metric_ok = F.when(
        (metric == VOLUME_METRIC) | metric.startswith(LEVEL_METRIC_PREFIX), magnitude_ok
    ).otherwise(rate_ok)
    passed = F.coalesce(metric_ok, F.lit(True))
    return (
        incoming.withColumn("period", period_number_column())
        .join(
            rolling_median(stored, "nearby", include_current=True),
            ["figure", "period"],
            "left",
        )
        .join(
            rolling_median(incoming, "alongside", include_current=False),
            ["figure", "period"],
            "left",
        )
        .join(
            stored.groupBy("figure").agg(F.median("observed").alias("overall")),
            "figure",
            "left",
        )
        .select(
            *PERIOD, metric, observed, baseline.alias("usual"), passed.alias("passed")
        )
    )


def get_blocked_months(
    check_results: DataFrame, periods: Iterable[Period]
) -> list[Period]:
    """Return the given periods that failed a quality check or have no incoming rows."""
    monthly = check_results.groupBy(*PERIOD).agg(F.every("passed").alias("passed"))
    return sorted(set(periods) - set(get_periods(monthly.filter("passed"))))


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file against bronze baselines so anomalous files can be blocked."""
    incoming_trips = conform_landing_trips(
        extracts.landing_trips(spark, data_dir),
        extracts.landing_legacy(spark, data_dir),
    )
    return check_delivery_quality(
        extracts.bronze_trips(spark, data_dir), incoming_trips
    )
