"""Fleet reports on concurrent trips, wait times between trips and ride-sharing potential.

These reports avoid self-joins by first aggregating trips by timestamp, then applying window
functions partitioned by short time buckets.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.numbers import sum_if
from cabstar.functions.rows import explode_records
from cabstar.functions.times import (
    HOUR,
    MINUTE,
    fractional_seconds,
    interval,
    time_bucket,
)
from cabstar.functions.trips import (
    all_not_null,
    has_valid_duration,
    is_valid,
    sum_columns,
    trip_count,
)
from cabstar.schemas import DROPOFF, PICKUP, ROUTE, TRIP_NATURAL_KEY
from cabstar.sources import extracts

# Ratio of a time bucket's length to the overlap replicated from each adjacent bucket.
_SLOT_TO_REACH = 12


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each day's peak concurrent trips, measured at pickups, and when it first occurred.

    Uses a sweep line: a pickup adds one and a dropoff subtracts one. A trip spanning midnight is
    added again at the start of the next day. Peaks are computed within each of a day's 1,440
    minutes, then offset by the trips still in progress from earlier minutes.
    """
    midnight = F.col(DROPOFF).cast("date").cast("timestamp_ntz")
    events = [
        {"time": F.col(PICKUP), "change": 1, "pickups": 1},
        {"time": F.col(DROPOFF), "change": -1, "pickups": 0},
        {"time": F.when(midnight > F.col(PICKUP), midnight), "change": 1, "pickups": 0},
    ]
    deltas = (
        trips.filter(has_valid_duration())
        .select(explode_records(events))
        .filter(all_not_null("time"))
        .groupBy("time")
        .agg(*sum_columns("change", "pickups"))
        .withColumn("minute", time_bucket("time", MINUTE))
    )
    change_within_minute = F.sum("change").over(
        Window.partitionBy("minute").orderBy("time")
    )
    minute_peaks = (
        deltas.withColumn("level", change_within_minute)
        .groupBy(F.col("time").cast("date").alias("pickup_date"), "minute")
        .agg(
            *sum_columns("change", "pickups"),
            _first_peak(F.col("level"), F.col("time")),
        )
    )
    running_total = F.sum("change").over(
        Window.partitionBy("pickup_date").orderBy("minute")
    )
    return (
        minute_peaks.withColumn(
            "level", running_total - F.col("change") - F.col("peak.depth")
        )
        .groupBy("pickup_date")
        .agg(
            F.sum("pickups").alias("trips"),
            _first_peak(F.col("level"), F.col("peak.time")),
        )
        .filter(F.col("trips") > 0)
        .selectExpr(
            "pickup_date",
            "trips",
            "-peak.depth AS peak_trips",
            "peak.time AS peak_time",
        )
    )


def _first_peak(concurrency: Column, time: Column) -> Column:
    """Select the highest concurrency at a pickup, breaking ties by earliest time.

    Concurrency is negated so that the highest value sorts first.
    """
    sort_key = F.struct((-concurrency).alias("depth"), time.alias("time"))
    return F.min(F.when(F.col("pickups") > 0, sort_key)).alias("peak")


def waits_after_dropoff(trips: DataFrame, max_wait: int = HOUR) -> DataFrame:
    """Count dropoffs followed by a same-zone pickup, with the mean wait, by zone and dropoff hour.

    Time buckets are `max_wait` seconds long, so the next pickup within that limit is either in the
    dropoff's bucket or the first in the next one. Each bucket therefore needs only one extra row,
    holding the next bucket's first pickup.
    """

    def make_event(
        zone: str, bucket: Column, time: Column, pickup: Column, dropoffs: int
    ) -> dict:
        keys = {"zone": F.col(zone), "slot": bucket, "time": time}
        return {**keys, "pickup": pickup, "dropoffs": dropoffs}

    null_ts = F.lit(None).cast("timestamp_ntz")
    start, end = F.col(PICKUP), F.col(DROPOFF)
    events = [
        make_event(
            "dolocationid", time_bucket(end, max_wait), end, pickup=null_ts, dropoffs=1
        ),
        make_event(
            "pulocationid",
            time_bucket(start, max_wait),
            start,
            pickup=start,
            dropoffs=0,
        ),
        make_event(
            "pulocationid",
            time_bucket(start, max_wait) - 1,
            null_ts,
            pickup=start,
            dropoffs=0,
        ),
    ]
    desc_window = Window.partitionBy("zone", "slot").orderBy(F.desc_nulls_first("time"))
    next_pickup = F.min("pickup").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    waits = (
        trips.filter(is_valid())
        .select(explode_records(events))
        .filter(all_not_null("zone", "slot"))
        .groupBy("zone", "slot", "time")
        .agg(F.min("pickup").alias("pickup"), *sum_columns("dropoffs"))
        .withColumn("wait", fractional_seconds("time", next_pickup))
        .filter(F.col("dropoffs") > 0)
    )
    is_match = F.col("wait") <= max_wait
    dropoffs = F.col("dropoffs")
    match_count = sum_if(is_match, dropoffs)
    total_wait = sum_if(is_match, dropoffs * F.col("wait"))
    zone = F.col("zone").alias("dolocationid")
    hour = F.hour("time").alias("hour_of_day")
    return waits.groupBy(zone, hour).agg(
        *sum_columns("dropoffs"),
        match_count.alias("followed"),
        F.try_divide(total_wait, match_count).alias("mean_wait_seconds"),
    )


def sharing_potential(trips: DataFrame, max_gap_seconds: int = 5 * MINUTE) -> DataFrame:
    """Count trips starting within `max_gap_seconds` of another on the same route, by pickup zone.

    Pairs are counted without being enumerated: the number of earlier matches is the difference of
    two running totals. Timestamps near a bucket boundary are replicated to the adjacent bucket.
    """
    bucket_size = _SLOT_TO_REACH * max_gap_seconds
    time = F.col(PICKUP)
    max_gap = interval(max_gap_seconds)
    count = F.col("trips")
    buckets = F.sequence(
        time_bucket(time - max_gap, bucket_size),
        time_bucket(time + max_gap, bucket_size),
    )
    pickup_counts = (
        trips.filter(is_valid() & all_not_null(PICKUP, *ROUTE))
        .select(*TRIP_NATURAL_KEY)
        .distinct()
        .groupBy(*ROUTE, PICKUP)
        .agg(trip_count())
        .withColumn("slot", F.explode(buckets))
    )

    window = Window.partitionBy(*ROUTE, "slot").orderBy(PICKUP)
    expired_count = F.expr(
        f"sum(trips) OVER (PARTITION BY {', '.join(ROUTE)}, slot ORDER BY {PICKUP} "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{max_gap_seconds:d}.000001' SECOND PRECEDING)"
    )
    match_columns = {
        "partners_before": F.sum(count).over(window)
        - count
        - F.coalesce(expired_count, F.lit(0)),
        "partner_follows": F.lead(time).over(window) <= time + max_gap,
    }
    earlier_matches = F.col("partners_before")
    is_shareable = (count > 1) | (earlier_matches > 0) | F.col("partner_follows")
    return (
        pickup_counts.withColumns(match_columns)
        .filter(F.col("slot") == time_bucket(time, bucket_size))
        .groupBy("pulocationid")
        .agg(
            *sum_columns("trips"),
            sum_if(is_shareable, count).alias("shareable_trips"),
            F.sum(count * earlier_matches + F.shiftright(count * (count - 1), 1)).alias(
                "pairs"
            ),
        )
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily peak concurrent trips, a lower bound on the required fleet size."""
    return daily_peaks(extracts.bronze_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wait between a dropoff and the next pickup in the same zone."""
    return waits_after_dropoff(extracts.bronze_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that could have shared a cab with another trip on the same route."""
    return sharing_potential(extracts.bronze_trips(spark, data_dir))
