"""Sessionize each zone's pickups into spells of continuous activity.

A session window would shuffle all of a busy zone's trips to one task, and without a watermark it
would have to emit every spell after every batch. However, pickups in a tumbling window (slot) as
long as the maximum gap always belong to the same spell. The stream therefore aggregates by zone
and slot, a late trip updates one row, and spells are built by merging the slots, of which there
are at most 96 per zone and day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstar.functions.times import MINUTE, elapsed, interval
from cabstar.functions.trips import (
    all_not_null,
    is_valid,
    revenue,
    sum_columns,
    trip_count,
)
from cabstar.schemas import PERIOD, PICKUP, Schema
from cabstar.sources.lake import Lake
from cabstar.sources.tables import MonthlyTable
from cabstar.streaming.batches import extract_bronze_stream, start_upserts

MAX_GAP_SECONDS = 15 * MINUTE

PICKUP_SLOTS: Schema = {
    "pulocationid": "int",
    "slot_start": "timestamp_ntz",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "trips": "bigint",
    "revenue": "double",
    **PERIOD,
}


def pickup_slots_table(lake: Lake) -> MonthlyTable:
    return MonthlyTable(lake.path("gold", "zone_pickup_slots"), PICKUP_SLOTS)


def start_spell_tracking(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the first and last pickup time, trip count and revenue per zone and slot."""
    slots = (
        bronze.filter(is_valid() & all_not_null(PICKUP, "pulocationid"))
        .groupBy("pulocationid", F.window(PICKUP, f"{MAX_GAP_SECONDS} seconds"))
        .agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            trip_count(),
            revenue(),
        )
        .withColumn("slot_start", F.col("window.start"))
        .drop("window")
    )
    keys = ["slot_start", "pulocationid"]
    return start_upserts(
        slots, lake, pickup_slots_table(lake), keys, every, state_on_disk=True
    )


def current_spells(lake: Lake) -> DataFrame:
    """Return the spells as of the stream's latest batch."""
    zone_window = Window.partitionBy("pulocationid").orderBy("slot_start")
    gap = elapsed(F.lag("last_pickup").over(zone_window), "first_pickup")
    return (
        pickup_slots_table(lake)
        .read()
        .withColumn("starts_anew", gap > interval(MAX_GAP_SECONDS))
        .withColumn("spell", F.count_if("starts_anew").over(zone_window))
        .groupBy("pulocationid", "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            *sum_columns("trips", "revenue"),
        )
        .drop("spell")
    )


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze, and return each zone's runs of pickups with no gap over 15 minutes."""
    lake = Lake.scratch(spark)
    start_spell_tracking(
        extract_bronze_stream(spark, data_dir), lake
    ).awaitTermination()
    return current_spells(lake)
