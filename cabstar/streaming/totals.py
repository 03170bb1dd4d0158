"""Streaming aggregates with no watermark, so every trip is counted however late it arrives.

State grows with the time range covered, by a few rows per hour, not with the number of trips.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstar.functions.numbers import finite_or_null, sum_if
from cabstar.functions.trips import (
    all_not_null,
    is_valid,
    pickup_date,
    revenue,
    trip_count,
)
from cabstar.operators.joins import broadcast_if_small, with_zone_attributes
from cabstar.schemas import PERIOD, PICKUP, Schema
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.tables import MonthlyTable
from cabstar.streaming.batches import extract_bronze_stream, start_upserts

HOURLY_DEMAND: Schema = {
    "borough": "string",
    "hour_start": "timestamp_ntz",
    "trips": "bigint",
    "revenue": "double",
    **PERIOD,
}

DAILY_TOTALS: Schema = {
    "pickup_date": "date",
    "vendorid": "bigint",
    "row_count": "bigint",
    "charged": "double",
    "refunded": "double",
    "last_ingested": "timestamp_ntz",
    **PERIOD,
}


def hourly_demand_table(lake: Lake) -> MonthlyTable:
    return MonthlyTable(lake.path("gold", "hourly_borough_demand"), HOURLY_DEMAND)


def daily_totals_table(lake: Lake) -> MonthlyTable:
    return MonthlyTable(lake.path("gold", "daily_vendor_totals"), DAILY_TOTALS)


def start_hourly_demand(
    bronze: DataFrame, zones: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly pickup counts and revenue per borough."""
    valid_trips = bronze.filter(is_valid() & all_not_null(PICKUP))
    hourly_demand = (
        with_zone_attributes(
            valid_trips, broadcast_if_small(zones), "pulocationid", borough="borough"
        )
        .groupBy("borough", F.window(PICKUP, "1 hour"))
        .agg(trip_count(), revenue())
        .select(
            "borough", F.col("window.start").alias("hour_start"), "trips", "revenue"
        )
    )
    return start_upserts(
        hourly_demand, lake, hourly_demand_table(lake), ["hour_start", "borough"], every
    )


def start_daily_totals(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain daily charges and refunds per vendor. Late trips count toward their pickup date."""
    total = finite_or_null("total_amount")
    daily_totals = bronze.groupBy(pickup_date(), "vendorid").agg(
        F.count("*").alias("row_count"),
        sum_if(total > 0, total).alias("charged"),
        sum_if(total < 0, -total).alias("refunded"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
    return start_upserts(
        daily_totals, lake, daily_totals_table(lake), ["pickup_date", "vendorid"], every
    )


def stream_hourly_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a table of hourly pickups and revenue per borough, and return it."""
    lake = Lake.scratch(spark)
    zones = extracts.zones(spark, data_dir)
    start_hourly_demand(
        extract_bronze_stream(spark, data_dir), zones, lake
    ).awaitTermination()
    return hourly_demand_table(lake).read().drop(*PERIOD)


def stream_daily_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a table of each vendor's daily charges and refunds, and return it."""
    lake = Lake.scratch(spark)
    start_daily_totals(extract_bronze_stream(spark, data_dir), lake).awaitTermination()
    return daily_totals_table(lake).read().drop(*PERIOD)
