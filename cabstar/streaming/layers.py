"""Incrementally load the bronze and fact tables with exactly-once semantics."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstar.functions.times import timestamp_literal, utc_now
from cabstar.operators.trip_ids import (
    allocate_id_ranges,
    get_next_free_serials,
    offset_id_ranges,
    with_positions,
)
from cabstar.periods import Period, parse_period, get_periods
from cabstar.plans.gold import fact_rows
from cabstar.schemas import LANDING, PERIOD, Schema
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.landing import conform_landing_trips, has_valid_file_name
from cabstar.sources.storage import StoragePath
from cabstar.streaming.batches import (
    BatchId,
    BatchLog,
    append_once,
    checkpoint_folder,
    extract_bronze_stream,
    parquet_stream,
    start_stream,
)


def misnamed_file_rows_table(lake: Lake, schema: Schema = LANDING) -> BatchLog:
    """Return the quarantine table for raw rows from files with invalid names."""
    return BatchLog(lake.path("quarantine", "stray_landing_rows"), schema)


def start_bronze_stream(
    landing: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append incoming landing rows to bronze. One file's rows may span several batches."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        quarantined = batch_df.filter(~has_valid_file_name().eqNullSafe(True))
        misnamed_file_rows_table(lake, dict(batch_df.dtypes)).write(
            quarantined, batch_id
        )
        bronze = conform_landing_trips(batch_df).withColumn(
            "ingestion_timestamp", timestamp_literal(utc_now())
        )
        append_once(lake.bronze, bronze, batch_id)

    return start_stream(landing, checkpoint_folder(lake, "bronze"), write_batch, every)


def start_fact_stream(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append fact rows for incoming bronze files, which must not be rewritten afterwards.

    Each batch saves the next serial number for every month alongside the checkpoint, so the
    fact table is scanned for IDs only the first time the stream encounters a month.
    """
    checkpoint = checkpoint_folder(lake, "fact")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        serials_dir = checkpoint / "next_serials"
        serials = (
            _read_serials(serials_dir / str(batch_id.number - 1))
            if batch_id.number
            else {}
        )
        id_ranges = allocate_id_ranges(batch_df)
        if lake.fact.folders():
            new_months = [
                period for period in get_periods(id_ranges) if period not in serials
            ]
            serials |= (
                get_next_free_serials(lake.fact.read(), new_months)
                if new_months
                else {}
            )
        id_ranges = offset_id_ranges(id_ranges, serials)
        end_serial_rows = id_ranges.groupBy(*PERIOD).agg(F.max("end_serial")).collect()
        end_serials = {Period(year, month): end for year, month, end in end_serial_rows}
        _write_serials_if_absent(
            serials_dir / str(batch_id.number), serials | end_serials
        )
        append_once(
            lake.fact, fact_rows(batch_df, id_ranges), batch_id, end_serials.keys()
        )

    return start_stream(with_positions(bronze), checkpoint, write_batch, every)


def _read_serials(path: StoragePath) -> dict[Period, int]:
    return {
        parse_period(month): serial
        for month, serial in json.loads(path.read_text()).items()
    }


def _write_serials_if_absent(path: StoragePath, serials: dict[Period, int]) -> None:
    if not path.exists():
        path.create_text(
            json.dumps({str(period): serial for period, serial in serials.items()})
        )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing rows into an empty bronze table, and return it as stored."""
    lake = Lake.scratch(spark)
    landing = parquet_stream(
        spark, extracts.table_pattern(data_dir, "landing_trips"), LANDING
    )
    start_bronze_stream(landing, lake).awaitTermination()
    return lake.bronze.read().drop("ingestion_timestamp")


def stream_gold_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into an empty fact table, and return it as stored."""
    lake = Lake.scratch(spark)
    start_fact_stream(extract_bronze_stream(spark, data_dir), lake).awaitTermination()
    return lake.fact.read()
