"""Surrogate keys for trips.

Each month has its own block of ids: ``period number * 2**46 + serial``. Months can therefore be
built in any order, or rebuilt, without id collisions.

A bronze row's serial is derived from its original file position. Jobs that move rows to other
files also persist their serials, so a trip's id is stable for as long as it is in bronze.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstar.operators.joins import lookup_join
from cabstar.periods import Period, period_lookup, period_number_column
from cabstar.session import materialize

SERIAL_BITS = 46
BLOCK_SIZE = 1 << SERIAL_BITS
SERIAL = "trip_serial"
POSITION = {"stored_file": "string", "stored_row": "bigint", SERIAL: "bigint"}

# Fits the id ranges of a million files, since the alternative is to shuffle all their trips.
_RANGES_BROADCAST_BYTES = 256 << 20

_RANKING_BUCKETS = 1 << 16


def with_positions(scan: DataFrame) -> DataFrame:
    """Add each row's file path, row index and stored serial (or null) to a Parquet scan."""
    missing_columns = (
        [] if SERIAL in scan.columns else [f"CAST(NULL AS bigint) AS {SERIAL}"]
    )
    return scan.selectExpr(
        "*",
        "_metadata.file_path AS stored_file",
        "_metadata.row_index AS stored_row",
        *missing_columns,
    )


def allocate_id_ranges(positioned_df: DataFrame) -> DataFrame:
    """Allocate a serial range to each file without stored serials, in file path order.

    Ranges start above the month's highest stored serial. The result has one row per file, so it
    also shows which months exist. No trip data columns are read.
    """
    unassigned_row = F.when(F.col(SERIAL).isNull(), F.col("stored_row"))
    file_stats = positioned_df.groupBy("year", "month", "stored_file").agg(
        F.min(unassigned_row).alias("first_row"),
        (F.max(unassigned_row) + 1).alias("end_row"),
        (F.max(SERIAL) + 1).alias("end_stored"),
    )
    month_window = Window.partitionBy("year", "month")
    allocated_count = F.sum(F.col("end_row") - F.col("first_row")).over(
        month_window.orderBy("stored_file")
    )
    bounds = {
        "first_serial": F.lit(0),
        "end_serial": F.max("end_stored").over(month_window) + allocated_count,
    }
    return materialize(
        file_stats.fillna(0, ["first_row", "end_row", "end_stored"]).withColumns(bounds)
    )


def offset_id_ranges(
    ranges: DataFrame, first_serials: Mapping[Period, int]
) -> DataFrame:
    """Offset the id ranges of the given months by their starting serials."""
    offset = period_lookup(first_serials)
    end_serial = _require_below(offset + F.col("end_serial"), BLOCK_SIZE + 1)
    return ranges.withColumns({"first_serial": offset, "end_serial": end_serial})


def with_serials(
    positioned_df: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Replace the position columns with each row's stored serial, or one from its file's range.

    The trips are not shuffled or sorted, so duplicates and hot keys add no cost. Serials depend
    only on the stored files, not on input splits, task retries or downstream filters.
    """
    ranges = allocate_id_ranges(positioned_df) if ranges is None else ranges
    join_keys = ["year", "month", "stored_file"]
    joined_df = lookup_join(
        positioned_df, ranges, join_keys, max_bytes=_RANGES_BROADCAST_BYTES
    )
    positional_serial = F.col("end_serial") - F.col("end_row") + F.col("stored_row")
    serial = F.coalesce(F.col("first_serial") + F.col(SERIAL), positional_serial)
    data_columns = [
        f"`{name}`" for name in positioned_df.columns if name not in POSITION
    ]
    return joined_df.select(*data_columns, serial.alias(SERIAL))


def with_trip_ids(
    positioned_df: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Replace the position columns with a ``trip_id``; see `with_serials`."""
    numbered_df = with_serials(positioned_df, ranges)
    return numbered_df.select(_trip_id(F.col(SERIAL)).alias("trip_id"), "*").drop(
        SERIAL
    )


def get_next_free_serials(
    fact: DataFrame, periods: Sequence[Period]
) -> dict[Period, int]:
    """Return the highest serial plus one for each given period whose block has ids in `fact`."""
    if not periods:
        return {}
    min_id = min(periods).number * BLOCK_SIZE
    max_id = (max(periods).number + 1) * BLOCK_SIZE - 1
    next_serials = (
        fact.filter(F.col("trip_id").between(min_id, max_id))
        .groupBy(id_block().alias("block"))
        .agg(F.max("trip_id") % BLOCK_SIZE + 1)
        .filter(F.col("block").isin([period.number for period in periods]))
    )
    return {
        Period.from_number(block): serial for block, serial in next_serials.collect()
    }


def id_block() -> Column:
    """Return the period number of the block that contains a row's ``trip_id``."""
    return F.shiftright("trip_id", SERIAL_BITS)


def reassign_trip_ids(fact: DataFrame) -> DataFrame:
    """Remap ids that are unique only within their month into that month's id block.

    The original id is kept as ``old_trip_id``. Nearly all ids fit in the lower half of the block
    and become the serial without a shuffle. The rest are assigned to the upper half by their rank
    within a hash bucket. In both cases, a new id depends only on the ids of the same month.
    """
    fact = fact.withColumnRenamed("trip_id", "old_trip_id")
    old_id = F.col("old_trip_id")
    half_block = BLOCK_SIZE // 2
    in_range_df = fact.filter(old_id.between(0, half_block - 1)).withColumn(
        "trip_id", _trip_id(old_id)
    )

    bucket_keys = ["year", "month", "bucket"]
    bucket_size = half_block // _RANKING_BUCKETS
    rank = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(old_id)) - 1
    serial = (
        half_block + F.col("bucket") * bucket_size + _require_below(rank, bucket_size)
    )
    out_of_range_df = (
        fact.filter(old_id.isNull() | (old_id < 0) | (old_id >= half_block))
        .withColumn("bucket", F.pmod(F.xxhash64(old_id), F.lit(_RANKING_BUCKETS)))
        .repartitionByRange(*bucket_keys)
        .withColumn("trip_id", _trip_id(serial))
        .drop("bucket")
    )
    return in_range_df.unionByName(out_of_range_df)


def _trip_id(serial: Column) -> Column:
    return period_number_column().cast("bigint") * BLOCK_SIZE + serial


def _require_below(value: Column, limit: int) -> Column:
    return F.when(value < limit, value).otherwise(
        F.raise_error("a month ran out of trip ids")
    )
