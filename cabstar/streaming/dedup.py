"""Deduplicate a stream of trips, no matter how late a duplicate arrives."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstar.functions.rows import fingerprint
from cabstar.schemas import TRIP
from cabstar.session import limit_task_size
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.streaming.batches import (
    BatchId,
    BatchLog,
    StateStoreConfig,
    checkpoint_folder,
    extract_bronze_stream,
    start_stream,
)

# With a backlog, one batch can contain all of a partition's digests. Its task then uses ~400 MB.
TRIPS_PER_PARTITION = 1_000_000

# Column name and hash seed for each half of a trip's 128-bit digest.
_DIGEST = {"digest_high": 1, "digest_low": 2}


def first_seen_trips_table(lake: Lake) -> BatchLog:
    return BatchLog(lake.path("silver", "first_seen_trips"), TRIP)


def start_dedup(
    bronze: DataFrame,
    lake: Lake,
    every: str | None = None,
    expected_trips: int | None = None,
) -> StreamingQuery:
    """Append each distinct trip once, in the batch where it first appears.

    A streaming ``dropDuplicates`` shuffles every duplicate to one task. An aggregate does not, so
    the state tracks the first and last batch timestamp of each trip, and a trip is new while they
    are equal. The trip rows bypass the state store, which is keyed only by a 128-bit digest. The
    probability of a collision among a trillion trips is about 1e-15.

    To catch arbitrarily late duplicates, state is never evicted and is kept on disk. It is
    partitioned for `expected_trips` over the stream's lifetime, defaulting to the session's shuffle
    partition count. Trip rows are much wider, so their shuffle is sized per batch instead. File
    splits follow the current session setting, so await the stream inside `limit_task_size`.
    """
    digest_cols = [
        fingerprint(TRIP, seed).alias(name) for name, seed in _DIGEST.items()
    ]
    # Use one struct, because a batch stalls if the union has to pad every trip column with nulls.
    trips = bronze.select(*digest_cols, F.struct(*TRIP).alias("trip"))
    first_seen_flags = (
        trips.withColumn("batch_time", F.current_timestamp())
        .groupBy(*_DIGEST)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        agg_exprs = (
            F.first(name, ignorenulls=True).alias(name) for name in ("trip", "is_new")
        )
        new_trips = batch_df.groupBy(*_DIGEST).agg(*agg_exprs).filter("is_new")
        # A count would compute the batch twice. Its partition count is a good enough size estimate.
        with limit_task_size(
            batch_df.sparkSession, splits=batch_df.rdd.getNumPartitions()
        ):
            first_seen_trips_table(lake).write(new_trips.select("trip.*"), batch_id)

    state_config = StateStoreConfig(
        _state_partitions(lake.spark, expected_trips), on_disk=True
    )
    trips_and_flags = trips.unionByName(first_seen_flags, allowMissingColumns=True)
    return start_stream(
        trips_and_flags,
        checkpoint_folder(lake, "dedup"),
        write_batch,
        every,
        state_config,
    )


def _state_partitions(spark: SparkSession, expected_trips: int | None) -> int:
    if expected_trips is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        StateStoreConfig.per_core(spark).partitions,
        math.ceil(expected_trips / TRIPS_PER_PARTITION),
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a table of deduplicated trips, and return it."""
    lake = Lake.scratch(spark)
    bronze = extract_bronze_stream(spark, data_dir)
    expected_trips = extracts.bronze_trips(spark, data_dir).count()
    with limit_task_size(spark):
        start_dedup(bronze, lake, expected_trips=expected_trips).awaitTermination()
    return first_seen_trips_table(lake).read()
