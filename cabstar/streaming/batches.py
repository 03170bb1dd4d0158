"""File stream sources and idempotent micro-batch sinks.

On restart, Spark replays the last uncommitted batch with the same input and batch number. The
sinks for monthly tables first stage the batch's full output under that number, so that a
replay completes the original write instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstar.operators.joins import upsert_by_key
from cabstar.operators.placement import rebalance_if_many_months
from cabstar.periods import Period, month_number, period_columns, get_periods
from cabstar.schemas import BRONZE, PERIOD, Schema, ddl
from cabstar.session import (
    run_concurrently,
    materialize,
    session_settings,
    create_small_dataframe,
)
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.storage import StoragePath
from cabstar.sources.tables import MonthlyTable, UnpartitionedTable

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition has its own off-heap write buffer, and an executor may host dozens.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

# A cluster that is still scaling up reports few cores.
_MIN_STATE_PARTITIONS = 8


class StateStoreConfig(NamedTuple):
    """State store settings for a stream. Set `on_disk` if the state outgrows executor memory.

    The partition count is fixed when the stream first starts. Each partition adds a commit to
    every batch, and adaptive execution does not coalesce them, so the session's shuffle partition
    count for batch jobs is rarely suitable.
    """

    partitions: int
    on_disk: bool = False

    @classmethod
    def per_core(cls, spark: SparkSession, on_disk: bool = False) -> StateStoreConfig:
        return cls(
            max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS), on_disk
        )

    def settings(self) -> dict[str, str]:
        provider_settings = _ROCKSDB_STATE_SETTINGS if self.on_disk else {}
        return {
            "spark.sql.shuffle.partitions": str(self.partitions),
            **provider_settings,
        }


class BatchId(NamedTuple):
    """Identifies a micro-batch. A new checkpoint resets `number` and gets a new `stream` ID."""

    stream: str
    number: int


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one directory per batch. A replay overwrites its own directory."""

    path: StoragePath
    schema: Schema

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        batch_dir = self.path / f"stream={batch_id.stream}" / f"batch={batch_id.number}"
        UnpartitionedTable(batch_dir, self.schema).replace(df)

    def read(self) -> DataFrame:
        if not self.path.exists():
            return create_small_dataframe(self.path.spark, [], self.schema)
        return (
            UnpartitionedTable(self.path, self.schema).read().selectExpr(*self.schema)
        )


def parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, using an explicit schema."""
    reader = spark.readStream.schema(ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def extract_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(
        spark, extracts.table_pattern(data_dir, "bronze_trips"), BRONZE
    )


def checkpoint_folder(lake: Lake, name: str) -> StoragePath:
    return lake.checkpoints / name


def start_stream(
    df: DataFrame,
    checkpoint: StoragePath,
    write_batch: Callable[[DataFrame, BatchId], None],
    every: str | None = None,
    state_config: StateStoreConfig | None = None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to `write_batch`, resuming from the checkpoint.

    The stream stops after processing all available data, unless `every` sets a trigger interval
    such as ``5 minutes``.
    """

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, BatchId(query_id, batch_number))

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.uri)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(on_batch)
    )
    with session_settings(
        df.sparkSession, state_config.settings() if state_config else {}
    ):
        return writer.start()


def start_upserts(
    totals: DataFrame,
    lake: Lake,
    table: MonthlyTable,
    keys: Sequence[str],
    every: str | None,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a table.

    The first key must be a timestamp or date, and determines the month partition. Rows where it
    is null are written to January of year 0.
    """
    with_period = totals.withColumns(
        period_columns(F.coalesce(month_number(keys[0]), F.lit(0)))
    )

    def write_batch(updates: DataFrame, batch_id: BatchId) -> None:
        upsert(table, updates, keys, batch_id)

    state_config = StateStoreConfig.per_core(lake.spark, state_on_disk)
    return start_stream(
        with_period,
        checkpoint_folder(lake, table.path.name),
        write_batch,
        every,
        state_config,
    )


def append_once(
    table: MonthlyTable,
    df: DataFrame,
    batch_id: BatchId,
    periods: Collection[Period] | None = None,
) -> None:
    """Idempotently append a batch to the month partitions. Passing `periods` can save a scan.

    Spark's built-in file sink would tie the table to a metadata log that batch jobs are unaware
    of. This writes plain directories, which they can still read, overwrite and compact.
    """
    staging = _stage_batch(
        table, batch_id, lambda: rebalance_if_many_months(df, periods)
    )
    targets = {
        file: table.path / period.folder / file.name
        for period in _move_new_partitions(staging, table)
        for file in (staging.path / period.folder).children()
    }
    run_concurrently(table.spark, lambda file: file.move_to(targets[file]), targets)


def upsert(
    table: MonthlyTable, updates: DataFrame, keys: Sequence[str], batch_id: BatchId
) -> None:
    """Upsert a batch by key, rewriting only the affected month partitions."""
    updates = materialize(updates)

    def merge_updates() -> DataFrame:
        merged = updates
        if table.folders():
            merged = upsert_by_key(table.read(get_periods(updates)), updates, keys)
        return merged.repartitionByRange(*PERIOD, *keys)

    staging = _stage_batch(table, batch_id, merge_updates)
    if _move_new_partitions(staging, table):
        table.replace_months(staging.read())


def _stage_batch(
    table: MonthlyTable, batch_id: BatchId, build_df: Callable[[], DataFrame]
) -> MonthlyTable:
    staging = table.side_table("latest_batch", batch_id.stream)
    success_marker = staging.path / f"_batch-{batch_id.number}"
    if not success_marker.exists():
        staging.replace_all(build_df())
        success_marker.create_text("")
    return staging


def _move_new_partitions(staging: MonthlyTable, table: MonthlyTable) -> list[Period]:
    """Move staged partitions that the table lacks into it, and return the months still staged."""
    existing = table.folders(staging.folders())
    for period in staging.folders().keys() - existing.keys():
        (staging.path / period.folder).move_to(table.path / period.folder)
    return list(existing)
