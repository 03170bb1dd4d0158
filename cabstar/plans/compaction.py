"""Compact monthly partitions that have many small files or inconsistent directory names."""

import logging
import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.errors import JobError
from cabstar.functions.trips import control_totals, sum_columns
from cabstar.operators.placement import MOST_ROWS_PER_TASK
from cabstar.operators.trip_ids import allocate_id_ranges, with_positions, with_serials
from cabstar.periods import Period, in_periods, count_rows_by_period
from cabstar.schemas import PERIOD
from cabstar.session import run_concurrently
from cabstar.sources.legacy_calendar import HYBRID_CALENDAR
from cabstar.sources.tables import MonthlyTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

_STAGING = "compacted"


def compact(table: MonthlyTable, target_bytes: int = TARGET_FILE_BYTES) -> list[Period]:
    """Compact each month into one zero-padded directory of files near the target size.

    Partitions that are already compact are skipped. The rest are rewritten to a staging table and
    swapped in only after their row counts are validated. The old directories move to ``_retired``,
    where an operator can restore or delete them. Trip IDs are preserved. Concurrent writes are not
    safe, and partitions already read by a stream are rejected. Returns the rewritten periods.
    """
    _recover_interrupted_swaps(table)
    partition_dirs = table.folders()
    if not partition_dirs:
        return []
    expected_row_counts: dict[Period, int] = {}
    target_file_counts: dict[Period, int] = {}
    for year, month, row_count, file_count, size_bytes in _month_sizes(table).collect():
        period = Period(year, month)
        # Duplicate rows compress very well, so file size alone does not bound the work per task.
        target_file_count = min(
            file_count,
            math.ceil(max(size_bytes / target_bytes, row_count / MOST_ROWS_PER_TASK)),
        )
        if file_count > target_file_count or partition_dirs[period] != [
            table.path / period.folder
        ]:
            expected_row_counts[period], target_file_counts[period] = (
                row_count,
                target_file_count,
            )
    if not target_file_counts:
        return []

    table.require_unstreamed(target_file_counts)
    staging_table = table.side_table(_STAGING, uuid.uuid4().hex)
    id_ranges = (
        allocate_id_ranges(table.read(target_file_counts, positions=True))
        if table.keeps_serials
        else None
    )

    def rewrite_partition(period: Period) -> None:
        """Coalesce the partition's files without a shuffle, preserving their stored schema."""
        reader = table.spark.read.options(mergeSchema=True, **HYBRID_CALENDAR)
        df = reader.parquet(*(directory.uri for directory in partition_dirs[period]))
        if id_ranges is not None:
            partition_columns = {
                name: F.lit(value) for name, value in period._asdict().items()
            }
            df_with_positions = with_positions(df).withColumns(partition_columns)
            df = with_serials(
                df_with_positions, id_ranges.filter(in_periods([period]))
            ).drop(*PERIOD)
        df.coalesce(target_file_counts[period]).write.parquet(
            (staging_table.path / period.folder).uri
        )

    largest_first = sorted(
        expected_row_counts, key=expected_row_counts.get, reverse=True
    )
    run_concurrently(table.spark, rewrite_partition, largest_first)
    if count_rows_by_period(staging_table.read()) != expected_row_counts:
        raise JobError(
            f"the rewritten months in {staging_table.path} have other row counts"
        )

    for period in sorted(target_file_counts):
        (staging_table.path / "_swapping" / str(period)).create_text("")
        _swap_partition(table, staging_table, period)
        log.info("%s: compacted into %d files", period, target_file_counts[period])
    return sorted(target_file_counts)


def folder_report(table: MonthlyTable) -> DataFrame:
    """Return the row count, total amount and file count per physical partition directory."""
    partition_dir = F.regexp_extract(
        "stored_file", r"(year=[0-9]+/month=[0-9]+)/[^/]+\z", 1
    )
    file_totals = (
        table.read(positions=True).groupBy("stored_file").agg(*control_totals())
    )
    return file_totals.groupBy(partition_dir.alias("folder")).agg(
        *sum_columns("row_count", "total_amount_sum"),
        F.count("*").cast("int").alias("data_files"),
    )


def _month_sizes(table: MonthlyTable) -> DataFrame:
    file_stats = (
        table.read()
        .groupBy(*PERIOD, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return file_stats.groupBy(*PERIOD).agg(
        F.sum("count"), F.count("*"), F.sum("file_size")
    )


def _swap_partition(
    table: MonthlyTable, staging_table: MonthlyTable, period: Period
) -> None:
    for directory in table.folders([period]).get(period, []):
        table.retire(directory, run=staging_table.path.name)
    (staging_table.path / period.folder).move_to(table.path / period.folder)


def _recover_interrupted_swaps(table: MonthlyTable) -> None:
    """Complete interrupted swaps, which leave part of a partition invisible to readers."""
    for run_dir in (table.path / f"_{_STAGING}").children():
        staging_table = table.side_table(_STAGING, run_dir.name)
        for period in staging_table.folders():
            if (run_dir / "_swapping" / str(period)).exists():
                log.warning("%s: finishing the swap of a stopped compaction", period)
                _swap_partition(table, staging_table, period)
