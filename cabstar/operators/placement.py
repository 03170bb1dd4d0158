"""Repartition rows by month to keep each task from writing a file to every month partition."""

import math
from collections.abc import Collection, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.periods import Period, period_lookup
from cabstar.schemas import PERIOD
from cabstar.session import limit_task_size

# Bounds on the rows written per task, giving files of a few megabytes up to about 128 MB.
MIN_ROWS_PER_TASK = 100_000
MOST_ROWS_PER_TASK = 4_000_000

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file buffers its pages and dictionaries in memory, so limit the number per task.
_OPEN_FILES_PER_TASK = 32

# Spark streams shuffle writes up to this many partitions. Above that, it buffers a task's rows.
_STREAMED_PARTITIONS = 200


def open_files_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(OPEN_FILES_SETTING)) or _OPEN_FILES_PER_TASK


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month when row counts are unknown. Unlike repartition, splits large months."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", min(num_partitions, _STREAMED_PARTITIONS), *PERIOD)


def rebalance_if_many_months(
    df: DataFrame, periods: Collection[Period] | None = None
) -> DataFrame:
    """Rebalance a scan only if the number of months in any task reaches the open file limit.

    Such a task sorts its entire input, which is at least one row group, however large. The check
    scans the period columns, unless `periods` already shows that there are few enough months.
    """
    max_open_files = open_files_per_task(df.sparkSession)
    if periods is not None and len(periods) < max_open_files:
        return df
    task_months = df.select(F.spark_partition_id().alias("task"), *PERIOD).distinct()
    with limit_task_size(df.sparkSession):
        is_below_limit = (
            task_months.groupBy("task")
            .count()
            .filter(F.col("count") >= max_open_files)
            .isEmpty()
        )
    return df if is_below_limit else rebalance_by_month(df)


def repartition_by_month_size(
    df: DataFrame, row_counts: Mapping[Period, int], by: Column
) -> DataFrame:
    """Allocate partitions to each month by expected row count, distributing rows by the hash `by`.

    A month with a third of the rows gets a third of the cluster, and every task writes one file.
    """
    rows_per_core = (
        sum(row_counts.values()) / df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_task = min(max(rows_per_core, MIN_ROWS_PER_TASK), MOST_ROWS_PER_TASK)
    partition_counts = {
        period: math.ceil(count / rows_per_task) for period, count in row_counts.items()
    }
    offsets = dict(
        zip(partition_counts, accumulate(partition_counts.values(), initial=0))
    )
    partition_id = period_lookup(offsets) + F.pmod(
        by, F.greatest(period_lookup(partition_counts), F.lit(1))
    )
    return df.repartitionById(
        max(sum(partition_counts.values()), 1), partition_id.cast("int")
    )
