"""Exact ranks and percentiles for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BUCKETS_PER_LOG_UNIT = 16


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], order: str, band: Column | None
) -> DataFrame:
    """Add per-group cumulative counts to a histogram whose counts are in ``copies``.

    Adds ``rows_before``, the sum of the preceding counts, and ``group_rows``, the group's total.
    `band` splits a group into buckets and must be non-decreasing in `order`. Each task then sorts
    one bucket, and only the bucket totals are combined in a single partition. Pass None only if
    the number of distinct values per group is bounded.
    """
    row_count = F.col("copies")
    if band is None:
        rows_before = F.sum(row_count).over(_cumulative_window(keys, order)) - row_count
        total = F.sum(row_count).over(Window.partitionBy(*keys))
        return histogram.withColumns({"rows_before": rows_before, "group_rows": total})

    # Prepend an offset row to each bucket, holding the total count of all preceding buckets.
    bucketed_df = histogram.withColumn("band", band)
    bucket_keys = ["band", *keys]
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(
        F.sum(row_count).alias("copies")
    )
    offset_rows = with_cumulative_counts(bucket_totals, keys, "band", band=None).select(
        *bucket_keys,
        F.col("rows_before").alias("copies"),
        F.col("group_rows").alias("lead_total"),
    )
    window = _cumulative_window(bucket_keys, "is_original", order)
    rows_before = F.sum(row_count).over(window) - row_count
    total = F.max("lead_total").over(window)
    return (
        bucketed_df.unionByName(offset_rows, allowMissingColumns=True)
        .withColumn("is_original", F.col("lead_total").isNull())
        .withColumns({"rows_before": rows_before, "group_rows": total})
        .filter("is_original")
        .drop("band", "lead_total", "is_original")
    )


def _cumulative_window(partition_by: Sequence[str], *order: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def magnitude_bucket(column: str) -> Column:
    """Return a log-scale bucket about 6% wide. Finite doubles span fewer than 23,000 buckets."""
    return F.floor(F.signum(column) * F.log1p(F.abs(column)) * _BUCKETS_PER_LOG_UNIT)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    band: Column | None,
    weight: str | None = None,
) -> DataFrame:
    """Return ``group_rows`` and the exact nearest-rank percentiles for each group.

    Equal values are counted before the shuffle, and no aggregate buffers a group's values as
    Spark's own exact ``percentile`` does. See `with_cumulative_counts` for `band`. `weight` names
    a column holding the number of observations that each row represents.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    histogram = df.groupBy(*keys, value_column).agg(row_count.alias("copies"))
    cumulative_df = with_cumulative_counts(histogram, keys, value_column, band)
    scaled_rank = 100 * (F.col("rows_before") + F.col("copies"))
    return cumulative_df.groupBy(*keys).agg(
        F.max("group_rows").alias("group_rows"),
        *(
            F.min(
                F.when(
                    scaled_rank >= percentile * F.col("group_rows"), F.col(value_column)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
