"""Distributed ranks and prefix sums over a global sort order."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_small
from cabstar.schemas import Schema, ddl
from cabstar.session import materialize


def with_prefix_sum(
    df: DataFrame,
    group: Column,
    order_by: Sequence[Column | str],
    weight: Column | None = None,
) -> tuple[DataFrame, Counter]:
    """Add ``before``, the exclusive prefix sum of `weight` (default 1 per row) within each group.

    Also returns each group's total. Groups must be low-cardinality integers. Rows are
    range-partitioned and sorted, and only one subtotal per partition and group is collected to the
    driver. `order_by` must have no ties, which also lets a skewed value span multiple partitions.
    """
    weighted = df.withColumns(
        {"group": group, "step": F.lit(1) if weight is None else weight}
    )
    ordered = weighted.repartitionByRange("group", *order_by).sortWithinPartitions(
        "group", *order_by
    )
    index_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(ordered.withColumns(index_cols))

    segment_keys = ["range", "group"]
    totals = Counter()
    offset_rows = []
    segments = (
        indexed.groupBy(*segment_keys).agg(F.min("place"), F.sum("step")).collect()
    )
    for partition_id, group_id, first_row_id, subtotal in sorted(segments):
        offset_rows.append((partition_id, group_id, first_row_id, totals[group_id]))
        totals[group_id] += subtotal
    schema = {
        "range": "int",
        "group": "int",
        "first_place": "bigint",
        "before": "bigint",
    }
    offsets = broadcast_if_small(literal_table(df.sparkSession, offset_rows, schema))

    if weight is None:
        local_sum = F.col("place") - F.col("first_place")
    else:
        local_sum = F.sum("step").over(
            Window.partitionBy(*segment_keys).orderBy("place")
        ) - F.col("step")
    prefix_sum = (F.col("before") + local_sum).alias("before")
    return indexed.join(offsets, segment_keys).select(*df.columns, prefix_sum), totals


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], schema: Schema
) -> DataFrame:
    """Build a DataFrame of driver-side counts for the next pass, as one literal in the plan."""
    records = F.lit(json.dumps([dict(zip(schema, row)) for row in rows]))
    parsed = F.from_json(records, f"array<struct<{ddl(schema)}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
