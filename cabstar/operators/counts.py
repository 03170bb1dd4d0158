"""Row counts by value and by table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.operators.joins import union_all


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the ``row_count`` for each combination of the keys. Nulls form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, with 0 for empty tables."""
    return union_all(
        count_by(df).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    )
