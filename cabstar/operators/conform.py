"""Conform a source table to a declared schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.times import instant_as_utc
from cabstar.schemas import Schema


def columns_by_lower_name(df: DataFrame) -> dict[str, tuple[str, str]]:
    """Map each lowercased column name to its original name and data type."""
    return {name.lower(): (name, dtype) for name, dtype in df.dtypes}


def conform_to_schema(
    df: DataFrame, schema: Schema, extra_columns: Iterable[Column | str] = ()
) -> DataFrame:
    """Select and cast the schema's columns, followed by `extra_columns`.

    Names are matched case-insensitively. Missing columns and values that cannot be cast become
    null. Casts to integer types truncate toward zero.
    """
    source_columns = columns_by_lower_name(df)

    def cast_column(name: str, target_type: str) -> Column:
        if name not in source_columns:
            return F.expr(f"CAST(NULL AS {target_type}) AS `{name}`")
        source, source_type = source_columns[name]
        if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
            return instant_as_utc(F.col(source)).alias(name)
        value = (
            f"`{source}`"
            if source_type == target_type
            else f"TRY_CAST(`{source}` AS {target_type})"
        )
        return F.expr(f"{value} AS `{name}`")

    return df.select(
        *(cast_column(name, dtype) for name, dtype in schema.items()), *extra_columns
    )
