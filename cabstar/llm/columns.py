"""Column helpers that let operators handle arbitrary extra columns and duplicate rows."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a non-null key that distinguishes documents even with null or duplicate ``doc_id``."""
    return F.concat_ws(":", "doc_id", F.xxhash64(text_or_empty(), *extra_cols))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps, which Spark cannot hash."""
    hashable_cols = (
        df[index] for index, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    )
    return F.xxhash64(F.struct(*hashable_cols))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def nest_with_row_id(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and assign a unique ``row_id``, even to duplicates.

    The ids depend on partitioning and row order, so materialize the result before reusing it.
    """
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    row_id = F.monotonically_increasing_id().alias("row_id")
    return df.select(F.struct("*").alias("row"), row_id, *aliased_cols)


def unnest_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append `extra_cols`, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *extra_cols)
