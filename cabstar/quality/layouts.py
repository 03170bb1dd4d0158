"""Detect schema drift by comparing stored file schemas with the declared schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions.rows import explode_records
from cabstar.functions.trips import sum_columns
from cabstar.operators.joins import union_all
from cabstar.periods import period_number_column, period_text
from cabstar.schemas import PERIOD, Schema, ddl
from cabstar.session import run_concurrently, session_settings, create_small_dataframe
from cabstar.sources.landing import SPARK_ERRORS
from cabstar.sources.legacy_calendar import HYBRID_CALENDAR
from cabstar.sources.storage import StoragePath
from cabstar.sources.tables import MonthlyTable

# Spark's batch reader marks every column nullable. With these settings, the streaming reader
# preserves the stored nullability.
_SCHEMA_INFERENCE_SETTINGS = {
    "spark.sql.streaming.schemaInference": "true",
    "spark.sql.streaming.fileSource.schema.forceNullable": "false",
}


class StoredColumn(NamedTuple):
    """Comparison of a column's stored and declared definitions.

    The status is ``same``, ``retyped``, ``added`` (not declared) or ``missing`` (not stored).
    """

    column_name: str
    stored_type: str | None
    declared_type: str | None
    status: str
    nullable: bool

    def __str__(self) -> str:
        nullability = "nullable" if self.nullable else "not null"
        return f"{self.column_name}: {self.stored_type or '-'}, {nullability} ({self.status})"


Layout = tuple[StoredColumn, ...]

_MONTHLY_COLUMN_STATS: Schema = {
    "period": "int",
    **dict.fromkeys(StoredColumn._fields, "string"),
    "nullable": "boolean",
    "null_rows": "bigint",
}


def read_stored_layouts(
    paths: Sequence[StoragePath], declared: Schema
) -> dict[Layout, list[str]]:
    """Read all Parquet footers under `paths` and map each distinct layout to its URIs.

    A directory has one layout if its file schemas can be merged. Otherwise, each file is inspected
    separately.
    """

    def infer_layouts(path: StoragePath) -> list[tuple[Layout, str]]:
        try:
            schema = path.spark.readStream.parquet(path.uri, mergeSchema=True).schema
        except SPARK_ERRORS as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            return [entry for file in path.children() for entry in infer_layouts(file)]
        stored = [
            (field.name, field.dataType.simpleString(), field.nullable)
            for field in schema
        ]
        return [(_compare_schemas(stored, declared), path.uri)]

    uris_by_layout: dict[Layout, list[str]] = {}
    if paths:
        with session_settings(paths[0].spark, _SCHEMA_INFERENCE_SETTINGS):
            for path_layouts in run_concurrently(paths[0].spark, infer_layouts, paths):
                for layout, uri in path_layouts:
                    uris_by_layout.setdefault(layout, []).append(uri)
    return uris_by_layout


def stored_schema(table: MonthlyTable) -> DataFrame:
    """Summarize each `StoredColumn` of a table with the months it applies to and its null count."""
    declared = {
        name: dtype for name, dtype in table.schema.items() if name not in PERIOD
    }
    folders = [
        path for paths in table.folders().values() for path in paths if path.any_child()
    ]
    stats = [create_small_dataframe(table.spark, [], _MONTHLY_COLUMN_STATS)]
    for layout, uris in read_stored_layouts(folders, declared).items():
        types = {
            column.column_name: column.stored_type
            for column in layout
            if column.stored_type
        }
        reader = table.spark.read.options(basePath=table.path.uri, **HYBRID_CALENDAR)
        stats.append(
            _null_counts(reader.schema(ddl({**types, **PERIOD})).parquet(*uris), layout)
        )
    by_column = union_all(stats).groupBy(*StoredColumn._fields[:-1])
    return by_column.agg(
        F.max("nullable").alias("nullable"),
        F.count_distinct("period").cast("int").alias("months"),
        period_text(F.min("period")).alias("first_period"),
        period_text(F.max("period")).alias("last_period"),
        *sum_columns("null_rows"),
    )


def _compare_schemas(
    stored: Sequence[tuple[str, str, bool]], declared: Schema
) -> Layout:
    def compare_column(name: str, dtype: str, nullable: bool) -> StoredColumn:
        expected = declared.get(name.lower())
        status = (
            "added" if expected is None else "same" if expected == dtype else "retyped"
        )
        return StoredColumn(name, dtype, expected, status, nullable)

    stored_names = {name.lower() for name, *_ in stored}
    missing_names = (name for name in declared if name not in stored_names)
    missing = (
        StoredColumn(name, None, declared[name], "missing", True)
        for name in missing_names
    )
    return *(compare_column(*column) for column in stored), *missing


def _null_counts(df: DataFrame, layout: Layout) -> DataFrame:
    def build_stats(column: StoredColumn) -> dict[str, object]:
        value = F.col(f"`{column.column_name}`") if column.stored_type else F.lit(None)
        return {**column._asdict(), "null_rows": F.count_if(value.isNull())}

    return df.groupBy(period_number_column().alias("period")).agg(
        explode_records(map(build_stats, layout))
    )
