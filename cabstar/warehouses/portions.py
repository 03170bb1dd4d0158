"""Materialize a load once and split it into chunks for the database to commit."""

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions.rows import fingerprint
from cabstar.periods import Period
from cabstar.schemas import PERIOD
from cabstar.session import create_work_folder
from cabstar.warehouses.base import Load, OverwriteScope, SqlTable

# Distinguishes duplicates caused by task retries from duplicates in the source data.
ROW_NUMBER = "staged_row"


class LoadChunk(NamedTuple):
    """One month of a load, or the whole load if `period` is None. Rows include `ROW_NUMBER`.

    `later` lists the months that the same load overwrites after this one.
    """

    table: SqlTable
    replaces: OverwriteScope
    period: Period | None
    rows: DataFrame
    count: int
    checksum: int
    later: Sequence[Period] = ()

    @property
    def name(self) -> str:
        return "/".join(map(str, (self.table.name, *(self.period or ()))))

    @property
    def goes_by_key(self) -> bool:
        """Whether rows are upserted by key, which preserves referential integrity."""
        return (
            bool(self.table.key)
            and not self.period
            and self.replaces is not OverwriteScope.NOTHING
        )


def split_load(load: Load, overwritten: Sequence[Period]) -> list[LoadChunk]:
    """Materialize the load in the shared work folder and split it into chunks.

    Every `overwritten` month gets a chunk, even if empty. Null years and months sort last.
    """
    table, spark = load.table, load.rows.sparkSession
    # A key may move to another month, so an upsert cannot be partitioned by month.
    partition_cols = (
        list(PERIOD)
        if table.is_monthly and load.replaces is not OverwriteScope.SAME_KEYS
        else []
    )
    numbered_df = table.as_stored(load.rows).withColumn(
        ROW_NUMBER, F.monotonically_increasing_id()
    )
    folder = (create_work_folder(spark) / table.name).uri
    numbered_df.write.parquet(folder, partitionBy=partition_cols or None)
    df = spark.read.schema(numbered_df.schema).parquet(folder)

    checksum = F.sum(fingerprint(table.schema).cast("decimal(20,0)"))
    totals = df.groupBy(*partition_cols).agg(F.count("*"), checksum).collect()
    if not partition_cols:
        return [LoadChunk(table, load.replaces, None, df, *totals[0])]
    stats = dict.fromkeys(overwritten, (0, 0)) | {
        Period(*row[:2]): row[2:] for row in totals
    }

    def build_chunk(month: Period) -> LoadChunk:
        in_month = F.col("year").eqNullSafe(month.year) & F.col("month").eqNullSafe(
            month.month
        )
        later = [
            other
            for other in overwritten
            if _month_sort_key(other) > _month_sort_key(month)
        ]
        return LoadChunk(
            table, load.replaces, month, df.filter(in_month), *stats[month], later
        )

    return [build_chunk(month) for month in sorted(stats, key=_month_sort_key)]


def compute_load_id(chunks: Sequence[LoadChunk]) -> str:
    """Hash a load's contents and overwrite scopes into an id that ignores existing target data."""
    signature = [(c.name, c.replaces, c.count, c.checksum) for c in chunks if c.count]
    return sha256(repr(signature).encode()).hexdigest()


def _month_sort_key(month: Period) -> list[tuple]:
    return [(value is None, value) for value in month]
