"""An analytical warehouse backed by Spark catalog tables, which scales with the cluster.

Each executor writes its own files, so there is no database bottleneck. The catalog does not
enforce key constraints, so every load validates them in Spark before writing to any table. Each
table then commits independently.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabstar.errors import LoadError
from cabstar.functions.trips import control_totals
from cabstar.operators.counts import table_counts
from cabstar.operators.joins import upsert_by_key
from cabstar.periods import Period, in_periods, get_periods
from cabstar.schemas import PERIOD, ddl
from cabstar.session import materialize, session_settings
from cabstar.sources.storage import StoragePath
from cabstar.warehouses.base import Load, OverwriteScope, SqlTable, Warehouse
from cabstar.warehouses.constraints import check_constraints

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """A database in the Spark catalog. New tables are created under `location`.

    Without a metastore, table definitions are lost when the application ends. Recreating the
    tables picks up their existing data files.
    """

    dataset: str
    location: StoragePath

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def name_of(self, table: SqlTable) -> str:
        return f"{_quote_identifier(self.dataset)}.{_quote_identifier(table.name)}"

    def create_missing(self, *tables: SqlTable) -> None:
        dataset = _quote_identifier(self.dataset)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {dataset} {_location_clause(self.location)}"
        )
        for table in tables:
            if not self.spark.catalog.tableExists(self.name_of(table)):
                self._create(table)

    def load(self, *loads: Load) -> None:
        """Validate and run the loads. Checks reread some columns, so materialize costly inputs."""
        self.create_missing(*(load.table for load in loads))
        for load in loads:
            check_constraints(
                load.table, load.rows, partial(self._content_after, loads)
            )
        for load in loads:
            table = load.table
            df = load.table.as_stored(load.rows)
            if load.replaces is OverwriteScope.NOTHING:
                self._insert(df, table, overwrite=False)
            elif load.replaces is OverwriteScope.MONTHS:
                self._replace_months(df, table, load.periods)
            elif load.replaces is OverwriteScope.SAME_KEYS:
                self._replace_all(upsert_by_key(self.read(table), df, table.key), table)
            else:
                self._replace_all(df, table)

    def read(self, table: SqlTable, columns: Iterable[str] | None = None) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name_of(table)) and self._has_files(
            table
        ):
            self.create_missing(table)
        return self.spark.table(self.name_of(table)).selectExpr(
            *(columns or table.schema)
        )

    def row_counts(self, *tables: SqlTable) -> DataFrame:
        return table_counts({table.name: self.read(table) for table in tables})

    def month_totals(self, fact: SqlTable) -> DataFrame:
        return self.read(fact).groupBy(*PERIOD).agg(*control_totals())

    def _content_after(self, loads: Sequence[Load], table: SqlTable) -> DataFrame:
        result = self.read(table)
        for load in (load for load in loads if load.table.name == table.name):
            incoming = table.as_stored(load.rows)
            if load.replaces is OverwriteScope.NOTHING:
                result = result.unionByName(incoming)
            elif load.replaces is OverwriteScope.MONTHS:
                result = result.filter(~in_periods(load.periods)).unionByName(incoming)
            elif load.replaces is OverwriteScope.SAME_KEYS:
                result = upsert_by_key(result, incoming, table.key)
            else:
                result = incoming
        return result

    def _has_files(self, table: SqlTable) -> bool:
        return (self.location / table.name).any_child() is not None

    def _create(self, table: SqlTable) -> None:
        table_dir = self.location / table.name
        table_dir.make_folder()
        partition_clause = "PARTITIONED BY (year, month)" if table.is_monthly else ""
        self.spark.sql(
            f"CREATE TABLE {self.name_of(table)} ({ddl(table.schema)}) "
            f"USING parquet {partition_clause} {_location_clause(table_dir)}"
        )
        if table.is_monthly and self._has_files(table):
            self.spark.catalog.recoverPartitions(self.name_of(table))

    def _replace_all(self, df: DataFrame, table: SqlTable) -> None:
        if table.is_monthly:
            self._replace_months(df, table, get_periods(self.read(table)))
        else:
            # Materialize first: Spark truncates an unpartitioned table before computing the rows.
            self._insert(materialize(df), table, overwrite=True)

    def _replace_months(
        self, df: DataFrame, table: SqlTable, periods: Sequence[Period]
    ) -> None:
        """Overwrite month partitions, swapping them in only after all new files are written."""
        target = self.name_of(table)
        columns = self.spark.catalog.listColumns(target)
        if {column.name for column in columns if column.isPartition} != set(PERIOD):
            raise LoadError(f"{target} is not partitioned by year and month")
        empty_periods = set(periods) - set(get_periods(df)) if periods else ()
        with session_settings(self.spark, {_OVERWRITE_MODE: "dynamic"}):
            self._insert(df, table, overwrite=True)

        null_values = ", ".join("NULL" for column in columns if not column.isPartition)
        with session_settings(self.spark, {_OVERWRITE_MODE: "static"}):
            for year, month in empty_periods:
                self.spark.sql(
                    f"INSERT OVERWRITE {target} PARTITION (year = {year:d}, month = {month:d}) "
                    f"SELECT {null_values} WHERE false"
                )

    def _insert(self, df: DataFrame, table: SqlTable, overwrite: bool) -> None:
        target = self.name_of(table)
        aligned = df.selectExpr(*self.spark.table(target).columns)
        aligned.write.insertInto(target, overwrite)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _location_clause(path: StoragePath) -> str:
    return (
        "LOCATION '"
        + path.qualified_uri.replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
