"""The backend-independent warehouse interface used by the load jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession

from cabstar.functions.numbers import finite_or_null
from cabstar.periods import Period
from cabstar.schemas import PERIOD, Schema


@dataclass(frozen=True)
class SqlTable:
    """A warehouse table. `foreign_keys` maps a column to the table whose key it references."""

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, SqlTable] = field(default_factory=dict)
    text_limits: Mapping[str, int] = field(default_factory=dict)
    indexed: bool = True

    @property
    def split_by(self) -> str:
        """The integer partition column for JDBC range reads. It has an index if `indexed` is set."""
        return next(iter(self.schema))

    @property
    def is_monthly(self) -> bool:
        return PERIOD.keys() <= self.schema.keys()

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema. NaN and infinity, which some databases lack, become null."""
        double_cols = [name for name, dtype in self.schema.items() if dtype == "double"]
        return cast_to(df, self.schema).withColumns(
            {name: finite_or_null(name) for name in double_cols}
        )


class OverwriteScope(Enum):
    """Which of a table's existing rows a load overwrites."""

    NOTHING = auto()
    SAME_KEYS = auto()
    MONTHS = auto()
    EVERYTHING = auto()


@dataclass(frozen=True)
class Load:
    """Rows to load into a table. With `OverwriteScope.MONTHS`, all must fall within `periods`."""

    table: SqlTable
    rows: DataFrame
    replaces: OverwriteScope = OverwriteScope.NOTHING
    periods: Sequence[Period] = ()


class Warehouse(ABC):
    spark: SparkSession

    @abstractmethod
    def create_missing(self, *tables: SqlTable) -> None:
        """Create any tables that do not exist. List parent tables before their children."""

    @abstractmethod
    def load(self, *loads: Load) -> None:
        """Run the loads, creating tables as needed. List parent tables before their children.

        Each row is written exactly once, even if its task is retried. A key violation raises.
        Loads are atomic per month: after a failure, each has all its old rows or all its new ones.
        """

    @abstractmethod
    def read(self, table: SqlTable, columns: Iterable[str] | None = None) -> DataFrame:
        """Read all rows of the table in parallel."""

    @abstractmethod
    def row_counts(self, *tables: SqlTable) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of each table."""

    @abstractmethod
    def month_totals(self, fact: SqlTable) -> DataFrame:
        """Return a fact table's ``row_count`` and ``total_amount_sum`` per year and month."""


def cast_to(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns. Overflow raises in ANSI mode, which is the default."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
