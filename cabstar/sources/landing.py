"""Readers for monthly trip files in the landing zone, in any published schema version."""

import re
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.errors import JobError
from cabstar.operators.conform import columns_by_lower_name, conform_to_schema
from cabstar.operators.joins import union_all
from cabstar.periods import Period, count_rows_by_period
from cabstar.schemas import TRIP
from cabstar.session import run_concurrently
from cabstar.sources.storage import StoragePath

FILE_PREFIX = "tripdata_"

# Spark errors are raised in Python as one of these exception types.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_FILE_NAME_PATTERN = rf"\A{FILE_PREFIX}[0-9]{{4}}-(0[1-9]|1[0-2])\.parquet\z"


class Fault(NamedTuple):
    """The reason a month cannot be ingested. The status is ``empty`` or ``failed``."""

    status: str
    cause: str

    @classmethod
    def unreadable(cls, error: Exception) -> "Fault":
        """Build a fault from the root cause, as wrapper exceptions only report a job failure."""
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        causes = [
            message.splitlines()[0],
            *re.findall(r"^Caused by: (.+)", str(error), re.MULTILINE),
        ]
        return cls("failed", f"unreadable file: {causes[-1]}")


MISSING = Fault("failed", "no file for the month")


class LandingSource(Protocol):
    """A source of monthly trip data for ingestion."""

    def faults(self, periods: Sequence[Period]) -> dict[Period, Fault]:
        """Return the faults that can be detected without reading trip data, keyed by month."""

    def rows(self, periods: Sequence[Period]) -> DataFrame:
        """Read valid months, conformed to the trip schema, with source_file, year and month."""


def has_valid_file_name() -> Column:
    """Check that ``file_name`` exactly matches ``tripdata_YYYY-MM.parquet``."""
    return F.col("file_name").rlike(_FILE_NAME_PATTERN)


def conform_landing_trips(*tables: DataFrame) -> DataFrame:
    """Conform rows with a valid file name to the trip schema.

    The period is derived from the file name, not the pickup time.
    """
    year_start = len(FILE_PREFIX) + 1
    lineage = [
        F.col("file_name").alias("source_file"),
        F.substring("file_name", year_start, 4).try_cast("int").alias("year"),
        F.substring("file_name", year_start + 5, 2).try_cast("int").alias("month"),
    ]
    return union_all(
        conform_to_schema(df.filter(has_valid_file_name()), TRIP, lineage)
        for df in tables
    )


class LandingTables:
    """A landing source backed by one table per schema version, each with a file_name column."""

    def __init__(self, *tables: DataFrame):
        self._tables = tables

    @cached_property
    def month_rows(self) -> dict[Period, int]:
        return count_rows_by_period(conform_landing_trips(*self._tables))

    @property
    def periods(self) -> list[Period]:
        return list(self.month_rows)

    def faults(self, periods: Sequence[Period]) -> dict[Period, Fault]:
        return {period: MISSING for period in periods if period not in self.month_rows}

    def rows(self, periods: Sequence[Period]) -> DataFrame:
        """Read the given months, filtering on exact file names to enable predicate pushdown."""
        file_filter = F.col("file_name").isin(
            [f"{FILE_PREFIX}{period}.parquet" for period in periods]
        )
        return conform_landing_trips(*(df.filter(file_filter) for df in self._tables))


class LandingFolder:
    """A landing source with one ``<prefix>YYYY-MM.parquet`` file or part-file folder per month."""

    def __init__(self, folder: StoragePath, prefix: str = FILE_PREFIX):
        self._folder = folder
        self._prefix = prefix
        self._opened: dict[Period, DataFrame] = {}

    def file(self, period: Period) -> StoragePath:
        return self._folder / f"{self._prefix}{period}.parquet"

    def faults(self, periods: Sequence[Period]) -> dict[Period, Fault]:
        results = run_concurrently(self._folder.spark, self._open, periods)
        return {period: fault for period, fault in zip(periods, results) if fault}

    def rows(self, periods: Sequence[Period]) -> DataFrame:
        faults = self.faults(
            [period for period in periods if period not in self._opened]
        )
        if faults:
            raise JobError(
                f"cannot read {', '.join(map(str, faults))} from {self._folder}"
            )
        return union_all(self._opened[period] for period in periods)

    def _open(self, period: Period) -> Fault | None:
        file = self.file(period)
        if not file.exists():
            return MISSING
        if file.size() == 0:
            return Fault("empty", "the file has no bytes")
        lineage = {"source_file": file.uri, **period._asdict()}
        try:
            raw_trips = file.spark.read.parquet(file.uri)
            if not TRIP.keys() & columns_by_lower_name(raw_trips).keys():
                return Fault("failed", "the file has none of the trip columns")
            lineage_columns = [
                F.lit(value).alias(name) for name, value in lineage.items()
            ]
            self._opened[period] = conform_to_schema(raw_trips, TRIP, lineage_columns)
        except SPARK_ERRORS as error:
            return Fault.unreadable(error)
        return None
