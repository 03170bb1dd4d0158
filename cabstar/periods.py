"""A period is the year and month of a row's source file. Data is always reloaded by period."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_YEAR_MONTH = re.compile(r"([0-9]{4})-(0?[1-9]|1[0-2])")


class Period(NamedTuple):
    year: int
    month: int

    @classmethod
    def from_number(cls, number: int) -> Period:
        return cls(number // 12, number % 12 + 1)

    @property
    def number(self) -> int:
        """Months since January of year 0, so that consecutive periods differ by one."""
        return self.year * 12 + self.month - 1

    @property
    def folder(self) -> str:
        return f"year={self.year}/month={self.month:02d}"

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def parse_period(text: str) -> Period:
    match = _YEAR_MONTH.fullmatch(text)
    if match is None:
        raise ValueError(f"{text!r} is not a month of the form YYYY-MM")
    return Period(int(match[1]), int(match[2]))


def parse_periods(text: str) -> list[Period]:
    """Parse a list such as ``2023-01, 2023-2`` into distinct periods in chronological order."""
    return sorted({parse_period(item.strip()) for item in text.split(",")})


def period_number_column() -> Column:
    """Compute `Period.number` from the year and month columns."""
    return F.col("year") * 12 + F.col("month") - 1


def month_number(timestamp: Column | str) -> Column:
    """Compute `Period.number` for the calendar month of a timestamp or date."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def period_columns(number: Column) -> dict[str, Column]:
    """Convert a period number to year and month columns."""
    return {
        "year": F.floor(number / 12).cast("int"),
        "month": (F.pmod(number, 12) + 1).cast("int"),
    }


def period_text(number: Column) -> Column:
    """Format a period number as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", *period_columns(number).values())


def period_lookup(values_by_period: Mapping[Period, int]) -> Column:
    """Look up the value for each row's period, defaulting to 0."""
    if not values_by_period:
        return F.lit(0)
    entries = ", ".join(
        f"{period.number}, {value:d}L" for period, value in values_by_period.items()
    )
    return F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), period_number_column()), F.lit(0)
    )


def in_periods(periods: Iterable[Period]) -> Column:
    """Build a period filter directly on the year and month columns to allow predicate pushdown."""
    months_by_year: dict[int, list[int]] = {}
    for year, month in periods:
        months_by_year.setdefault(year, []).append(month)
    predicate = F.lit(False)
    for year, months in months_by_year.items():
        predicate |= (F.col("year") == year) & F.col("month").isin(months)
    return predicate


def count_rows_by_period(df: DataFrame) -> dict[Period, int]:
    """Return row counts in period order. Collects only one row per month, at any table size."""
    counts = df.groupBy("year", "month").count().collect()
    return dict(sorted((Period(year, month), count) for year, month, count in counts))


def get_periods(df: DataFrame) -> list[Period]:
    return list(count_rows_by_period(df))
