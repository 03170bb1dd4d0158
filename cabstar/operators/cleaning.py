"""Cleaning steps for raw trips. Column arguments default to trip columns but can be overridden."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabstar.functions.numbers import all_positive
from cabstar.functions.times import format_duration, whole_seconds
from cabstar.functions.trips import FACT_POSITIVE_COLUMNS, flag_as_boolean
from cabstar.schemas import DROPOFF, PICKUP


def clean_trips(
    trips: DataFrame, positive_columns: Sequence[str] = FACT_POSITIVE_COLUMNS
) -> DataFrame:
    """Keep only the trips in which all the given columns are positive."""
    return trips.filter(all_positive(*positive_columns))


def with_boolean_flag(
    trips: DataFrame, flag: str = "store_and_fwd_flag", name: str = "store_fwd_bool"
) -> DataFrame:
    """Add a boolean column parsed from a ``Y``/``N`` flag. Any other value becomes null."""
    return trips.withColumn(name, flag_as_boolean(flag))


def with_travel_time(
    trips: DataFrame, start: str = PICKUP, end: str = DROPOFF
) -> DataFrame:
    """Add the signed ``total_time_seconds``, and ``total_time_travel`` as ``HH:MM:SS``."""
    seconds = whole_seconds(start, end)
    return trips.withColumns(
        {"total_time_seconds": seconds, "total_time_travel": format_duration(seconds)}
    )
