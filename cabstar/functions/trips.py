"""Validation rules and common metrics for trip records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstar.functions.numbers import finite_or_null, all_positive, is_finite_positive
from cabstar.functions.times import HOUR, MINUTE, elapsed, interval
from cabstar.periods import month_number, period_number_column
from cabstar.schemas import DROPOFF, PICKUP

# Columns that must be positive. The fact table requires a distance travelled and an amount
# charged; exploratory analysis also requires at least one passenger.
FACT_POSITIVE_COLUMNS = ("trip_distance", "total_amount")
STRICT_POSITIVE_COLUMNS = (*FACT_POSITIVE_COLUMNS, "passenger_count")

METERED_RATE = 1
CARD_PAYMENT = 1
CASH_PAYMENT = 2

MIN_TRIP_SECONDS = MINUTE
MAX_TRIP_SECONDS = 3 * HOUR
MAX_TRIP_MILES = 100

# A pickup time further than this from its source file's month indicates a clock reset.
MAX_REPORTING_LAG_MONTHS = 12


def is_fact_eligible() -> Column:
    return all_positive(*FACT_POSITIVE_COLUMNS)


def is_strictly_clean() -> Column:
    return all_positive(*STRICT_POSITIVE_COLUMNS)


def is_valid() -> Column:
    """Check validity for reports: fact-eligible, with no NaN or infinity to corrupt sums."""
    return is_finite_positive("trip_distance") & is_finite_positive("total_amount")


def has_valid_duration() -> Column:
    """Check that a trip is valid and lasts between one minute and three hours."""
    min_duration = interval(MIN_TRIP_SECONDS)
    max_duration = interval(MAX_TRIP_SECONDS)
    return is_valid() & elapsed(PICKUP, DROPOFF).between(min_duration, max_duration)


def reporting_lag() -> Column:
    """Return calendar months from pickup to the row's period; positive for late-arriving rows."""
    return period_number_column() - month_number(PICKUP)


def has_plausible_pickup() -> Column:
    return F.col(PICKUP).isNotNull() & (
        F.abs(reporting_lag()) <= MAX_REPORTING_LAG_MONTHS
    )


def all_not_null(*col_names: str) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def flag_as_boolean(col_name: str) -> Column:
    """Map exactly ``Y`` to true, exactly ``N`` to false, and anything else to null."""
    return F.when(F.col(col_name).isin("Y", "N"), F.col(col_name) == "Y")


def pickup_date() -> Column:
    return F.col(PICKUP).cast("date").alias("pickup_date")


def trip_count() -> Column:
    return F.count("*").alias("trips")


def revenue() -> Column:
    return F.sum("total_amount").alias("revenue")


def control_totals() -> list[Column]:
    """Return the aggregates used to reconcile loads: row count and sum of finite total amounts."""
    return [
        F.count("*").alias("row_count"),
        F.sum(finite_or_null("total_amount")).alias("total_amount_sum"),
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Sum partial aggregates, keeping their column names."""
    return [F.sum(name).alias(name) for name in col_names]
