"""Predicates and aggregates for numeric columns that may contain null, NaN or infinity."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Return false for NaN (which Spark orders above infinity) and for both infinities."""
    return F.abs(col_name) < math.inf


def is_finite_positive(col_name: str) -> Column:
    """Check for a finite, positive value using two comparisons that push down to Parquet."""
    return (F.col(col_name) > 0) & (F.col(col_name) < math.inf)


def all_positive(*col_names: str) -> Column:
    """Check that all columns are ``> 0``. Null fails; NaN and infinity pass. Never returns null.

    NaN is checked explicitly because many Parquet writers omit it from their statistics, so a
    pushed-down ``> 0`` would skip row groups whose only matching values are NaN.
    """
    checks = (
        col.isNotNull() & ((col > 0) | F.isnan(col)) for col in map(F.col, col_names)
    )
    return reduce(and_, checks)


def finite_or_null(col_name: str) -> Column:
    return F.when(is_finite(col_name), F.col(col_name))


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)")
