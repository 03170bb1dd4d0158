"""Row-level expressions that span multiple columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(col_names: Iterable[str], seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash of the given columns.

    Spark's hash skips nulls, so without null flags ``(null, 7)`` and ``(7, null)`` would collide.
    """
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in col_names)
    return F.expr(f"xxhash64({seed:d}, {hash_args})")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode the records into one row each. Values may be columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def reasons(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that evaluate to true."""
    matched = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_remove(F.split(matched, ","), "")
