"""Joins that choose their strategy from the measured size of the smaller side."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.rows import fingerprint
from cabstar.session import materialize

BROADCAST_BYTES = 64 << 20

# A key with more than this share of a table's rows is hot. There are fewer than 1,000 such keys.
HOT_KEY_SHARE = 0.001

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# Two bytes of JSON (a digit and a comma) can represent an eight-byte field.
_BYTES_PER_JSON_BYTE = 4


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size. Nested values are sized from their JSON length.

    This executes the query plan, so materialize an expensive DataFrame first.
    """
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns))
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += _BYTES_PER_JSON_BYTE * F.coalesce(
                F.octet_length(F.to_json(name)), F.lit(0)
            )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is at most `max_bytes`.

    Otherwise hint a sort-merge join, in which AQE splits skewed partitions.
    """
    return F.broadcast(df) if estimate_size_bytes(df) <= max_bytes else df.hint("merge")


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every key with more than `HOT_KEY_SHARE` of the rows.

    A few false positives are possible. Detection takes one pass over the key columns, with a
    fixed-size sketch per task.
    """
    key_hash = fingerprint(keys)
    hot_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    return key_hash.isin(hot_hashes)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join rows to a lookup table of any size with unique keys, using null-safe equality.

    The lookup is broadcast if it fits in `max_bytes`. Otherwise, rows with a hot key still avoid
    the shuffle by joining to a broadcast of only the lookup's hot keys. The join keys must have
    the same types on both sides, and `how` must be ``inner`` or one of the left joins.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]

    def join_on_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right.withColumnsRenamed(key_aliases), join_condition, how
        ).drop(*key_aliases.values())

    if estimate_size_bytes(lookup) <= max_bytes:
        return join_on_keys(rows, F.broadcast(lookup))
    is_hot = has_hot_key(rows, keys)
    hot_df = join_on_keys(
        rows.filter(is_hot), broadcast_if_small(lookup.filter(is_hot))
    )
    return hot_df.unionByName(join_on_keys(rows.filter(~is_hot), lookup.hint("merge")))


def upsert_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Upsert `updates` into `target`, replacing all existing rows for each updated key.

    Key comparison is null-safe. An anti join cannot fan out, so both sides may have duplicate keys.
    """
    updated_keys = materialize(updates.select(*keys).distinct())
    return lookup_join(target, updated_keys, keys, "left_anti", max_bytes).unionByName(
        updates
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_zone_attributes(
    rows: DataFrame, zones: DataFrame, location_column: str, **attributes: str
) -> DataFrame:
    """Left join zones on `location_column`, adding attributes given as ``new_name=zone_column``.

    Rows with a null or unmatched id get null attributes. Aggregate by the id before calling
    this, or pass zones through `broadcast_if_small`, so that a busy zone cannot skew the join.
    """
    attribute_columns = (
        F.col(source).alias(name) for name, source in attributes.items()
    )
    zone_lookup = zones.select(
        F.col("location_id").alias("listed_id"), *attribute_columns
    )
    return rows.join(
        zone_lookup, F.col(location_column) == F.col("listed_id"), "left"
    ).drop("listed_id")
