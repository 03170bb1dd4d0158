"""Join rows to a per-key lookup table, salting hot keys to handle data skew."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.llm.columns import temp_column_name

ROWS_PER_SALT = 8192

# Caps the broadcast size (two longs per hot key). Rows per salt increase as needed to stay in it.
_MAX_HOT_KEYS = 1 << 19


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame,
    spread: Column | str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute ``df.join(lookup, key, how)``, distributing each hot key across multiple tasks.

    `key_counts` must be materialized, with one row per key and its row count in ``copies``. A key
    gets one salt per `rows_per_salt` rows, and its lookup row is replicated for each salt. A row's
    salt is derived from a hash of `spread`, so it is deterministic across task retries.

    `how` must be ``inner`` or ``left``. `df` is read only once.
    """
    total_rows, max_count = key_counts.agg(F.sum("copies"), F.max("copies")).first()
    threshold = max(rows_per_salt, math.ceil((total_rows or 0) / _MAX_HOT_KEYS))
    if (max_count or 0) <= threshold:
        return df.join(lookup, key, how)

    key_hash = temp_column_name()
    num_salts = temp_column_name()
    salt = temp_column_name()
    hot_keys = (
        key_counts.filter(F.col("copies") > threshold)
        .groupBy(F.xxhash64(key).alias(key_hash))
        .agg(F.ceil(F.max("copies") / threshold).alias(num_salts))
    )

    def with_num_salts(side: DataFrame) -> DataFrame:
        joined = side.withColumn(key_hash, F.xxhash64(key)).join(
            F.broadcast(hot_keys), key_hash, "left"
        )
        return joined.withColumn(num_salts, F.coalesce(num_salts, F.lit(1))).drop(
            key_hash
        )

    salted = with_num_salts(df).withColumn(salt, F.pmod(F.xxhash64(spread), num_salts))
    replicated = with_num_salts(lookup).withColumn(
        salt, F.explode(F.expr(f"sequence(0, {num_salts} - 1)"))
    )
    return (
        salted.drop(num_salts)
        .join(replicated.drop(num_salts), [key, salt], how)
        .drop(salt)
    )
