"""Exact-size sampling that is independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.numbers import integer_divide
from cabstar.functions.rows import fingerprint
from cabstar.operators.joins import lookup_join
from cabstar.operators.ranks import with_cumulative_counts
from cabstar.session import materialize

# Approximate maximum number of distinct rows per bucket when sorting a stratum.
_ROWS_PER_BUCKET = 100_000
_COPIES_PER_TASK = 100_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], interval: int, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / interval)`` of each stratum's n rows, and add n as ``stratum_rows``.

    Uses systematic sampling: rows are ordered by content hash and selected at even intervals from
    a random start. Every row is equally likely, and duplicates are sampled proportionally rather
    than all or nothing. Only hashes and counts are shuffled to select the sample.
    """
    if interval < 1:
        raise ValueError("one_in must be at least 1")
    keys = ["stratum_hash", "row_hash"]
    hashed_df = df.withColumns(
        {
            "stratum_hash": fingerprint(strata, seed),
            "row_hash": fingerprint(df.columns, seed),
        }
    )
    bucket_bits = (df.count() // _ROWS_PER_BUCKET + 1).bit_length()
    cumulative_df = with_cumulative_counts(
        hashed_df.groupBy(*keys).agg(F.count("*").alias("copies")),
        keys=["stratum_hash"],
        order="row_hash",
        band=F.shiftright("row_hash", 64 - bucket_bits),
    )
    rows_before = F.col("rows_before")
    sample_count = _cumulative_sample_count(
        rows_before + F.col("copies"), interval
    ) - _cumulative_sample_count(rows_before, interval)
    sampled_keys = cumulative_df.select(
        *keys, F.col("group_rows").alias("stratum_rows"), sample_count.alias("picks")
    )
    sampled_keys = materialize(sampled_keys.filter(F.col("picks") > 0))

    sampled_df = (
        lookup_join(hashed_df, sampled_keys, keys)
        .groupBy(*sampled_keys.columns)
        .agg(F.min(F.struct(*df.columns)).alias("row"))
    )
    return repeat_rows(sampled_df, "picks", spread_by="row_hash").select(
        "row.*", "stratum_rows"
    )


def _cumulative_sample_count(row_count: Column, interval: int) -> Column:
    """Return the number of samples drawn from a stratum's first `row_count` rows.

    Computes ``floor((row_count * sample_size + start) / size)`` without the product that could
    overflow. The stratum size, rounded up to a multiple of `interval`, is
    ``sample_size * interval``.
    """
    size = F.col("group_rows")
    start = F.pmod("stratum_hash", size)
    padding = F.pmod(-size, interval)
    return integer_divide(
        row_count + integer_divide(row_count * padding + start * interval, size),
        interval,
    )


def repeat_rows(
    df: DataFrame, count_column: str, spread_by: str, per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row by its positive `count_column` value, splitting large counts across tasks."""
    chunk_starts = F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(per_task))
    chunk_size = F.least(F.col(count_column) - F.col("first_copy"), F.lit(per_task))
    return (
        df.withColumn("first_copy", F.explode(chunk_starts))
        .repartition(spread_by, "first_copy")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop("first_copy", "copy")
    )
