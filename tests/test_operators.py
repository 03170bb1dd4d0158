import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabstar.operators.cleaning import clean_trips, with_boolean_flag, with_travel_time
from cabstar.operators.conform import conform_to_schema
from cabstar.operators.counts import count_by, table_counts
from cabstar.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    lookup_join,
    upsert_by_key,
)
from cabstar.operators.placement import repartition_by_month_size
from cabstar.operators.ranks import exact_percentiles, magnitude_bucket
from cabstar.operators.sampling import repeat_rows, stratified_sample
from cabstar.periods import count_rows_by_period
from cabstar.session import create_small_dataframe
from tests.support import make_df, get_physical_plan, trip, values


def test_clean_trips_keeps_rows_with_positive_distance_and_total(spark):
    cases = [{}, {"trip_distance": 0.0}, {"total_amount": -8.0}, {"passenger_count": 0}]
    trips_df = make_df(
        spark, [trip(vendorid=i, **overrides) for i, overrides in enumerate(cases)]
    )
    assert values(clean_trips(trips_df), "vendorid") == [0, 3]
    assert values(clean_trips(trips_df, ["passenger_count"]), "vendorid") == [0, 1, 2]


def test_cleaning_supports_custom_columns_and_timezone_aware_timestamps(spark):
    df = spark.sql(
        "SELECT 'Y' AS late, timestamp_seconds(0) AS a, timestamp_seconds(4000) AS b"
    )
    result_df = with_travel_time(with_boolean_flag(df, "late", name="late"), "a", "b")
    assert values(result_df.drop("a", "b")) == [(True, 4000, "01:06:40")]


def test_counts_include_null_values_and_empty_tables(spark):
    trips_df = make_df(spark, [trip(), trip(), trip(vendorid=None)])
    assert values(count_by(trips_df, "vendorid")) == [(None, 1), (1, 2)]
    tables = {"full": trips_df, "empty": make_df(spark, [])}
    assert values(table_counts(tables)) == [("empty", 0), ("full", 3)]


def test_conform_to_schema_is_case_insensitive_and_nulls_invalid_casts(spark):
    source_schema = {"ZoneID": "bigint", "RIDERS": "double"}
    df = create_small_dataframe(spark, [(2**31, -1.9), (5, math.nan)], source_schema)
    conformed_df = conform_to_schema(
        df, {"zoneid": "int", "riders": "int", "fee": "double"}
    )
    assert conformed_df.dtypes == [
        ("zoneid", "int"),
        ("riders", "int"),
        ("fee", "double"),
    ]
    assert values(conformed_df) == [(None, -1, None), (5, None, None)]


def test_broadcast_if_small_respects_size_limit(spark):
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    broadcast_join_df, shuffle_join_df = (
        spark.range(100).join(broadcast_if_small(lookup_df, limit), "id")
        for limit in (20_000, 5_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert broadcast_join_df.count() == shuffle_join_df.count() == 10


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("size", [0, 9_000])
def test_lookup_join_above_broadcast_limit_matches_regular_join(spark, how, size):
    df = spark.range(size).selectExpr("if(id % 3 = 0, 4, id) AS key", "id")
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(df, lookup_df, ["key"], how, max_bytes=0)
    assert values(joined_df) == values(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(("length", "is_broadcast"), [(1, True), (2000, False)])
def test_broadcast_size_estimate_includes_array_elements(spark, length, is_broadcast):
    lookup_df = spark.range(1).selectExpr("id", f"array_repeat(id, {length}) AS parts")
    joined_df = spark.range(9).join(
        broadcast_if_small(lookup_df, max_bytes=15_000), "id", "left"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("max_bytes", [BROADCAST_BYTES, 0])
def test_upsert_preserves_duplicates_and_matches_null_keys(spark, max_bytes):
    schema = {"key": "int", "origin": "string"}
    target_df = create_small_dataframe(
        spark, [(key, "old") for key in (1, 1, None, 2, 2)], schema
    )
    updates_df = create_small_dataframe(
        spark, [(key, "new") for key in (1, None, None, 3)], schema
    )
    expected = [
        (None, "new"),
        (None, "new"),
        (1, "new"),
        (2, "old"),
        (2, "old"),
        (3, "new"),
    ]
    assert values(upsert_by_key(target_df, updates_df, ["key"], max_bytes)) == expected


@pytest.mark.parametrize("hot_key", [None, -1, 3])
def test_upsert_avoids_partition_skew_on_hot_key(spark, hot_key):
    row_id = F.col("id")
    target_df = spark.range(30_000, numPartitions=10).select(
        F.when(row_id % 3 == 0, hot_key).otherwise(row_id).alias("key")
    )
    updates_df = spark.range(10).toDF("key")
    merged_df = upsert_by_key(target_df, updates_df, ["key"], max_bytes=0)
    unmatched_keys = [key for key in values(target_df, "key") if key not in range(10)]
    assert Counter(values(merged_df, "key")) == Counter([*unmatched_keys, *range(10)])
    max_key_count_df = count_by(merged_df, "key", F.spark_partition_id()).agg(
        F.max("row_count")
    )
    assert max_key_count_df.first()[0] <= 1_000


def test_repartition_splits_large_months_and_keeps_one_month_per_partition(
    spark, monkeypatch
):
    monkeypatch.setattr("cabstar.operators.placement.MOST_ROWS_PER_TASK", 1_000)
    df = spark.range(4_000).selectExpr(
        "id", "2023 AS year", "int(least(id + 1, 3)) AS month"
    )
    repartitioned_df = repartition_by_month_size(
        df, count_rows_by_period(df), by=F.col("id")
    )
    counts = values(count_by(repartitioned_df, F.spark_partition_id(), "month"))
    assert [(partition_id, month) for partition_id, month, _ in counts] == list(
        enumerate([1, 2, 3, 3, 3, 3])
    )
    assert sum(count for *_, count in counts) == 4_000


@pytest.mark.parametrize("banded", [False, True])
def test_exact_percentiles_match_nearest_rank_reference(spark, banded):
    rng = random.Random(1)
    groups = {
        None: [rng.uniform(-50, 50) for _ in range(401)]
        + [-1e300, 1e300, 5e-324, 0.0, -0.0],
        1: [7.0] * 300 + [rng.choice([1.0, 7.1, 9.0]) for _ in range(100)],
        2: [4.0],
    }
    rows = [(key, value) for key, numbers in groups.items() for value in numbers]
    percentiles = {f"p{percent}": percent for percent in (1, 25, 50, 99, 100)}
    df = create_small_dataframe(spark, rows, {"key": "int", "x": "double"})
    bucket = magnitude_bucket("x") if banded else None

    def nearest_rank(numbers, percent):
        return sorted(numbers)[(percent * len(numbers) + 99) // 100 - 1]

    assert values(exact_percentiles(df, ["key"], "x", percentiles, bucket)) == [
        (
            key,
            len(numbers),
            *(nearest_rank(numbers, percent) for percent in percentiles.values()),
        )
        for key, numbers in groups.items()
    ]


def test_repeat_rows_gives_exact_counts_when_split_across_tasks(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (2, 10), (3, 25)], {"key": "int", "times": "bigint"}
    )
    repeated_df = repeat_rows(df, "times", "key", per_task=10)
    assert Counter(values(repeated_df, "key")) == {1: 1, 2: 10, 3: 25}


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    rows = [(None, n) for n in range(101)] + [(1, -1)] * 300
    rows += [(1, n) for n in range(600)] + [(2, None)]
    schema = {"stratum": "int", "n": "int"}
    sample = values(
        stratified_sample(create_small_dataframe(spark, rows, schema), ["stratum"], 10)
    )
    sample_counts = Counter((stratum, size) for stratum, _, size in sample)
    assert sample_counts == {(None, 101): 11, (1, 900): 90, (2, 1): 1}
    assert Counter(row[:2] for row in sample) <= Counter(rows)
    assert sample.count((1, -1, 900)) == 30
    reordered_df = create_small_dataframe(spark, rows[::-1], schema).repartition(5)
    assert values(stratified_sample(reordered_df, ["stratum"], 10)) == sample


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    strata_df = spark.range(3000).select(
        "id", F.explode(F.lit(["a", "a", "b"])).alias("letter")
    )
    sample_counts = Counter(values(stratified_sample(strata_df, ["id"], 100), "letter"))
    assert sample_counts["b"] / 3000 == pytest.approx(1 / 3, abs=0.03)
