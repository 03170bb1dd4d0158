"""Check that approximate results are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cabstar.quality.exploration import stratified_trip_sample, trip_preview
from cabstar.reports.estimates import (
    PERCENTILES,
    approx_distinct_trips,
    approx_measure_quantiles,
)
from cabstar.reports.routes import frequent_route_hours
from cabstar.schemas import MEASURES, PERIOD, PICKUP, TRIP
from cabstar.sources import extracts
from tests.support import VALID_TRIPS_SQL, fetch_sql_rows, values


@pytest.fixture(params=["medium_extract", "awkward_extract"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def stringify_rows(df):
    """Count rows by their string representation so that NaN values compare equal."""
    return Counter(repr(tuple(row)) for row in df.collect())


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT year, month, list({0}) FROM bronze_trips WHERE isfinite({0}) GROUP BY ALL"
    observations_by_key = {
        (year, month, measure): sorted(observations)
        for measure in MEASURES
        for year, month, observations in fetch_sql_rows(data_dir, sql.format(measure))
    }
    actual = values(approx_measure_quantiles(spark, data_dir))
    expected_keys = [
        (*key, percentile)
        for key in sorted(observations_by_key)
        for percentile in PERCENTILES
    ]
    assert [row[:4] for row in actual] == expected_keys
    for *key, percentile, count, estimate in actual:
        observations = observations_by_key[tuple(key)]
        assert count == len(observations) and estimate in observations
        assert (
            bisect_left(observations, estimate)
            <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            bisect_right(observations, estimate)
            >= (percentile / 100 - 0.002) * count - 1
        )


def test_distinct_counts_are_within_five_percent_at_every_rollup_level(spark, data_dir):
    sql = """
        SELECT year, month, count(*),
          count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                          pulocationid, dolocationid)),
          count(DISTINCT (pulocationid, dolocationid))
        FROM bronze_trips GROUP BY ROLLUP (year, month) ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
    estimates = values(approx_distinct_trips(spark, data_dir))
    for estimate, exact in zip(estimates, fetch_sql_rows(data_dir, sql), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_frequent_route_hours_returns_items_meeting_min_support(spark, data_dir):
    sql = f"SELECT pulocationid, dolocationid, hour({PICKUP}) FROM {VALID_TRIPS_SQL}"
    counts = Counter(item for item in fetch_sql_rows(data_dir, sql) if None not in item)
    total = counts.total()
    expected = [
        (*item, count, total)
        for item, count in counts.items()
        if count >= 0.0003 * total
    ]
    assert expected and values(frequent_route_hours(spark, data_dir)) == sorted(
        expected
    )


def test_stratified_sample_takes_one_percent_of_each_stratum(spark, data_dir):
    trips_df = extracts.bronze_trips(spark, data_dir).select(*TRIP, *PERIOD)
    sample_df = stratified_trip_sample(spark, data_dir)
    stratum_sizes = Counter(values(trips_df, *PERIOD, "payment_type"))
    expected = {
        (*stratum, size): (size + 99) // 100 for stratum, size in stratum_sizes.items()
    }
    assert (
        Counter(values(sample_df, *PERIOD, "payment_type", "stratum_rows")) == expected
    )
    assert stringify_rows(sample_df.drop("stratum_rows")) <= stringify_rows(trips_df)

    first_half_share, sample_first_half_share = (
        df.filter(f"day({PICKUP}) <= 15").count() / df.count()
        for df in (trips_df, sample_df)
    )
    assert (
        abs(first_half_share - sample_first_half_share) <= 2 / sample_df.count() ** 0.5
    )


def test_preview_returns_ten_complete_rows(spark, data_dir):
    preview = stringify_rows(trip_preview(spark, data_dir))
    assert preview.total() == 10 and preview <= stringify_rows(
        extracts.bronze_trips(spark, data_dir)
    )
