import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cabstar.functions.rows import fingerprint, reasons
from cabstar.functions.times import (
    format_duration,
    instant_as_utc,
    timestamp_literal,
    utc_as_instant,
    whole_seconds,
)
from cabstar.functions.trips import (
    is_fact_eligible,
    flag_as_boolean,
    has_valid_duration,
    is_valid,
)
from cabstar.periods import Period, in_periods, parse_periods
from cabstar.schemas import DROPOFF, PICKUP, ROUTE
from tests.support import make_df, trip, values, write_parquet


def test_parse_periods_sorts_and_deduplicates():
    assert parse_periods(" 2023-12,2022-3 , 2022-03") == [
        Period(2022, 3),
        Period(2023, 12),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "2023",
        "2023-13",
        "2023-00",
        "23-01",
        "2023-01,",
        "2023/01",
        "2023-01-05",
        "２０２３-01",
    ],
)
def test_parse_periods_rejects_malformed_months(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        parse_periods(text)


def test_in_periods_matches_on_both_year_and_month(spark):
    df = make_df(
        spark,
        [trip(year=year, month=month) for year in (2022, 2023) for month in (1, 2)],
    )
    periods = [Period(2022, 1), Period(2023, 2)]
    assert values(df.filter(in_periods(periods)), "year", "month") == periods
    assert df.filter(in_periods([])).isEmpty()


@pytest.mark.parametrize("column", ["trip_distance", "total_amount"])
def test_quality_rules(spark, column):
    amounts = [3.5, math.nan, math.inf, 0.0, -0.0, -2.0, -math.inf, None]
    df = make_df(
        spark,
        [trip(vendorid=i, **{column: amount}) for i, amount in enumerate(amounts)],
    )
    assert values(df.filter(is_fact_eligible()), "vendorid") == [0, 1, 2]
    assert values(df.filter(~is_fact_eligible()), "vendorid") == [3, 4, 5, 6, 7]
    assert values(df.filter(is_valid()), "vendorid") == [0]


def test_nan_is_fact_eligible_even_when_parquet_statistics_omit_it(spark, tmp_path):
    rows = [trip(trip_distance=miles) for miles in (math.nan, -1.0, 0.0)]
    parquet_df = spark.read.parquet(
        str(write_parquet(tmp_path / "trips.parquet", rows))
    )
    assert parquet_df.filter(is_fact_eligible()).count() == 1


def test_valid_duration_bounds_are_inclusive(spark):
    durations = [59.999999, 60, 10800, 10800.000001, None]
    df = make_df(
        spark,
        [trip(seconds=duration, vendorid=i) for i, duration in enumerate(durations)],
    )
    assert values(df.filter(has_valid_duration()), "vendorid") == [1, 2]


def test_flag_as_boolean_requires_exact_match(spark):
    expected = {
        "Y": True,
        "N": False,
        "y": None,
        " Y": None,
        "": None,
        "Ｙ": None,
        None: None,
    }
    df = make_df(spark, [trip(store_and_fwd_flag=flag) for flag in expected])
    converted_df = df.select(
        "store_and_fwd_flag", flag_as_boolean("store_and_fwd_flag")
    )
    assert dict(converted_df.collect()) == expected


@pytest.mark.parametrize(
    ("length", "seconds", "text"),
    [
        (2700, 2700, "00:45:00"),
        (1.5, 1, "00:00:01"),
        (-0.5, 0, "00:00:00"),
        (-86403, -86403, "00:00:03"),
        (120 * 86400 + 7200, 120 * 86400 + 7200, "02:00:00"),
        (None, None, None),
    ],
)
def test_durations_ignore_dst_transition(spark, length, seconds, text):
    df = make_df(spark, [trip(datetime(2023, 3, 12, 1, 45), length)])
    duration = whole_seconds(PICKUP, DROPOFF)
    assert tuple(df.select(duration, format_duration(duration)).first()) == (
        seconds,
        text,
    )


def test_instant_and_utc_timestamp_conversions_round_trip(spark):
    aware_time = datetime(2023, 3, 12, 4, 30, 0, 1, tzinfo=timezone(timedelta(hours=2)))
    instant = utc_as_instant(timestamp_literal(aware_time))
    seconds, utc_time = (
        spark.range(1).select(F.unix_seconds(instant), instant_as_utc(instant)).first()
    )
    assert (seconds, utc_time) == (
        int(aware_time.timestamp()),
        datetime(2023, 3, 12, 2, 30, 0, 1),
    )


def test_fingerprint_distinguishes_null_positions(spark):
    routes = [(None, 7), (7, None)]
    df = make_df(
        spark, [trip(pulocationid=start, dolocationid=end) for start, end in routes]
    )
    assert df.select(fingerprint(ROUTE)).distinct().count() == 2


def test_reasons_lists_only_true_conditions(spark):
    id_col = F.col("id")
    reasons_col = reasons(
        {"positive": id_col > 0, "large": id_col > 1, "unknown": F.lit(None) > id_col}
    )
    actual = [row[0] for row in spark.range(3).select(reasons_col).collect()]
    assert actual == [[], ["positive"], ["positive", "large"]]
