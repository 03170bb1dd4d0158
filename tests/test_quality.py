"""Test the data quality checks on trips with one known defect each. All defects are synthetic."""

import logging
import math
import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabstar.periods import Period
from cabstar.plans.dimensions import build_date_dimension
from cabstar.quality.exploration import exploration_profile
from cabstar.quality.feeds import load_overlaps
from cabstar.quality.folders import find_leftover_objects, months_to_build
from cabstar.quality.gate import (
    Tolerances,
    delivery_quality_gate,
    check_delivery_quality,
    get_blocked_months,
)
from cabstar.quality.layouts import stored_schema
from cabstar.quality.money import tip_amendments
from cabstar.schemas import BRONZE, STORED_OBJECTS
from cabstar.sources.lake import Lake
from cabstar.sources.listing import list_objects
from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    DEFAULT_PICKUP_TIME,
    make_arrow_table,
    make_df,
    trip,
    values,
    write_parquet,
)


def make_trips_for_month(month, count=60, **overrides):
    return [
        trip(**{"at": datetime(2023, month, 5), "month": month, **overrides})
    ] * count


def test_quality_gate_blocks_each_defect_type_and_passes_valid_file(spark):
    history = (
        make_trips_for_month(1)
        + make_trips_for_month(2)
        + make_trips_for_month(3, 5, total_amount=0.0)
    )
    incoming_trips = [
        *make_trips_for_month(4),
        *make_trips_for_month(5, count=10),
        *make_trips_for_month(6, total_amount=None),
        *make_trips_for_month(7, at=DEFAULT_PICKUP_TIME),
        *make_trips_for_month(8, dolocationid=None),
    ]
    results_df = check_delivery_quality(
        make_df(spark, history), make_df(spark, incoming_trips)
    )
    assert values(results_df.filter("NOT passed"), "month", "figure") == [
        (5, "rows_per_day"),
        (6, "null_share:total_amount"),
        (6, "rejected_share"),
        (7, "misfiled_share"),
        (8, "incomplete_share"),
        (8, "null_share:dolocationid"),
    ]
    requested_months = [Period(2023, month) for month in range(4, 10)]
    assert get_blocked_months(results_df, requested_months) == requested_months[1:]


def test_quality_gate_blocks_null_column_and_totals_in_cents_unless_within_tolerance(
    spark,
):
    history_df = make_df(spark, make_trips_for_month(1))
    incoming_trips = make_trips_for_month(2, tip_amount=None) + make_trips_for_month(
        11, total_amount=1000.0
    )
    results_df = check_delivery_quality(history_df, make_df(spark, incoming_trips))
    failed_checks = values(results_df.filter("NOT passed"), "month", "figure")
    assert failed_checks == [(2, "null_share:tip_amount"), (11, "level:total_amount")]
    lenient_results_df = check_delivery_quality(
        history_df, make_df(spark, incoming_trips), Tolerances(factor=101)
    )
    assert values(lenient_results_df.filter("NOT passed"), "month") == [2]


@pytest.mark.parametrize("extract", ["small_extract", "medium_extract"])
def test_quality_gate_accepts_volume_and_schema_of_earlier_years(
    spark, request, extract
):
    results_df = delivery_quality_gate(spark, request.getfixturevalue(extract))
    assert set(values(results_df.filter("year = 2021"), "passed")) == {True}


def test_quality_gate_passes_first_file_without_history(spark):
    assert (
        get_blocked_months(
            check_delivery_quality(make_df(spark, []), make_df(spark, [trip()])),
            [JANUARY],
        )
        == []
    )


def test_load_overlaps_distinguishes_reloads_from_duplicates_within_a_load(spark):
    reload_fields = {"ingestion_timestamp": datetime(2023, 6, 1)}
    first_load = [trip(), trip(), trip(tip_amount=math.nan), trip(extra=None)]
    second_load = [
        trip(extra=-0.0, **reload_fields),
        trip(tip_amount=math.nan, **reload_fields),
        trip(None, **reload_fields),
    ]
    overlaps_df = load_overlaps(make_df(spark, first_load + second_load))
    assert [row[4:] for row in values(overlaps_df)] == [(4, 3, 1, 0), (3, 1, 0, 2)]


def test_load_overlaps_reports_file_loaded_as_two_months_in_one_run(spark):
    trips = [
        trip(month=month, source_file=name) for month, name in ((1, "b"), (2, "a"))
    ]
    overlaps_df = load_overlaps(make_df(spark, trips))
    assert values(overlaps_df, "source_file", "new_trips", "loaded_before") == [
        ("a", 0, 1),
        ("b", 1, 0),
    ]


def test_profile_logs_added_missing_and_retyped_columns(spark, tmp_path, caplog):
    schema = {name: dtype for name, dtype in BRONZE.items() if name != "airport_fee"}
    table = make_arrow_table([trip()], {**schema, "payment_type": "bigint"})
    weather_field = pa.field("Weather", pa.string(), nullable=False)
    pq.write_table(
        table.append_column(weather_field, [["fine"]]),
        tmp_path / "bronze_trips.parquet",
    )
    caplog.set_level(logging.INFO, "cabstar")
    exploration_profile(spark, str(tmp_path))
    assert [
        line for line in caplog.messages[0].splitlines()[1:] if "(same)" not in line
    ] == [
        "payment_type: bigint, nullable (retyped)",
        "Weather: string, not null (added)",
        "airport_fee: -, nullable (missing)",
    ]


def test_stored_schema_reports_conflicting_types_within_a_partition(lake):
    files = {"01/a": ("bigint", 1), "02/a": ("bigint", None), "02/b": ("string", "one")}
    for name, (dtype, vendor_id) in files.items():
        file = lake.bronze.path / f"year=2023/month={name}.parquet"
        write_parquet(file, [{"vendorid": vendor_id}], {"VendorID": dtype})
    assert values(
        stored_schema(lake.bronze).filter("column_name IN ('VendorID', 'extra')")
    ) == [
        ("VendorID", "bigint", "bigint", "same", True, 2, "2023-01", "2023-02", 1),
        ("VendorID", "string", "bigint", "retyped", True, 1, "2023-02", "2023-02", 0),
        ("extra", None, "double", "missing", True, 2, "2023-01", "2023-02", 3),
    ]


def test_list_objects_includes_empty_and_hidden_files(lake):
    sizes = {".hidden": 1, "t/_retired/a.parquet": 2, "t/empty.parquet": 0}
    for name, size in sizes.items():
        (lake.root / name).create_text("x" * size)
    assert values(list_objects(lake.root), "object_path", "size_bytes") == list(
        sizes.items()
    )


def test_tip_amendments_count_only_duplicates_with_a_different_tip(spark):
    amended = [trip(), trip(tip_amount=3.0, total_amount=13.0)]
    duplicates = [trip(pulocationid=7)] * 2
    different_fare = [trip(fare_amount=11.0, tip_amount=1.0, total_amount=12.0)]
    amendments_df = tip_amendments(
        make_df(spark, amended + duplicates + different_fare)
    )
    assert values(amendments_df) == [(2023, 1, 1, 3, 1, 3.0, 10.0)]


def test_outlier_timestamp_adds_only_one_month_to_date_dimension(spark):
    trips = [
        trip(datetime(2023, 1, 31, 23, 55)),
        trip(datetime(2004, 2, 1)),
        trip(None),
    ]
    dim_date_df = build_date_dimension(make_df(spark, trips))
    days_per_month = values(
        dim_date_df.groupBy("calendar_year", "calendar_month").count()
    )
    assert days_per_month == [(2004, 2, 29), (2023, 1, 31), (2023, 2, 28)]
    assert values(
        dim_date_df.filter("date_key = 20230101"), "iso_year", "iso_week"
    ) == [(2022, 52)]


def test_leftover_objects_exclude_live_files_and_in_progress_writes(spark):
    age_days_by_path = {
        "t/a.parquet": 30,
        "t/.a.parquet.crc": 30,
        "t/.gone.parquet.crc": 30,
        "t/_temporary/0/old.parquet": 7,
        "t/_temporary/0/new.parquet": 6,
    }
    objects = [
        {
            "object_path": path,
            "size_bytes": 1,
            "created_at": DEFAULT_PICKUP_TIME - timedelta(days),
        }
        for path, days in age_days_by_path.items()
    ]
    leftovers_df = find_leftover_objects(
        make_df(spark, objects, STORED_OBJECTS), as_of=DEFAULT_PICKUP_TIME
    )
    assert values(leftovers_df, "object_path", "kind") == [
        ("t/.gone.parquet.crc", "orphaned_checksum"),
        ("t/_temporary/0/old.parquet", "abandoned_attempt"),
    ]


def test_months_to_build_finds_stale_and_missing_fact_partitions(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path / "a lake"))
    partition_mtimes = [
        *((lake.bronze, month, 200) for month in (JANUARY, FEBRUARY, MARCH)),
        (lake.fact, JANUARY, 300),
        (lake.fact, FEBRUARY, 100),
    ]
    for table, month, mtime in partition_mtimes:
        os.utime(
            write_parquet(table.path / month.folder / "a.parquet", []), (mtime, mtime)
        )
    assert months_to_build(list_objects(lake.root)) == [FEBRUARY, MARCH]
