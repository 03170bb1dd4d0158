"""Test that per-task memory stays bounded as tables grow."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from cabstar import session
from cabstar.operators import placement
from cabstar.operators.trip_ids import with_positions
from cabstar.periods import get_periods
from cabstar.plans import bronze, corrections, gold, releases, retention
from cabstar.quality.columns import column_profiles
from cabstar.schemas import BRONZE, PICKUP
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.listing import list_objects
from cabstar.streaming import dedup, layers
from tests.support import (
    DEFAULT_PICKUP_TIME,
    make_arrow_table,
    data_files,
    make_df,
    trip,
    values,
    write_extract,
)

TRIP_COUNT = 600
FIVE_YEAR_PERIODS = [
    (year, month) for year in range(2019, 2024) for month in range(1, 13)
]


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    """Write an extract with distinct trips from three months interleaved in one file."""
    trips = [trip(seconds=i, month=1 + i % 3) for i in range(TRIP_COUNT)]
    landing_trips = [trip(seconds=0, file_name="tripdata_2023-01.parquet")]
    tables = {"bronze_trips": trips, "landing_trips": landing_trips}
    return write_extract(tmp_path_factory.mktemp("mixed"), tables, parts=1)


@pytest.fixture(scope="module")
def mixed_extract(tmp_path_factory):
    """Write an extract with five years of trips interleaved in one unsplittable row group."""
    return write_extract(
        tmp_path_factory.mktemp("long"),
        {"bronze_trips": make_multi_year_trips()},
        parts=1,
    )


@pytest.fixture
def unmerged(spark):
    """Disable AQE shuffle partition coalescing to simulate a large table."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session.session_settings(spark, settings):
        yield


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Target 1,000 bytes or 20 rows per task in a session that would otherwise use one task."""
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 1_000, raising=False)
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", 20, raising=False)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session.session_settings(spark, settings):
        yield


def make_multi_year_trips():
    """Build distinct trips that cycle through more months than the per-task open file limit."""
    indexed_months = enumerate(
        FIVE_YEAR_PERIODS * (TRIP_COUNT // len(FIVE_YEAR_PERIODS))
    )
    return [
        trip(datetime(year, month, 15), vendorid=i, year=year, month=month)
        for i, (year, month) in indexed_months
    ]


def get_writer_tasks(stored_df):
    """Return (writer task, year, month) for each row, identifying the task by file name."""
    rows = values(stored_df, "_metadata.file_name", "year", "month")
    return [
        (file_name.partition(".")[0], year, month) for file_name, year, month in rows
    ]


def assert_tasks_below_open_file_limit(stored_df):
    rows = get_writer_tasks(stored_df)
    assert len(rows) == TRIP_COUNT
    assert max(Counter(task for task, *_ in set(rows)).values()) < 32


def capture_executed_plans(spark, job):
    """Run a job and return the physical plan and modified configs of each SQL execution."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query():
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = run_marker_query() + 1
    job()
    execution_options = map(
        status_store.execution, range(first_execution_id, run_marker_query())
    )
    executions = [option.get() for option in execution_options if option.isDefined()]
    return [
        e.physicalPlanDescription() + e.modifiedConfigs().toString() for e in executions
    ]


def assert_months_are_written_unsorted(spark, query, extract):
    plans = capture_executed_plans(spark, lambda: query(spark, extract))
    write_plans = [plan for plan in plans if "__partition_columns" in plan]
    assert write_plans
    assert not any(re.search(r"year#\d+ ASC", plan) for plan in write_plans)
    assert all("maxConcurrentOutputFileWriters -> 32" in plan for plan in write_plans)


@pytest.mark.parametrize(
    ("given", "used"), [("1g", 16 << 20), ("2MB", 2 << 20), ("300", 300)]
)
def test_limit_task_size_preserves_stricter_session_settings(spark, given, used):
    split_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    with session.session_settings(spark, {split_key: given, partitions_key: "7"}):
        with session.limit_task_size(spark, rows=1):
            assert (spark.conf.get(split_key), spark.conf.get(partitions_key)) == (
                str(used),
                "7",
            )
        assert spark.conf.get(split_key) == given


def test_large_batch_dedup_uses_more_tasks_than_state_partitions(
    spark, extract, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(dedup, "_state_partitions", lambda *_: 1)
    stored_df = dedup.stream_trip_dedup(spark, extract)
    assert stored_df.count() == TRIP_COUNT
    assert len(stored_df.inputFiles()) > 5


def test_state_partitions_are_sized_for_at_most_one_million_trips(spark):
    assert dedup._state_partitions(spark, 2_000_000_001) == 2_001


def test_bronze_backfill_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(spark, bronze.bronze_backfill, extract)


def test_task_over_open_file_limit_writes_one_file_per_month(spark, lake):
    months = [(year, month) for year in range(2020, 2024) for month in range(1, 13)]
    trips_df = make_df(
        spark, [trip(year=year, month=month) for year, month in months * 2]
    )
    assert lake.bronze.replace_months(trips_df.coalesce(1)) == months
    assert values(lake.bronze.read(), "year", "month") == sorted(months * 2)
    assert len(data_files(lake.bronze.path)) == len(months)


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context, second_context = (
        session.session_settings(spark, {key: "5"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None


def test_period_scan_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(spark, bronze.bronze_period_scan, extract)


def test_period_scan_writes_multi_year_input_in_small_tasks(
    spark, tmp_path, tiny_tasks
):
    trips = sorted(make_multi_year_trips(), key=lambda row: row[PICKUP])
    pq.write_table(
        make_arrow_table(trips, BRONZE),
        tmp_path / "bronze_trips.parquet",
        row_group_size=20,
    )
    months = ",".join(f"{year}-{month}" for year, month in FIVE_YEAR_PERIODS)
    stored_df = bronze.bronze_period_scan(spark, str(tmp_path), months)
    assert values(stored_df) == values(make_df(spark, trips))
    assert max(Counter(task for task, *_ in get_writer_tasks(stored_df)).values()) == 20


def test_retention_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(spark, retention.bronze_retention, extract)


def test_retention_stays_below_open_file_limit_with_mixed_months(
    spark, lake, mixed_extract, unmerged, monkeypatch
):
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    report_df = retention.bronze_retention(spark, mixed_extract)
    assert values(report_df) == [
        (*month, 10, 0, 10, "untouched") for month in FIVE_YEAR_PERIODS
    ]
    assert values(lake.bronze.read()) == values(make_df(spark, make_multi_year_trips()))
    assert_tasks_below_open_file_limit(lake.bronze.read())


def test_rebalance_skips_input_range_partitioned_by_year(spark):
    trips_df = make_df(spark, make_multi_year_trips()).repartitionByRange(5, "year")
    assert placement.rebalance_if_many_months(trips_df) is trips_df


def test_rebalance_by_month_caps_partitions_to_avoid_shuffle_buffering(spark, unmerged):
    with session.session_settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        assert (
            placement.rebalance_by_month(
                make_df(spark, [trip()])
            ).rdd.getNumPartitions()
            == 200
        )


def test_pickup_month_restatement_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(
        spark, corrections.pickup_month_restatement, extract
    )


def test_restatement_stays_below_open_file_limit_with_mixed_months(
    spark, lake, unmerged
):
    trips = make_multi_year_trips()
    trips[0][PICKUP] = datetime(2019, 2, 1)
    stored_df = corrections.store_by_pickup_month(
        make_df(spark, trips).coalesce(1), lake
    ).read()
    assert values(stored_df.filter("month != filed_month"), "vendorid", "month") == [
        (0, 2)
    ]
    assert_tasks_below_open_file_limit(stored_df)


def test_quarantine_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(
        spark, corrections.rejected_trip_quarantine, extract
    )


def test_quarantine_stays_below_open_file_limit_with_mixed_months(
    spark, lake, unmerged
):
    trips_df = make_df(
        spark, [*make_multi_year_trips(), trip(total_amount=0.0)]
    ).coalesce(1)
    valid, rejected = corrections.quarantine_rejects(
        trips_df, lake, get_periods(trips_df)
    )
    assert values(rejected.read(), "total_fault") == ["zero"]
    assert_tasks_below_open_file_limit(valid.read())


def test_column_profiles_group_timestamps_by_minute_and_keep_microsecond_precision(
    spark,
):
    times = [DEFAULT_PICKUP_TIME + timedelta(seconds=second) for second in range(3_000)]
    for start in (
        DEFAULT_PICKUP_TIME,
        datetime(1969, 12, 31, 23, 59),
        datetime(1582, 10, 10),
    ):
        times += [
            start + timedelta(seconds=second, microseconds=1)
            for second in (0, 1, 59, 60)
        ]
    trips_df = make_df(spark, [*map(trip, times * 2), trip(None)]).coalesce(1)
    with session.session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        profiles_df = column_profiles(trips_df)
        stats_by_column = {
            row.column_name: tuple(row)[3:] for row in profiles_df.collect()
        }
    assert stats_by_column[PICKUP] == (2 * len(times) + 1, 1, len(times))

    node = profiles_df._jdf.queryExecution().executedPlan()
    group_counts = []
    while node.children().nonEmpty():
        if "Aggregate" in node.nodeName():
            group_counts.append(node.metrics().apply("numOutputRows").value())
        node = node.children().head()
    assert 0 < max(group_counts) < len(times) / 10


def test_correction_merge_scales_key_shuffle_with_rows_in_target_months(
    spark, extract, tiny_tasks
):
    plans = capture_executed_plans(
        spark, lambda: corrections.trip_correction_merge(spark, extract)
    )
    partition_counts = re.findall(
        r"hashpartitioning\(.*vendorid#.*, (\d+)\), ENSURE", "".join(plans)
    )
    # January has 200 existing trips and one incoming trip.
    assert set(partition_counts) == {"11"}


def test_correction_merge_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(
        spark, corrections.trip_correction_merge, extract
    )


def test_duplicate_removal_scales_shuffle_with_row_count(spark, extract, tiny_tasks):
    plans = capture_executed_plans(
        spark, lambda: corrections.duplicate_trip_removal(spark, extract)
    )
    partition_counts = re.findall(
        rf"hashpartitioning\({PICKUP}#.*, (\d+)\), ENSURE", "".join(plans)
    )
    assert set(partition_counts) == {"30"}


def test_gold_publish_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(spark, releases.gold_atomic_publish, extract)


def test_gold_publish_id_check_scales_shuffle_with_row_count(
    spark, extract, tiny_tasks
):
    plans = capture_executed_plans(
        spark, lambda: releases.gold_atomic_publish(spark, extract)
    )
    assert re.search(r"hashpartitioning\(trip_id#\d+L, 30\)", "".join(plans))


def test_gold_backfill_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(spark, gold.gold_backfill, extract)


def test_gold_backfill_id_count_scales_shuffle_with_row_count(
    spark, extract, tiny_tasks
):
    plans = capture_executed_plans(
        spark, lambda: gold.gold_backfill(spark, extract).collect()
    )
    # One incoming trip has replaced January's 200 trips.
    assert re.search(r"hashpartitioning\(.*trip_id#\d+L, 21\)", "".join(plans))


def test_fact_build_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(spark, gold.gold_fact_build, extract)


def test_fact_build_stays_below_open_file_limit_with_mixed_months(
    spark, mixed_extract, unmerged
):
    stored_df = gold.gold_fact_build(spark, mixed_extract)
    unshuffled_df = gold.fact_rows(
        with_positions(extracts.bronze_trips(spark, mixed_extract))
    )
    assert values(stored_df) == values(unshuffled_df)
    assert_tasks_below_open_file_limit(stored_df)


def test_fact_stream_writes_without_sorting(spark, extract):
    assert_months_are_written_unsorted(spark, layers.stream_gold_fact, extract)


def test_fact_stream_stays_below_open_file_limit_with_mixed_months(
    spark, mixed_extract, unmerged
):
    stored_df = layers.stream_gold_fact(spark, mixed_extract)
    unshuffled_df = gold.fact_rows(
        with_positions(extracts.bronze_trips(spark, mixed_extract))
    )
    assert values(stored_df) == values(unshuffled_df)
    assert_tasks_below_open_file_limit(stored_df)


def test_orphan_file_path_is_not_url_decoded_per_row(spark, lake):
    lake.bronze.side_table("retired", "a b+c").replace_all(
        make_df(spark, [trip()] * 3).coalesce(1)
    )
    objects = list_objects(lake.root)
    expired_counts = []

    def count_expired_rows():
        orphans_df = retention.find_orphan_files(objects, lake, datetime(2030, 1, 1))
        expired_counts.extend(values(orphans_df, "expired_rows"))

    scans = [
        plan
        for plan in capture_executed_plans(spark, count_expired_rows)
        if "Scan parquet" in plan
    ]
    assert expired_counts == [3]
    assert scans and not any(
        "UrlCodec" in plan or "url_decode" in plan for plan in scans
    )
