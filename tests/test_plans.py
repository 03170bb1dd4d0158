"""Test the physical plan properties that the jobs rely on for performance at scale."""

import re

import pytest

from cabstar.models import tariff
from cabstar.plans.bronze import read_landing_tables
from cabstar.plans.gold import fact_rows
from cabstar.quality import columns, exploration, feeds, money
from cabstar.reports import demand, fleet, revenue, routes, star
from cabstar.session import session_settings
from tests.support import FEBRUARY, JANUARY, make_df, get_physical_plan, trip

AGGREGATING_JOBS = [
    columns.monthly_column_profile,
    columns.monthly_measure_drift,
    demand.hour_of_week_traffic,
    demand.zone_net_flow,
    demand.zone_rolling_demand,
    exploration.exploration_counts,
    feeds.late_trip_report,
    feeds.repeated_load_audit,
    feeds.vendor_feed_gaps,
    fleet.next_pickup_wait,
    fleet.peak_concurrent_trips,
    fleet.shareable_trips,
    money.reversal_matching,
    money.tip_amendment_report,
    revenue.airfield_trip_summary,
    revenue.borough_flow_matrix,
    revenue.monthly_revenue_trend,
    revenue.revenue_cube,
    routes.route_duration_percentiles,
    routes.top_routes_per_month,
    routes.zone_destination_concentration,
    tariff.fare_tariff_fit,
]


@pytest.fixture(autouse=True)
def planned_for_large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("job", AGGREGATING_JOBS)
def test_trips_are_scanned_once_and_aggregated_before_first_shuffle(
    spark, small_extract, job
):
    plan = get_physical_plan(job(spark, small_extract))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert ("source_file" in plan) == (job is feeds.repeated_load_audit)
    plan_above_scan, _ = plan.split("bronze_trips.parquet")
    pre_shuffle_plan = plan_above_scan.rpartition("Exchange")[2]
    assert "Aggregate" in pre_shuffle_plan


def test_report_scan_uses_column_pruning_and_predicate_pushdown(spark, small_extract):
    plan = get_physical_plan(
        routes.zone_destination_concentration(spark, small_extract)
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "trip_distance",
        "total_amount",
        "pulocationid",
        "dolocationid",
    }
    assert "GreaterThan(total_amount,0.0)" in plan


def test_quality_filter_is_pushed_down_to_conformed_bronze_scan(spark, lake):
    lake.bronze.replace_months(make_df(spark, [trip()]))
    plan = get_physical_plan(fact_rows(lake.bronze.read_conformed(positions=True)))
    assert "IsNotNull(trip_distance)" in plan and "source_file" not in plan


def test_month_filter_is_pushed_down_to_landing_table_scans(spark, small_extract):
    plan = get_physical_plan(
        read_landing_tables(spark, small_extract).rows([JANUARY, FEBRUARY])
    )
    pushed_filter = "In(file_name, [tripdata_2023-01.parquet,tripdata_2023-02.parquet])"
    assert plan.count(pushed_filter) == 2


def test_star_lookup_uses_broadcast_joins_without_shuffle(spark, small_extract):
    plan = get_physical_plan(star.trip_star_lookup(spark, small_extract))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
