"""Registry for ``cabstar report``: maps each report name to its function and input readers."""

from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame

from cabstar.cli.context import Context
from cabstar.models import anomalies, rhythms, tariff
from cabstar.operators.counts import table_counts
from cabstar.plans.bronze import IngestLog, ingested_totals
from cabstar.plans.gold import strict_fact_rows
from cabstar.plans.location_history import location_history_table, with_zones_at_pickup
from cabstar.quality import columns, exploration, feeds, keys, layouts, money
from cabstar.reports import demand, estimates, fleet, network, revenue, routes, star
from cabstar.sources.lake import Lake
from cabstar.sources.legacy_calendar import pickups_after_round_trip
from cabstar.streaming.day_closing import DayBook
from cabstar.streaming.spells import current_spells

TRIPS = Context.trips
FACT = Context.fact
ZONES = Context.zones
LAKE = attrgetter("lake")


def _layer_row_counts(lake: Lake) -> DataFrame:
    tables = (lake.bronze, lake.fact, lake.locations)
    return table_counts({table.path.name: table.read() for table in tables})


REPORTS = {
    "table-counts": (_layer_row_counts, LAKE),
    "schema": (lambda lake: layouts.stored_schema(lake.bronze), LAKE),
    "preview": (exploration.preview, TRIPS),
    "sample": (exploration.exploration_sample, TRIPS),
    "value-counts": (exploration.value_counts, TRIPS),
    "statistics": (exploration.measure_statistics, TRIPS),
    "quantiles": (estimates.measure_quantiles, TRIPS),
    "cleaning-funnel": (exploration.cleaning_funnel, TRIPS),
    "strict-fact": (strict_fact_rows, partial(TRIPS, positions=True)),
    "true-durations": (exploration.true_durations, TRIPS),
    "legacy-round-trip": (pickups_after_round_trip, TRIPS),
    "conversion-losses": (columns.conversion_losses, TRIPS),
    "column-profiles": (columns.column_profiles, TRIPS),
    "measure-drift": (columns.measure_drift, TRIPS),
    "reporting-lags": (feeds.reporting_lags, TRIPS),
    "feed-gaps": (feeds.feed_gaps, TRIPS),
    "load-overlaps": (feeds.load_overlaps, TRIPS),
    "total-gaps": (money.total_gaps, TRIPS),
    "reversals": (money.matched_reversals, TRIPS),
    "tip-amendments": (money.tip_amendments, TRIPS),
    "repeated-ids": (keys.repeated_trip_ids, FACT),
    "orphaned-locations": (keys.orphaned_locations, FACT, ZONES),
    "wide-trips": (star.with_locations, FACT, ZONES),
    "zones-at-pickup": (
        with_zones_at_pickup,
        TRIPS,
        lambda ctx: location_history_table(ctx.lake).read(),
    ),
    "revenue-trend": (revenue.revenue_trend, TRIPS, ZONES),
    "revenue-cube": (revenue.revenue_subtotals, TRIPS, ZONES),
    "borough-flows": (revenue.borough_flows, TRIPS, ZONES),
    "payment-mix": (revenue.payment_mix, TRIPS),
    "airfields": (revenue.airfield_traffic, TRIPS, ZONES),
    "busiest-routes": (routes.busiest_routes, TRIPS, ZONES),
    "route-durations": (routes.route_durations, TRIPS),
    "fare-outliers": (routes.fare_outliers, TRIPS),
    "destination-concentration": (routes.destination_concentration, TRIPS),
    "frequent-route-hours": (routes.frequent_route_times, TRIPS),
    "rolling-demand": (demand.rolling_demand, TRIPS),
    "demand-spikes": (demand.demand_spikes, TRIPS),
    "weekly-traffic": (demand.weekly_traffic, TRIPS, ZONES),
    "net-flows": (demand.net_flows, TRIPS, ZONES),
    "daily-peaks": (fleet.daily_peaks, TRIPS),
    "pickup-waits": (fleet.waits_after_dropoff, TRIPS),
    "shareable-trips": (fleet.sharing_potential, TRIPS),
    "flow-ranks": (network.flow_ranks, TRIPS),
    "fastest-paths": (network.fastest_paths, TRIPS),
    "catchment-groups": (network.catchment_groups, TRIPS),
    "tariffs": (tariff.monthly_tariffs, TRIPS),
    "rhythm-clusters": (rhythms.rhythm_clusters, TRIPS),
    "anomalies": (anomalies.anomaly_scores, TRIPS, ZONES),
    "ingest-log": (lambda lake: IngestLog.of(lake).latest(), LAKE),
    "ingested-totals": (ingested_totals, LAKE),
    "busy-spells": (current_spells, LAKE),
    "day-book": (lambda lake: DayBook.of(lake).statement(), LAKE),
}
