"""CLI command handlers. Each handler's docstring is used as its help text."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from cabstar.cli.context import (
    LANDING_OPTIONS,
    RESULT_OPTIONS,
    RETENTION_OPTIONS,
    WAREHOUSE_OPTIONS,
    Context,
)
from cabstar.cli.reports import REPORTS
from cabstar.errors import JobError
from cabstar.models import duration, forecast, tips
from cabstar.operators.counts import count_by
from cabstar.plans import (
    bronze,
    compaction,
    corrections,
    dimensions,
    full_run,
    gold,
    location_history,
    locations,
    maintenance,
    marts,
    mirror,
    retention,
    warehouse,
)
from cabstar.plans.releases import PublishedStar
from cabstar.quality import columns, feeds, folders, gate
from cabstar.reports import estimates
from cabstar.schemas import BRONZE, LANDING
from cabstar.session import materialize, limit_task_size
from cabstar.sources.zone_file import parse_zone_lines
from cabstar.streaming import dedup, layers, spells, totals
from cabstar.streaming.batches import parquet_stream
from cabstar.streaming.day_closing import DayBook

Action = Callable[[Context], None]

COMMANDS: dict[str, tuple[Action, Sequence[str | Mapping], Sequence[str]]] = {}

DERIVED_TABLES = {
    "distinct-trips": corrections.store_distinct_trips,
    "trips-by-pickup-month": corrections.store_by_pickup_month,
    "code-dimensions": dimensions.store_code_dimensions,
    "date-dimension": dimensions.store_date_dimension,
}

BRONZE_STREAMS = {
    "fact": layers.start_fact_stream,
    "hourly-demand": lambda trips, lake, interval: totals.start_hourly_demand(
        trips, lake.locations.read(), lake, interval
    ),
    "daily-totals": totals.start_daily_totals,
    "first-seen-trips": dedup.start_dedup,
    "busy-spells": spells.start_spell_tracking,
    "day-book": lambda trips, lake, interval: DayBook.of(lake).start(trips, interval),
}


def command(
    *required: str | Mapping, optional: Sequence[str] = ()
) -> Callable[[Action], Action]:
    """Register a command and its options. A mapping's keys become positional argument choices."""

    def register(action: Action) -> Action:
        COMMANDS[action.__name__.replace("_", "-")] = (action, required, optional)
        return action

    return register


@command("--months", optional=(*LANDING_OPTIONS, "--resume"))
def ingest(ctx: Context) -> None:
    """Ingest the landing files for the given months into bronze."""
    results = bronze.ingest_months(
        ctx.landing, ctx.lake, ctx.months, ctx.options.resume
    )
    bronze.require_ingested(results)


@command("--months", optional=("--zone-file",))
def build_gold(ctx: Context) -> None:
    """Build the given months' fact partitions from bronze and the dimension from the zone file."""
    gold.build_gold(
        ctx.trips(positions=True), ctx.delivered_zones(), ctx.lake, ctx.months
    )


@command(optional=("--listing", "--zone-file"))
def refresh_gold(ctx: Context) -> None:
    """Build only the fact partitions that are missing or older than their bronze source."""
    stale_months = folders.months_to_build(ctx.objects(), ctx.lake.subject)
    trips = ctx.lake.bronze.read_conformed(stale_months, positions=True)
    gold.build_gold(trips, ctx.delivered_zones(), ctx.lake, stale_months)


@command(optional=("--months", "--published", *WAREHOUSE_OPTIONS))
def load_warehouse(ctx: Context) -> None:
    """Validate the star schema's keys and load it into the warehouse, in full or by month."""
    rejected = warehouse.refused_trips(ctx.lake)
    warehouse.load_star(
        ctx.warehouse, ctx.whole_fact(), ctx.zones(), rejected, ctx.months
    )


@command(
    "--months",
    optional=(*LANDING_OPTIONS, "--zone-file", *WAREHOUSE_OPTIONS, *RESULT_OPTIONS),
)
def run(ctx: Context) -> None:
    """Ingest, build and load the given months, then reconcile row counts across layers."""
    zones = ctx.delivered_zones()
    ctx.deliver(
        full_run.run_all_stages(ctx.landing, zones, ctx.lake, ctx.warehouse, ctx.months)
    )


@command(optional=("--months", *WAREHOUSE_OPTIONS, *RESULT_OPTIONS))
def mirror_fact(ctx: Context) -> None:
    """Insert missing rows into the warehouse's fact table mirror, or reload the given months."""
    load_args = (ctx.warehouse, mirror.FACT_MIRROR_BY_MONTH, ctx.fact())
    if ctx.months:
        ctx.deliver(mirror.reload_months(*load_args, ctx.months))
    else:
        ctx.deliver(mirror.load_missing_rows(*load_args))


@command(optional=(*WAREHOUSE_OPTIONS, *RESULT_OPTIONS))
def read_warehouse(ctx: Context) -> None:
    """Read the star schema from the warehouse and summarise it by month and borough."""
    ctx.deliver(warehouse.star_summary(ctx.warehouse))


@command(optional=("--published", *WAREHOUSE_OPTIONS, *RESULT_OPTIONS))
def audit_warehouse(ctx: Context) -> None:
    """Reconcile the warehouse fact table against gold, value by value."""
    rejected = warehouse.refused_trips(ctx.lake).read()
    ctx.deliver(
        warehouse.reconcile_fact_content(ctx.warehouse, ctx.fact(), refused=rejected)
    )


@command("--dataset", optional=("--months", "--published", "--disposition"))
def load_catalog(ctx: Context) -> None:
    """Load the catalog fact table with the given write disposition and overwrite the dimension."""
    target = ctx.warehouse
    disposition = ctx.options.disposition
    result = warehouse.load_table(target, warehouse.PLAIN_FACT, ctx.fact(), disposition)
    if result.outcome == "refused":
        raise JobError(f"the fact table already has {result.table_rows} rows")
    warehouse.load_table(target, warehouse.DIM_LOCATION, ctx.zones(), "truncate")


@command("--months", optional=(*LANDING_OPTIONS, *RESULT_OPTIONS))
def check_layouts(ctx: Context) -> None:
    """Check the given months' landing files for drift from the declared schema."""
    files = (ctx.landing.file(period) for period in ctx.months)
    dfs_by_file = {file.name: ctx.spark.read.parquet(file.uri) for file in files}
    ctx.deliver(columns.detect_schema_drift(dfs_by_file))


@command("--months", optional=(*LANDING_OPTIONS, *RESULT_OPTIONS))
def check_delivery(ctx: Context) -> None:
    """Check the given months' landing files against bronze history and fail on anomalies."""
    history = ctx.lake.bronze.read_conformed()
    incoming = ctx.landing.rows(ctx.months)
    check_results = materialize(gate.check_delivery_quality(history, incoming))
    ctx.deliver(check_results)
    if blocked_months := gate.get_blocked_months(check_results, ctx.months):
        raise JobError(f"not fit to ingest: {', '.join(map(str, blocked_months))}")


@command("--months", optional=(*LANDING_OPTIONS, *RESULT_OPTIONS))
def diff_delivery(ctx: Context) -> None:
    """Show the rows that the given months' landing files would add to or remove from bronze."""
    ctx.deliver(feeds.delivery_changes(ctx.trips(), ctx.landing.rows(ctx.months)))


@command("--months", optional=LANDING_OPTIONS)
def merge_corrections(ctx: Context) -> None:
    """Upsert trips from the given months' landing files into bronze."""
    corrections.merge_corrections(ctx.lake.bronze, ctx.landing.rows(ctx.months))


@command(optional=("--zone-file", *RESULT_OPTIONS))
def diff_zones(ctx: Context) -> None:
    """Show the zones changed by the zone file, with the affected trips and revenue."""
    incoming_zones, _ = parse_zone_lines(ctx.zone_lines())
    ctx.deliver(locations.change_impact(ctx.zones(), incoming_zones, ctx.trips()))


@command(optional=RESULT_OPTIONS)
def infer_zones(ctx: Context) -> None:
    """Add an inferred member to the dimension for each id found only in the fact table."""
    ctx.deliver(
        locations.infer_locations(ctx.lake.locations, ctx.fact()).filter("inferred")
    )


@command(optional=("--zone-file", *RESULT_OPTIONS))
def merge_zones(ctx: Context) -> None:
    """Upsert the zone file into the dimension, keeping ids that are missing from the file."""
    ctx.deliver(locations.upsert_locations(ctx.lake.locations, ctx.delivered_zones()))


@command("--effective", optional=("--zone-file",))
def version_zones(ctx: Context) -> None:
    """Apply the zone file to the history table, which is seeded from the current dimension."""
    history = location_history.location_history_table(ctx.lake)
    location_history.initialize_history(history, ctx.zones())
    location_history.update_history(
        history, ctx.delivered_zones(), ctx.options.effective
    )


@command("--months")
def quarantine(ctx: Context) -> None:
    """Split the given months of bronze into valid and rejected trips."""
    corrections.quarantine_rejects(ctx.trips(), ctx.lake, ctx.months)


@command("--months")
def refresh_mart(ctx: Context) -> None:
    """Refresh the daily zone mart from the given months of bronze."""
    marts.DailyZoneMart.of(ctx.lake).refresh(ctx.trips(), ctx.months)


@command(DERIVED_TABLES)
def derive(ctx: Context) -> None:
    """Rebuild a derived table from the full bronze table."""
    DERIVED_TABLES[ctx.options.name](ctx.trips(), ctx.lake)


@command("--by", optional=("--months", *RESULT_OPTIONS))
def count(ctx: Context) -> None:
    """Count bronze rows grouped by the given columns."""
    ctx.deliver(count_by(ctx.trips(), *ctx.options.by))


@command(optional=("--months", *RESULT_OPTIONS))
def count_distinct(ctx: Context) -> None:
    """Refresh the months' sketches, then estimate distinct trips and routes from all sketches."""
    sketches = estimates.store_distinct_sketches(ctx.trips(), ctx.lake)
    ctx.deliver(estimates.distinct_estimates(sketches.read()))


@command("--months", optional=("--zone-file",))
def publish(ctx: Context) -> None:
    """Stage the given months and the dimension, then publish them atomically as a release."""
    fact = gold.fact_rows(ctx.trips(positions=True))
    print(
        f"release {PublishedStar.of(ctx.lake).publish(fact, ctx.delivered_zones()).number}"
    )


@command("--release")
def restore(ctx: Context) -> None:
    """Republish an earlier release."""
    print(f"release {PublishedStar.of(ctx.lake).restore(ctx.options.release).number}")


@command(optional=("--months",))
def rekey(ctx: Context) -> None:
    """Write a copy of the fact table with ids that are unique across months."""
    gold.rekey_fact(ctx.fact(), ctx.lake)


@command()
def compact(ctx: Context) -> None:
    """Compact bronze and fact files, merging differently named partitions of the same month."""
    for table in (ctx.lake.bronze, ctx.lake.fact):
        compaction.compact(table)


@command(optional=("--listing", *RETENTION_OPTIONS, *RESULT_OPTIONS))
def expire_rows(ctx: Context) -> None:
    """Delete expired rows from bronze and mark orphan files with expired rows for deletion."""
    retention_args = (ctx.as_of, ctx.options.max_age_days)
    ctx.deliver(retention.expire_rows(ctx.lake.bronze, *retention_args))
    retention.mark_expired_orphan_files(ctx.objects(), ctx.lake, *retention_args)


@command(optional=(*RETENTION_OPTIONS, *RESULT_OPTIONS))
def maintain(ctx: Context) -> None:
    """Compact bronze, expire old rows across the lake, and rebuild the fact table, keeping ids."""
    ctx.deliver(
        maintenance.maintain_lake(ctx.lake, ctx.as_of, ctx.options.max_age_days)
    )


@command(optional=("--listing", *RETENTION_OPTIONS, *RESULT_OPTIONS))
def list_expired(ctx: Context) -> None:
    """Check stored objects against the retention period and write the list of those to delete."""
    max_age_days = ctx.options.max_age_days
    ctx.deliver(
        retention.mark_expired_objects(ctx.objects(), ctx.lake, ctx.as_of, max_age_days)
    )


@command(optional=("--listing", "--as-of", *RESULT_OPTIONS))
def list_leftovers(ctx: Context) -> None:
    """Find objects left in storage by failed writes."""
    ctx.deliver(folders.find_leftover_objects(ctx.objects(), ctx.as_of))


@command(optional=("--listing", *RESULT_OPTIONS))
def audit_folders(ctx: Context) -> None:
    """Find the monthly partitions that need compaction."""
    ctx.deliver(folders.folder_health(ctx.objects(), ctx.lake.subject))


@command(optional=("--listing", *RESULT_OPTIONS))
def check_freshness(ctx: Context) -> None:
    """Find the fact partitions that are missing or older than their bronze source."""
    ctx.deliver(folders.gold_freshness(ctx.objects(), ctx.lake.subject))


@command(REPORTS, optional=("--months", "--published", *RESULT_OPTIONS))
def report(ctx: Context) -> None:
    """Run a data quality check or a report on the lake's tables."""
    build_report, *readers = REPORTS[ctx.options.name]
    ctx.deliver(build_report(*(read(ctx) for read in readers)))


@command("--score-from", optional=RESULT_OPTIONS)
def predict_durations(ctx: Context) -> None:
    """Train a trip duration model on earlier months and score later ones."""
    ctx.deliver(duration.predicted_durations(ctx.trips(), ctx.options.score_from))


@command("--score-from", optional=RESULT_OPTIONS)
def predict_tips(ctx: Context) -> None:
    """Train a high-tip classifier on earlier months and score later ones."""
    ctx.deliver(
        tips.predict_tip_probabilities(ctx.trips(), ctx.zones(), ctx.options.score_from)
    )


@command("--first-day", optional=RESULT_OPTIONS)
def forecast_demand(ctx: Context) -> None:
    """Forecast four weeks of daily pickups for each zone."""
    ctx.deliver(forecast.demand_forecast(ctx.trips(), ctx.options.first_day))


@command("--landing", optional=("--every",))
def stream_landing(ctx: Context) -> None:
    """Stream rows from a landing folder into bronze. Each row must include its file_name."""
    stream_df = parquet_stream(ctx.spark, ctx.options.landing, LANDING)
    layers.start_bronze_stream(
        stream_df, ctx.lake, ctx.options.every
    ).awaitTermination()


@command(BRONZE_STREAMS, optional=("--every",))
def stream_bronze(ctx: Context) -> None:
    """Incrementally update a table from the files appended to bronze."""
    stream_df = parquet_stream(ctx.spark, ctx.lake.bronze.path.uri, BRONZE)
    start_query = BRONZE_STREAMS[ctx.options.name]
    with (
        limit_task_size(ctx.spark)
        if start_query is dedup.start_dedup
        else nullcontext()
    ):
        start_query(stream_df, ctx.lake, ctx.options.every).awaitTermination()
