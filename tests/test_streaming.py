"""Test each streaming job across several micro-batches, with a mid-batch failure and restart."""

from datetime import date, datetime
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from cabstar.errors import JobError
from cabstar.plans.compaction import compact
from cabstar.plans.corrections import merge_corrections
from cabstar.plans.gold import build_fact, gold_fact_build
from cabstar.schemas import BRONZE, PERIOD
from cabstar.sources import extracts
from cabstar.sources.storage import StoragePath
from cabstar.sources.tables import MonthlyTable
from cabstar.streaming import dedup, layers, spells, totals
from cabstar.streaming.batches import BatchLog, parquet_stream
from cabstar.streaming.day_closing import DayBook, stream_day_closing
from tests.awkward import generate_edge_case_tables
from tests.support import (
    EXTRACT_SCHEMAS,
    JANUARY,
    assert_matches_sql,
    data_files,
    make_df,
    read_reference_sql,
    inject_failure_at_call,
    trip,
    values,
    write_parquet,
)


@pytest.fixture
def arrivals(spark, tmp_path):
    """Return a function that adds a Parquet file to a folder and reads the folder as a stream."""
    source_dir = tmp_path / "arrivals"

    def add_batch(rows, schema=BRONZE):
        write_parquet(
            source_dir / f"{len(data_files(source_dir))}.parquet", rows, schema
        )
        return parquet_stream(spark, str(source_dir), schema)

    return add_batch


@pytest.fixture
def run_with_a_stop(arrivals, monkeypatch):
    """Stream a table in three batches, failing the second just after a call to the given method."""

    def run(start_query, owner, method, call=1, table="bronze_trips", order=None):
        rows = generate_edge_case_tables()[table]
        schema = EXTRACT_SCHEMAS[table]
        rows = sorted(rows, key=order) if order else rows
        batch_size = len(rows) // 3
        start_query(arrivals(rows[:batch_size], schema)).awaitTermination()
        with (
            monkeypatch.context() as patch,
            pytest.raises(StreamingQueryException, match="Stopped"),
        ):
            inject_failure_at_call(patch, owner, method, call, after=True)
            start_query(
                arrivals(rows[batch_size : 2 * batch_size], schema)
            ).awaitTermination()
        start_query(arrivals(rows[2 * batch_size :], schema)).awaitTermination()

    return run


@pytest.mark.parametrize("move", [1, 4])
def test_fact_stream_is_exactly_once_with_unique_ids(
    lake, run_with_a_stop, awkward_extract, move
):
    run_with_a_stop(
        partial(layers.start_fact_stream, lake=lake), StoragePath, "move_to", move
    )
    fact_df = lake.fact.read()
    sql = read_reference_sql(gold_fact_build, "fact_without_ids")
    assert_matches_sql(fact_df.drop("trip_id"), awkward_extract, sql)
    trip_ids = values(fact_df, "trip_id")
    assert len(set(trip_ids)) == len(trip_ids)


def test_streamed_ids_do_not_collide_with_batch_build_ids(spark, lake, arrivals):
    lake.bronze.replace_months(make_df(spark, [trip()] * 3))
    build_fact(lake.bronze.read_conformed(positions=True), lake.fact, [JANUARY])
    layers.start_fact_stream(arrivals([trip()] * 3), lake).awaitTermination()
    assert len(set(values(lake.fact.read(), "trip_id"))) == 6


def test_partitions_consumed_by_stream_cannot_be_rewritten(spark, lake):
    def run_fact_stream():
        stream_df = parquet_stream(spark, lake.bronze.path.uri, BRONZE)
        layers.start_fact_stream(stream_df, lake).awaitTermination()

    lake.bronze.replace_months(make_df(spark, [trip()] * 4).repartition(2))
    run_fact_stream()
    with pytest.raises(JobError, match="a stream has read 2023-01"):
        compact(lake.bronze)
    with pytest.raises(JobError, match="a stream has read 2023-01"):
        merge_corrections(lake.bronze, make_df(spark, [trip()]))
    merge_corrections(lake.bronze, make_df(spark, [trip(month=2)]))
    run_fact_stream()
    assert values(lake.fact.read(), "month") == [1, 1, 1, 1, 2]


def test_hourly_demand_is_idempotent_on_replay(
    spark, lake, run_with_a_stop, awkward_extract
):
    zones_df = extracts.zones(spark, awkward_extract)
    start_query = partial(totals.start_hourly_demand, zones=zones_df, lake=lake)
    run_with_a_stop(start_query, MonthlyTable, "replace_all")
    stored_df = totals.hourly_demand_table(lake).read().drop(*PERIOD)
    assert_matches_sql(
        stored_df,
        awkward_extract,
        read_reference_sql(totals.stream_hourly_borough_demand),
    )


@pytest.mark.parametrize(
    ("owner", "method", "call", "order"),
    [
        (MonthlyTable, "replace_months", 1, None),
        (StoragePath, "move_to", 2, itemgetter("year", "month")),
    ],
)
def test_daily_totals_are_idempotent_on_replay(
    lake, run_with_a_stop, awkward_extract, owner, method, call, order
):
    run_with_a_stop(
        partial(totals.start_daily_totals, lake=lake), owner, method, call, order=order
    )
    stored_df = totals.daily_totals_table(lake).read().drop(*PERIOD)
    assert_matches_sql(
        stored_df,
        awkward_extract,
        read_reference_sql(totals.stream_daily_totals_upsert),
    )


def test_busy_spell_tracking_is_idempotent_on_replay(
    lake, run_with_a_stop, awkward_extract
):
    run_with_a_stop(
        partial(spells.start_spell_tracking, lake=lake), StoragePath, "create_text"
    )
    sql = read_reference_sql(spells.stream_zone_busy_spells)
    assert_matches_sql(spells.current_spells(lake), awkward_extract, sql)


def test_dedup_state_persists_across_restarts(lake, run_with_a_stop, awkward_extract):
    run_with_a_stop(partial(dedup.start_dedup, lake=lake), BatchLog, "write")
    stored_df = dedup.first_seen_trips_table(lake).read()
    assert_matches_sql(
        stored_df, awkward_extract, read_reference_sql(dedup.stream_trip_dedup)
    )


def test_dedup_normalizes_floats_and_distinguishes_null_positions(lake, arrivals):
    nan = float("nan")
    first_batch = [trip(extra=0.0, mta_tax=nan), trip(extra=None, mta_tax=7.0)]
    second_batch = [
        trip(extra=-0.0, mta_tax=-nan, month=2),
        trip(extra=7.0, mta_tax=None),
    ] * 2
    for rows in (first_batch, second_batch):
        dedup.start_dedup(arrivals(rows), lake).awaitTermination()
    assert values(dedup.first_seen_trips_table(lake).read(), "extra") == [
        None,
        0.0,
        7.0,
    ]


@pytest.mark.parametrize(
    ("owner", "method"), [(BatchLog, "write"), (StoragePath, "create_text")]
)
def test_day_closing_is_idempotent_on_replay(
    lake, run_with_a_stop, awkward_extract, owner, method
):
    store = DayBook.of(lake)
    run_with_a_stop(store.start, owner, method, order=itemgetter("ingestion_timestamp"))
    assert_matches_sql(
        store.statement(), awkward_extract, read_reference_sql(stream_day_closing)
    )


def test_closed_days_are_immutable_and_invalid_pickup_times_do_not_close_days(
    lake, arrivals
):
    def make_trip(pickup_day, ingestion_day, year=2023):
        return trip(
            datetime(year, 1, pickup_day),
            ingestion_timestamp=datetime(2023, 1, ingestion_day),
        )

    store = DayBook.of(lake, grace_days=3)
    future_trip = make_trip(1, ingestion_day=2, year=2041)
    store.start(
        arrivals([make_trip(1, ingestion_day=2), future_trip])
    ).awaitTermination()
    assert store.closed_days.read().isEmpty()
    store.start(
        arrivals([make_trip(1, ingestion_day=4), make_trip(5, ingestion_day=5)])
    ).awaitTermination()
    store.start(arrivals([make_trip(1, ingestion_day=3)])).awaitTermination()

    assert values(store.closed_days.read()) == [(date(2023, 1, 1), 2, 20.0)]
    assert values(store.open_days(), "pickup_date") == [date(2023, 1, 5)]
    assert values(store.corrections.read(), "reason") == ["absurd_clock", "late"]
