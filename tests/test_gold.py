import pytest

from cabstar.errors import KeyViolationError
from cabstar.operators.trip_ids import BLOCK_SIZE, reassign_trip_ids
from cabstar.plans.gold import build_gold, fact_rows, gold_rekey, rekey_fact
from cabstar.plans.releases import PublishedStar
from cabstar.schemas import FACT
from cabstar.session import session_settings
from cabstar.sources.landing import SPARK_ERRORS
from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    assert_matches_sql,
    data_files,
    make_fact_row,
    make_df,
    get_physical_plan,
    trip,
    values,
    make_zone_df,
)


def run_gold_build(lake, *periods):
    bronze_df = lake.bronze.read_conformed(periods, positions=True)
    return build_gold(bronze_df, make_zone_df(lake.spark, 1, 2), lake, periods)


def build_fact_from_trips(lake, trips):
    periods = lake.bronze.replace_months(make_df(lake.spark, trips))
    return fact_rows(lake.bronze.read_conformed(periods, positions=True))


def test_trip_ids_are_unique_and_stable_across_input_splits(spark, lake):
    trips = [trip(month=month, vendorid=i % 3) for month in (1, 2) for i in range(50)]
    lake.bronze.replace_months(make_df(spark, trips).repartition(3))
    run_gold_build(lake, JANUARY, FEBRUARY)
    initial_rows = values(lake.fact.read())
    january_files = data_files(lake.fact.path / JANUARY.folder)
    assert len({row[0] for row in initial_rows}) == 100

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert run_gold_build(lake, FEBRUARY) == [FEBRUARY]
    assert values(lake.fact.read()) == initial_rows
    assert data_files(lake.fact.path / JANUARY.folder) == january_files


def test_fact_build_does_not_shuffle_trips(lake):
    plan = get_physical_plan(build_fact_from_trips(lake, [trip()]))
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_empty_month_is_skipped_but_dimension_is_built(lake, caplog):
    assert run_gold_build(lake, MARCH) == []
    assert "2023-03: skipped" in caplog.text
    assert values(lake.locations.read(), "location_id") == [1, 2]


def test_new_ids_do_not_collide_with_existing_ids_in_same_block(spark, lake):
    used_id = JANUARY.number * BLOCK_SIZE + 1
    lake.fact.replace_months(make_df(spark, [make_fact_row(used_id, year=2020)], FACT))
    lake.bronze.replace_months(make_df(spark, [trip()] * 3))
    for _ in range(2):
        run_gold_build(lake, JANUARY)
        assert values(lake.fact.read(), "trip_id") == [
            used_id,
            used_id + 1,
            used_id + 2,
            used_id + 3,
        ]


def test_exhausted_id_block_raises_instead_of_overflowing(spark, lake):
    last_id = FEBRUARY.number * BLOCK_SIZE - 1
    lake.fact.replace_months(make_df(spark, [make_fact_row(last_id, year=2020)], FACT))
    lake.bronze.replace_months(make_df(spark, [trip()]))
    with pytest.raises(SPARK_ERRORS, match="ran out of trip ids"):
        run_gold_build(lake, JANUARY)


def test_rekey_preserves_rows_and_assigns_unique_ids(spark, awkward_extract):
    rekeyed_df = gold_rekey(spark, awkward_extract)
    sql = "SELECT year, month, trip_id AS old_trip_id, pickup_time, total_amount FROM gold_trips"
    assert_matches_sql(rekeyed_df.drop("trip_id"), awkward_extract, sql)
    ids = values(rekeyed_df, "trip_id")
    assert ids[0] >= 0 and len(set(ids)) == len(ids)


def test_reassigned_ids_are_independent_of_row_order_and_other_months(spark, lake):
    mid_block_ids = range(BLOCK_SIZE // 2 - 1000, BLOCK_SIZE // 2 + 2000)
    january_rows = [
        make_fact_row(trip_id) for trip_id in (*range(-5, 2000), *mid_block_ids)
    ]
    fact_df = make_df(
        spark,
        january_rows + [make_fact_row(trip_id, month=2) for trip_id in range(9)],
        FACT,
    )
    rekey_fact(fact_df, lake)
    mapping_df = spark.read.parquet(lake.path("gold", "trip_id_mapping").uri).filter(
        "month = 1"
    )
    january_df = reassign_trip_ids(
        make_df(spark, january_rows[::-1], FACT).repartition(7)
    )
    assert values(january_df, "old_trip_id", "trip_id") == values(
        mapping_df, "old_trip_id", "trip_id"
    )


def test_releases_support_snapshot_isolation_and_rollback(spark, lake):
    star = PublishedStar.of(lake)
    assert star.current() is None
    first_release = star.publish(
        build_fact_from_trips(lake, [trip(), trip(month=2)]), make_zone_df(spark, 1)
    )
    snapshot_df = star.fact(first_release)
    star.publish(
        build_fact_from_trips(lake, [trip(month=2, vendorid=9)]),
        make_zone_df(spark, 1, 2),
    )

    assert values(snapshot_df, "vendor_id") == [1, 1]
    assert values(star.fact(star.current()), "month", "vendor_id") == [(1, 1), (2, 9)]
    assert star.dimension(star.current()).count() == 2
    assert star.restore(first_release.number).number == 3
    assert values(star.fact(star.current()), "vendor_id") == [1, 1]
    assert star.dimension(star.current()).count() == 1


def test_build_that_fails_validation_is_not_published(spark, lake):
    star = PublishedStar.of(lake)
    first_release = star.publish(
        build_fact_from_trips(lake, [trip()]), make_zone_df(spark, 1)
    )
    with pytest.raises(KeyViolationError):
        star.publish(
            build_fact_from_trips(lake, [trip(vendorid=9)]), make_zone_df(spark, 1, 1)
        )
    assert star.current() == first_release
    assert values(star.fact(first_release), "vendor_id") == [1]


def test_publish_fails_on_concurrent_write_conflict(spark, lake, monkeypatch):
    star = PublishedStar.of(lake)
    first_release = star.publish(
        build_fact_from_trips(lake, [trip()]), make_zone_df(spark, 1)
    )
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(PublishedStar, "current", lambda self: None)
        star.publish(
            build_fact_from_trips(lake, [trip(month=2)]), make_zone_df(spark, 1)
        )
    assert star.current() == first_release
