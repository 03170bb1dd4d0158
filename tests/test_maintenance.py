import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from cabstar.plans import compaction
from cabstar.plans.corrections import (
    merge_corrections,
    quarantine_rejects,
    store_by_pickup_month,
    store_distinct_trips,
)
from cabstar.plans.gold import build_fact
from cabstar.plans.maintenance import maintain_lake
from cabstar.plans.marts import DailyZoneMart
from cabstar.plans.retention import (
    deletion_list_table,
    expire_rows,
    mark_expired_objects,
)
from cabstar.quality.folders import months_to_build
from cabstar.schemas import STORED_OBJECTS, TRIP
from cabstar.sources.lake import Lake
from cabstar.sources.listing import list_objects
from cabstar.sources.storage import StoragePath
from tests.support import (
    FEBRUARY,
    BRONZE_FILE_SCHEMA,
    JANUARY,
    MARCH,
    DEFAULT_PICKUP_TIME,
    Stopped,
    data_files,
    make_df,
    inject_failure_at_call,
    trip,
    values,
    write_parquet,
)

AS_OF = datetime(2023, 6, 1)


def get_rebuilt_fact_rows(lake):
    build_fact(lake.bronze.read_conformed(positions=True), lake.fact)
    return set(values(lake.fact.read()))


@pytest.fixture
def scattered(lake):
    """Bronze table with four January files across month=1 and month=01, and one February file."""
    names = ["month=1/a", "month=1/b", "month=01/a", "month=01/b", "month=02/a"]
    for vendor_id, name in enumerate(names):
        trips = [trip(vendorid=vendor_id)] * 20
        write_parquet(lake.bronze.path / f"year=2023/{name}.parquet", trips, TRIP)
    return lake.bronze


def test_compaction_merges_partition_path_variants_and_skips_compacted_months(
    scattered,
):
    rows = values(scattered.read())
    february_files = data_files(scattered.path / FEBRUARY.folder)
    assert compaction.compact(scattered) == [JANUARY]
    report = values(
        compaction.folder_report(scattered), "folder", "row_count", "data_files"
    )
    assert report == [(JANUARY.folder, 80, 1), (FEBRUARY.folder, 20, 1)]
    assert values(scattered.read()) == rows
    assert data_files(scattered.path / FEBRUARY.folder) == february_files
    assert len(data_files(scattered.path / "_retired")) == 4
    assert compaction.compact(scattered) == []


def test_compaction_uses_target_file_size(scattered):
    compaction.compact(
        scattered, target_bytes=2 * (scattered.path / FEBRUARY.folder).size() + 50
    )
    assert len(data_files(scattered.path / JANUARY.folder)) == 2


def test_compaction_preserves_columns_and_values_outside_declared_schema(spark, lake):
    schema = {"PULocationID": "bigint", "weather": "string"}
    for name in ("a", "b"):
        file = lake.bronze.path / f"year=2023/month=1/{name}.parquet"
        write_parquet(file, [{"pulocationid": 2**40, "weather": name}], schema)
    compaction.compact(lake.bronze)
    compacted_df = spark.read.parquet((lake.bronze.path / JANUARY.folder).uri)
    assert values(compacted_df) == [(2**40, "a", 0), (2**40, "b", 1)]


def test_compaction_keeps_original_files_on_row_count_mismatch(scattered, monkeypatch):
    files = data_files(scattered.path / "year=2023")
    monkeypatch.setattr(
        type(scattered.read()), "coalesce", lambda df, num_partitions: df.limit(5)
    )
    with pytest.raises(RuntimeError, match="other row counts"):
        compaction.compact(scattered)
    assert data_files(scattered.path / "year=2023") == files


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_interrupted_compaction_recovers_on_next_run(scattered, monkeypatch, move):
    rows = values(scattered.read())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_at_call(patch, StoragePath, "move_to", move)
        compaction.compact(scattered)
    compaction.compact(scattered)
    assert values(scattered.read()) == rows
    assert len(data_files(scattered.path / "year=2023")) == 2


def test_retention_expires_rows_at_cutoff_and_skips_unaffected_partitions(spark, lake):
    as_of = datetime(2023, 6, 1)
    cutoff = as_of - timedelta(30)
    after_cutoff = as_of - timedelta(30, microseconds=-1)
    ingestions = [
        (1, cutoff),
        (2, cutoff),
        (2, after_cutoff),
        (2, after_cutoff),
        (3, after_cutoff),
    ]
    trips = [
        trip(month=month, ingestion_timestamp=timestamp)
        for month, timestamp in ingestions
    ]
    lake.bronze.replace_months(make_df(spark, trips))
    march_files = data_files(lake.bronze.path / MARCH.folder)

    assert values(expire_rows(lake.bronze, as_of, 30).drop("year")) == [
        (1, 1, 1, 0, "dropped"),
        (2, 3, 1, 2, "trimmed"),
        (3, 1, 0, 1, "untouched"),
    ]
    assert data_files(lake.bronze.path / MARCH.folder) == march_files
    assert values(expire_rows(lake.bronze, as_of, 30), "rows_expired") == [0, 0]


def test_dropped_partition_has_no_data_files_and_needs_no_rebuild(spark, lake):
    lake.bronze.replace_months(make_df(spark, [trip()]))
    get_rebuilt_fact_rows(lake)
    expire_rows(lake.bronze, AS_OF, 30)
    assert data_files(lake.bronze.path) == []
    assert months_to_build(list_objects(lake.root)) == []


def test_trip_ids_are_stable_across_compaction_append_and_merge(spark, lake, scattered):
    initial_rows = get_rebuilt_fact_rows(lake)
    compaction.compact(scattered)
    assert get_rebuilt_fact_rows(lake) == initial_rows

    write_parquet(
        scattered.path / JANUARY.folder / "0.parquet", [trip(vendorid=8)], TRIP
    )
    rows_after_append = get_rebuilt_fact_rows(lake)
    compaction.compact(scattered)
    merge_corrections(scattered, make_df(spark, [trip(vendorid=9)]))
    rows_after_merge = get_rebuilt_fact_rows(lake)
    assert initial_rows < rows_after_append < rows_after_merge
    assert len({row[0] for row in rows_after_merge}) == 102


def test_maintenance_leaves_expired_rows_only_in_files_on_the_deletion_list(
    spark, tmp_path
):
    lake = Lake.at(spark, str(tmp_path / "a lake+"))
    expired, recent = (
        {"ingestion_timestamp": AS_OF - timedelta(days)} for days in (30, 29)
    )
    rows_by_month = {
        1: [expired],
        2: [expired, recent],
        3: [recent],
        4: [{**recent, "total_amount": 0.0}],
    }
    for month, rows in rows_by_month.items():
        for vendor_id in range(3):
            trips = [trip(vendorid=vendor_id, **row) for row in rows]
            file = lake.bronze.path / f"year=2023/month={month}/{vendor_id}.parquet"
            write_parquet(file, trips, BRONZE_FILE_SCHEMA)
    retired_table = lake.bronze.side_table("retired", "earlier")
    retired_table.replace_all(
        make_df(spark, [trip(month=2, **expired), trip(month=3, **recent)])
    )
    (retired_table.path / JANUARY.folder / "empty.parquet").create_text("")
    initial_rows = get_rebuilt_fact_rows(lake)

    assert values(maintain_lake(lake, AS_OF, 30).drop("year")) == [
        (1, 3, 0, 0, 0, 0),
        (2, 3, 1, 3, 3, 3),
        (3, 0, 0, 3, 3, 3),
        (4, 0, 0, 3, 0, 0),
    ]
    assert set(values(lake.fact.read())) < initial_rows
    files = data_files(lake.bronze.path) + data_files(lake.fact.path)
    files_with_expired_rows = [
        os.path.relpath(file, lake.root.uri)
        for file in filter(os.path.getsize, data_files(lake.bronze.path))
        if expired in pq.ParquetFile(file).read(list(expired)).to_pylist()
    ]
    assert len(files_with_expired_rows) == 7
    assert (
        values(deletion_list_table(lake).read(), "object_path")
        == files_with_expired_rows
    )

    assert values(maintain_lake(lake, AS_OF, 30).filter("month = 2"), "kept_ids") == [3]
    mark_expired_objects(list_objects(lake.root), lake, AS_OF, 30)
    assert data_files(lake.bronze.path) + data_files(lake.fact.path) == files
    assert (
        values(deletion_list_table(lake).read(), "object_path")
        == files_with_expired_rows
    )


def test_only_expired_objects_in_retention_scope_are_marked_for_deletion(spark, lake):
    age_days_by_path = {
        "landing/cab/old": 10,
        "landing/cab/new": 9,
        "gold/cab/dim_location/old": 99,
    }
    rows = [
        {
            "object_path": path,
            "size_bytes": 1,
            "created_at": DEFAULT_PICKUP_TIME - timedelta(age),
        }
        for path, age in age_days_by_path.items()
    ]
    mark_expired_objects(
        make_df(spark, rows, STORED_OBJECTS), lake, DEFAULT_PICKUP_TIME, max_age_days=10
    )
    assert values(deletion_list_table(lake).read()) == [("landing/cab/old", 1, 10)]


def test_merge_corrections_is_idempotent(spark, lake):
    existing_trips = [
        trip(),
        trip(),
        trip(vendorid=None),
        trip(vendorid=2),
        trip(month=2),
    ]
    lake.bronze.replace_months(make_df(spark, existing_trips))
    february_files = data_files(lake.bronze.path / FEBRUARY.folder)
    corrections_df = make_df(
        spark,
        [trip(vendorid=vendor_id, tip_amount=5.0) for vendor_id in (1, None, 3, 3)],
    )
    for _ in range(2):
        assert merge_corrections(lake.bronze, corrections_df) == [JANUARY]
        merged_rows = values(lake.bronze.read([JANUARY]), "vendorid", "tip_amount")
        assert merged_rows == [(None, 5.0), (1, 5.0), (2, 0.0), (3, 5.0), (3, 5.0)]
    assert data_files(lake.bronze.path / FEBRUARY.folder) == february_files


def test_reprocessing_with_valid_rows_clears_quarantine_partition(spark, lake):
    invalid_trips = [trip(total_amount=-1.0), trip(month=2, trip_distance=None)]
    quarantine_rejects(make_df(spark, invalid_trips), lake, [JANUARY, FEBRUARY])
    valid_table, quarantine_table = quarantine_rejects(
        make_df(spark, [trip()]), lake, [JANUARY]
    )
    assert values(valid_table.read(), "month") == [1]
    rejection_reasons = values(
        quarantine_table.read(), "month", "distance_fault", "total_fault"
    )
    assert rejection_reasons == [(2, "missing", None)]


def test_deduplication_moves_trip_to_partition_of_earliest_duplicate(spark, lake):
    store_distinct_trips(make_df(spark, [trip(month=2)]), lake)
    table = store_distinct_trips(
        make_df(spark, [trip(month=2), trip(extra=-0.0)]), lake
    )
    assert values(table.read(), "month", "copies") == [(1, 2)]


def test_partitioning_by_pickup_month_records_source_partition(spark, lake):
    trips = [trip(year=2024, month=1), trip(year=2024, month=2), trip(at=None, month=5)]
    restated_df = store_by_pickup_month(make_df(spark, trips), lake).read()
    assert values(
        restated_df, "year", "month", "filed_year", "filed_month", "undated"
    ) == [
        (2023, 1, 2024, 1, False),
        (2023, 5, 2023, 5, True),
        (2024, 2, 2024, 2, True),
    ]


def test_mart_refresh_removes_stale_contributions_to_other_months(spark, lake):
    mart = DailyZoneMart.of(lake)
    december = datetime(2022, 12, 5)
    trips = [trip(), trip(month=2), trip(december, month=2)]
    mart.refresh(make_df(spark, trips), [JANUARY, FEBRUARY])
    assert values(mart.read(), "pickup_date", "trips") == [
        (date(2022, 12, 5), 1),
        (DEFAULT_PICKUP_TIME.date(), 2),
    ]
    for _ in range(2):
        mart.refresh(make_df(spark, [trip(month=2, total_amount=0.0)]), [FEBRUARY])
        assert values(mart.read()) == [(DEFAULT_PICKUP_TIME.date(), 1, 1, 2.0, 10.0)]
