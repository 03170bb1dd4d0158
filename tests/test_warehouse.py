"""Test the load jobs against both the JDBC and catalog warehouses."""

import math

import pytest
from pyspark.sql import functions as F

from cabstar.errors import JobError, KeyViolationError, LoadError
from cabstar.plans.locations import infer_locations
from cabstar.plans.mirror import (
    FACT_MIRROR,
    FACT_MIRROR_BY_MONTH,
    load_missing_rows,
    reload_months,
)
from cabstar.plans.warehouse import (
    DIM_LOCATION,
    FACT_TRIP,
    PLAIN_FACT,
    reconcile_fact_content,
    load_star,
    load_table,
    refused_trips,
)
from cabstar.session import session_settings
from cabstar.sources.landing import SPARK_ERRORS
from cabstar.warehouses import scratch
from cabstar.warehouses.base import Load, OverwriteScope, SqlTable
from cabstar.warehouses.catalog import CatalogWarehouse
from cabstar.warehouses.jdbc import JdbcWarehouse
from tests.support import (
    EMBEDDED_URL,
    FEBRUARY,
    JANUARY,
    MARCH,
    make_fact_row,
    make_fact_df,
    values,
    make_zone_df,
)


@pytest.fixture(params=["database", "catalog"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def test_rejected_rows_are_stored_with_all_reasons(spark, lake, warehouse):
    fact_df = make_fact_df(
        spark,
        make_fact_row(
            1, pickup_location_id=None, vendor_id=None, total_time_travel=None
        ),
        make_fact_row(2, dropoff_location_id=99, vendor_id=2**31),
        make_fact_row(2, month=2),
        make_fact_row(3, total_time_travel="x" * 21),
        make_fact_row(4),
        make_fact_row(4, vendor_id=2),
        make_fact_row(None),
    )
    for _ in range(2):
        counts = load_star(
            warehouse, fact_df, make_zone_df(spark, 1, 2), refused_trips(lake)
        )
        assert counts == {"dim_location": 2, "fact_trip": 1}
    assert values(refused_trips(lake).read(), "trip_id", "reasons") == [
        (None, ["no_trip_id"]),
        (2, ["trip_id_in_earlier_month"]),
        (2, ["unknown_dropoff_location", "vendor_id_too_large"]),
        (3, ["travel_text_too_long"]),
        (4, ["trip_id_twice_in_month"]),
        (4, ["trip_id_twice_in_month"]),
    ]


def test_monthly_load_preserves_other_months_and_their_zones(spark, lake, warehouse):
    fact_df = make_fact_df(
        spark, make_fact_row(1), make_fact_row(2, month=2, dropoff_location_id=3)
    )
    load_star(warehouse, fact_df, make_zone_df(spark, 1, 2), refused_trips(lake))
    updated_zones_df = make_zone_df(spark, 1, 3).replace("North", "South")
    load_star(warehouse, fact_df, updated_zones_df, refused_trips(lake), [FEBRUARY])
    assert values(warehouse.read(FACT_TRIP), "trip_id") == [1, 2]
    boroughs = values(warehouse.read(DIM_LOCATION), "location_id", "borough")
    assert boroughs == [(1, "South"), (2, "North"), (3, "South")]
    assert refused_trips(lake).read().isEmpty()


def test_monthly_load_checks_ids_against_months_outside_the_load(spark, lake, database):
    fact_df = make_fact_df(
        spark,
        make_fact_row(1),
        make_fact_row(7),
        make_fact_row(7, month=2),
        make_fact_row(8, month=2),
    )
    for month in (FEBRUARY, MARCH):
        load_star(
            database, fact_df, make_zone_df(spark, 1, 2), refused_trips(lake), [month]
        )
    assert values(database.read(FACT_TRIP), "trip_id") == [8]
    assert values(refused_trips(lake).read(), "trip_id", "month") == [(7, 2)]


def test_load_fails_on_duplicate_dimension_key(spark, lake, catalog):
    with pytest.raises(KeyViolationError):
        load_star(
            catalog,
            make_fact_df(spark, make_fact_row(1)),
            make_zone_df(spark, 1, 1),
            refused_trips(lake),
        )


def test_inferred_zones_allow_all_trips_to_load(spark, lake, database):
    fact_df = make_fact_df(
        spark,
        make_fact_row(1, pickup_location_id=None, dropoff_location_id=99),
        make_fact_row(2),
    )
    lake.locations.replace(make_zone_df(spark, 1, 2))
    assert values(
        infer_locations(lake.locations, fact_df).filter("inferred"), "location_id"
    ) == [99]
    assert infer_locations(lake.locations, fact_df).filter("inferred").isEmpty()
    counts = load_star(database, fact_df, lake.locations.read(), refused_trips(lake))
    assert counts == {"dim_location": 3, "fact_trip": 2}


def test_reload_clears_month_without_source_rows(spark, warehouse):
    initial_rows = (make_fact_row(month, month=month) for month in (1, 2, 3))
    warehouse.load(Load(FACT_MIRROR, make_fact_df(spark, *initial_rows)))
    corrected_df = make_fact_df(spark, make_fact_row(8), make_fact_row(9))
    assert values(
        reload_months(warehouse, FACT_MIRROR, corrected_df, [JANUARY, MARCH])
    ) == [
        (2023, 1, 1, 1, 2, 2, 20.0),
        (2023, 2, 1, 0, 0, 1, 10.0),
        (2023, 3, 1, 1, 0, 0, None),
    ]


@pytest.mark.parametrize("replaces", OverwriteScope)
def test_failed_load_preserves_existing_rows(spark, warehouse, replaces):
    warehouse.load(
        Load(
            FACT_MIRROR,
            make_fact_df(spark, make_fact_row(1), make_fact_row(2, month=2)),
        )
    )
    failing_expr = F.when(F.col("trip_id") == 3, 1).otherwise(
        F.raise_error("made-up failure")
    )
    failing_df = (
        make_fact_df(spark, make_fact_row(3), make_fact_row(4))
        .repartition(2)
        .withColumn("vendor_id", failing_expr)
    )
    with pytest.raises(SPARK_ERRORS, match="made-up failure"):
        warehouse.load(Load(FACT_MIRROR, failing_df, replaces, [JANUARY]))
    assert values(warehouse.read(FACT_MIRROR), "trip_id") == [1, 2]


def test_resumed_load_inserts_only_missing_rows(spark, warehouse):
    table = FACT_MIRROR_BY_MONTH
    fact_df = make_fact_df(
        spark, make_fact_row(1), make_fact_row(2), make_fact_row(1, month=2)
    )
    warehouse.load(Load(table, make_fact_df(spark, make_fact_row(1, vendor_id=7))))
    report = values(load_missing_rows(warehouse, table, fact_df))
    assert report == [(2023, 1, 1, 1, 2, 20.0), (2023, 2, 0, 1, 1, 10.0)]
    assert values(load_missing_rows(warehouse, table, fact_df), "rows_added") == [0, 0]
    assert values(warehouse.read(table), "vendor_id") == [1, 1, 7]
    with pytest.raises(LoadError, match="2023-02"):
        load_missing_rows(warehouse, table, fact_df.filter("month = 1"))


def test_reconciliation_detects_differences_when_row_counts_match(spark, warehouse):
    common_rows = [
        make_fact_row(1),
        make_fact_row(2, fare_amount=math.nan, extra=-0.0, pickup_time=None),
    ]
    warehouse_rows = [make_fact_row(3, extra=None, mta_tax=1.0), make_fact_row(5)]
    gold_rows = [make_fact_row(3, extra=1.0, mta_tax=None), make_fact_row(4)]
    warehouse.load(
        Load(FACT_MIRROR, make_fact_df(spark, *common_rows, *warehouse_rows))
    )
    report_df = reconcile_fact_content(
        warehouse, make_fact_df(spark, *common_rows, *gold_rows), FACT_MIRROR
    )
    assert values(report_df) == [(2023, 1, 2, 1, 1, 1, 0)]


def test_reconciliation_reports_one_extra_per_row_after_duplicate_load(
    spark, warehouse
):
    fact_df = make_fact_df(spark, make_fact_row(1), make_fact_row(1), make_fact_row(2))
    for _ in range(2):
        warehouse.load(Load(PLAIN_FACT, fact_df))
    assert values(reconcile_fact_content(warehouse, fact_df, PLAIN_FACT)) == [
        (2023, 1, 3, 0, 0, 3, 0)
    ]


def test_reconciliation_counts_deleted_but_not_rejected_rows_as_missing(
    spark, lake, warehouse
):
    fact_df = make_fact_df(
        spark, make_fact_row(1), make_fact_row(2), make_fact_row(3, vendor_id=2**31)
    )
    load_star(warehouse, fact_df, make_zone_df(spark, 1, 2), refused_trips(lake))
    rejected_df = refused_trips(lake).read()
    before_delete = values(
        reconcile_fact_content(warehouse, fact_df, refused=rejected_df)
    )
    warehouse.load(
        Load(
            FACT_TRIP,
            make_fact_df(spark, make_fact_row(1)),
            OverwriteScope.MONTHS,
            [JANUARY],
        )
    )
    after_delete = values(
        reconcile_fact_content(warehouse, fact_df, refused=rejected_df)
    )
    assert (before_delete, after_delete) == (
        [(2023, 1, 2, 0, 0, 0, 1)],
        [(2023, 1, 1, 0, 1, 0, 1)],
    )


@pytest.mark.parametrize("table", [PLAIN_FACT, SqlTable("ids", {"trip_id": "bigint"})])
def test_load_table_respects_write_disposition(spark, warehouse, table):
    def load_rows(row_count, *disposition):
        fact_df = make_fact_df(
            spark, *(make_fact_row(i, month=i + 1) for i in range(row_count))
        )
        return tuple(load_table(warehouse, table, fact_df, *disposition))

    assert load_rows(2) == ("loaded", 2)
    assert load_rows(3) == ("loaded", 5)
    assert load_rows(1, "empty") == ("refused", 5)
    assert load_rows(1, "truncate") == ("loaded", 1)
    assert load_rows(0, "truncate") == ("loaded", 0)
    assert load_rows(1, "empty") == ("loaded", 1)
    with pytest.raises(ValueError):
        load_rows(1, "upsert")


def test_catalog_recovers_rows_after_table_metadata_is_dropped(spark, catalog):
    catalog.load(
        Load(
            FACT_MIRROR,
            make_fact_df(spark, make_fact_row(1), make_fact_row(2, month=2)),
        )
    )
    catalog.load(
        Load(FACT_MIRROR, make_fact_df(spark), OverwriteScope.MONTHS, [JANUARY])
    )
    spark.sql(f"DROP TABLE {catalog.name_of(FACT_MIRROR)}")
    assert values(catalog.read(FACT_MIRROR), "trip_id") == [2]


def test_reload_rejects_catalog_table_not_partitioned_by_month(spark, catalog):
    catalog.create_missing()
    make_fact_df(spark, make_fact_row(1, month=2)).write.saveAsTable(
        catalog.name_of(FACT_MIRROR)
    )
    with pytest.raises(LoadError, match="not partitioned"):
        reload_months(
            catalog, FACT_MIRROR, make_fact_df(spark, make_fact_row(2)), [JANUARY]
        )
    assert values(catalog.read(FACT_MIRROR), "trip_id") == [1]


@pytest.mark.parametrize(
    ("rows", "replaces", "fault"),
    [
        (
            [make_fact_row(3), make_fact_row(3)],
            OverwriteScope.EVERYTHING,
            "trip_id is no key: 3",
        ),
        ([make_fact_row(None)], OverwriteScope.NOTHING, "trip_id is no key: None"),
        ([make_fact_row(1)], OverwriteScope.NOTHING, "trip_id is no key: 1"),
        (
            [make_fact_row(1), make_fact_row(2)],
            OverwriteScope.MONTHS,
            "trip_id is no key: 2",
        ),
        (
            [make_fact_row(3, dropoff_location_id=9)],
            OverwriteScope.NOTHING,
            "dropoff_location_id refers",
        ),
        (
            [make_fact_row(3, total_time_travel="x" * 21)],
            OverwriteScope.NOTHING,
            "over 20 characters",
        ),
    ],
)
def test_catalog_validates_constraints_before_writing(
    spark, catalog, rows, replaces, fault
):
    existing_df = make_fact_df(spark, make_fact_row(1), make_fact_row(2, month=2))
    catalog.load(
        Load(DIM_LOCATION, make_zone_df(spark, 1, 2)), Load(FACT_TRIP, existing_df)
    )
    invalid_load = Load(FACT_TRIP, make_fact_df(spark, *rows), replaces, [JANUARY])
    with pytest.raises(JobError, match=fault):
        catalog.load(Load(DIM_LOCATION, make_zone_df(spark, 3)), invalid_load)
    assert values(catalog.row_counts(DIM_LOCATION, FACT_TRIP), "row_count") == [2, 2]


@pytest.mark.parametrize(
    ("login", "settings", "kind"),
    [
        ({}, {}, CatalogWarehouse),
        ({"url": EMBEDDED_URL}, {}, JdbcWarehouse),
        ({}, {scratch.URL_SETTING: EMBEDDED_URL}, JdbcWarehouse),
    ],
)
def test_warehouse_type_depends_only_on_caller_settings(spark, login, settings, kind):
    with (
        session_settings(spark, settings),
        scratch.scratch_warehouse(spark, DIM_LOCATION, **login) as warehouse,
    ):
        assert isinstance(warehouse, kind)
        assert values(warehouse.row_counts(DIM_LOCATION)) == [("dim_location", 0)]
    with pytest.raises(SPARK_ERRORS):
        warehouse.row_counts(DIM_LOCATION).collect()
