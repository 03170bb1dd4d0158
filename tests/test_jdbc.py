"""Tests for JDBC-specific warehouse behavior, run against the embedded database."""

import logging
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cabstar.errors import LoadError, SetupError
from cabstar.plans.mirror import FACT_MIRROR, FACT_MIRROR_BY_MONTH, reload_months
from cabstar.plans.warehouse import (
    DIM_LOCATION,
    FACT_TRIP,
    PLAIN_FACT,
    load_star,
    refused_trips,
)
from cabstar.schemas import PERIOD
from cabstar.session import create_small_dataframe
from cabstar.sources import extracts
from cabstar.sources.landing import SPARK_ERRORS
from cabstar.warehouses.base import Load, OverwriteScope, SqlTable
from cabstar.warehouses.dialects import DIALECTS
from cabstar.warehouses.jdbc import JdbcWarehouse
from tests.support import (
    JANUARY,
    Stopped,
    make_fact_row,
    make_fact_df,
    inject_failure_at_call,
    values,
    make_zone_df,
)


def test_foreign_key_violation_rolls_back_both_tables(spark, database):
    zones_df = make_zone_df(spark, 1)
    trips_df = make_fact_df(spark, make_fact_row(1, dropoff_location_id=2))
    with pytest.raises(SPARK_ERRORS, match="foreign key"):
        database.load(Load(DIM_LOCATION, zones_df), Load(FACT_TRIP, trips_df))
    assert values(database.row_counts(DIM_LOCATION, FACT_TRIP), "row_count") == [0, 0]


def test_failed_reload_preserves_existing_rows_and_drops_staging_table(spark, database):
    database.load(
        Load(
            FACT_MIRROR,
            make_fact_df(spark, make_fact_row(1), make_fact_row(2, month=2)),
        )
    )
    tables_before = database.table_names()
    with pytest.raises(SPARK_ERRORS, match="duplicate key"):
        reload_months(
            database,
            FACT_MIRROR,
            make_fact_df(spark, make_fact_row(3), make_fact_row(2)),
            [JANUARY],
        )
    assert values(database.read(FACT_MIRROR), "trip_id", "month") == [(1, 1), (2, 2)]
    assert database.table_names() == tables_before


def test_task_retries_do_not_duplicate_rows(spark, database, monkeypatch):
    append = JdbcWarehouse.append
    monkeypatch.setattr(
        JdbcWarehouse, "append", lambda *args: [append(*args), append(*args)]
    )
    database.load(
        Load(
            FACT_MIRROR,
            make_fact_df(
                spark, make_fact_row(1), make_fact_row(2, total_time_travel=None)
            ),
        )
    )
    assert values(database.read(FACT_MIRROR), "trip_id") == [1, 2]


def test_task_retries_preserve_source_duplicates(spark, database, monkeypatch):
    append = JdbcWarehouse.append
    monkeypatch.setattr(
        JdbcWarehouse, "append", lambda *args: [append(*args), append(*args)]
    )
    database.load(
        Load(PLAIN_FACT, make_fact_df(spark, make_fact_row(1), make_fact_row(1)))
    )
    assert values(database.read(PLAIN_FACT), "trip_id") == [1, 1]


def test_interrupted_append_keeps_committed_months_and_resumes(
    spark, database, monkeypatch
):
    trips_df = make_fact_df(
        spark, *(make_fact_row(month, month=month) for month in (1, 2, 3, None))
    )
    loads = Load(DIM_LOCATION, make_zone_df(spark, 1)), Load(PLAIN_FACT, trips_df)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_at_call(patch, JdbcWarehouse, "append", 4)
        database.load(*loads)
    assert values(database.read(PLAIN_FACT), "month") == [1, 2]
    database.load(*loads)
    assert values(database.read(PLAIN_FACT), "month") == [None, 1, 2, 3]
    database.load(loads[1])
    assert values(database.row_counts(DIM_LOCATION, PLAIN_FACT), "row_count") == [1, 8]


def test_full_load_deletes_months_and_zones_missing_from_source(spark, lake, database):
    old_df = make_fact_df(
        spark, make_fact_row(1), make_fact_row(2, month=3, dropoff_location_id=3)
    )
    load_star(database, old_df, make_zone_df(spark, 1, 2, 3), refused_trips(lake))
    new_df = make_fact_df(spark, make_fact_row(2), make_fact_row(4, month=2))
    load_star(database, new_df, make_zone_df(spark, 1, 2), refused_trips(lake))
    assert values(database.read(FACT_TRIP), "trip_id", "month") == [(2, 1), (4, 2)]
    assert values(database.read(DIM_LOCATION), "location_id") == [1, 2]


def test_load_evaluates_source_rows_once(spark, database):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda vendor: udf_calls.add(1) or vendor, "bigint", useArrow=False
    )
    trips_df = make_fact_df(spark, make_fact_row(1), make_fact_row(2, month=2))
    database.load(
        Load(FACT_MIRROR, trips_df.withColumn("vendor_id", counting_udf("vendor_id")))
    )
    assert udf_calls.value == 2


def test_read_ranges_stay_within_target_size_for_clustered_ids(
    spark, database, small_extract
):
    trips_df = extracts.gold_trips(spark, small_extract)
    database.load(Load(PLAIN_FACT, trips_df))
    predicates = replace(database, rows_per_range=20).ranges(PLAIN_FACT)
    sizes = trips_df.agg(
        *(F.count_if(F.expr(predicate.replace('"', "`"))) for predicate in predicates)
    ).first()
    assert max(sizes) == 20 and sum(sizes) == trips_df.count()
    assert all(
        re.match(r'"year" = \d+ AND "month" = \d+ AND "trip_id"', predicate)
        for predicate in predicates
    )


def test_generates_postgresql_statements(spark):
    # Dummy URL; no connection is opened.
    warehouse = JdbcWarehouse(spark, "jdbc:postgresql://db/cabs")
    schema = {
        "id": "bigint",
        "at": "timestamp_ntz",
        "note": "string",
        "zone": "int",
        **PERIOD,
    }
    table = SqlTable("rides", schema, ("id",), {"zone": DIM_LOCATION}, {"note": 20})
    assert warehouse.definition(table) == (
        'CREATE TABLE "rides" ("id" BIGINT, "at" TIMESTAMP, "note" VARCHAR(20), "zone" INTEGER, '
        '"year" INTEGER, "month" INTEGER, PRIMARY KEY ("id"), '
        'FOREIGN KEY ("zone") REFERENCES "dim_location")'
    )
    assert warehouse.index_definitions(table) == [
        'CREATE INDEX "rides_ranges" ON "rides" ("year", "month", "id")'
    ]
    assert warehouse.index_definitions(FACT_MIRROR_BY_MONTH) == []
    assert warehouse.select_stored(table, ["id", "at"]) == (
        'SELECT "id", TO_CHAR("at", \'YYYY-MM-DD HH24:MI:SS.US\') AS "at" FROM "rides"'
    )
    staging_table = SqlTable("staging", {})
    target_table = SqlTable("times", {"at": "timestamp_ntz"})
    assert warehouse.select_staged(staging_table, target_table, repeated=False) == (
        'SELECT CAST("at" AS TIMESTAMP) AS "at" FROM "staging"'
    )
    assert warehouse.select_staged(staging_table, target_table, repeated=True) == (
        'SELECT "at" FROM (SELECT DISTINCT "staged_row", CAST("at" AS TIMESTAMP) AS "at" '
        'FROM "staging") numbered'
    )


@pytest.mark.parametrize("replaces", [OverwriteScope.NOTHING, OverwriteScope.SAME_KEYS])
def test_load_rolls_back_on_row_count_mismatch(spark, database, monkeypatch, replaces):
    append = JdbcWarehouse.append
    monkeypatch.setattr(
        JdbcWarehouse,
        "append",
        lambda self, df, table: append(self, df.limit(1), table),
    )
    with pytest.raises(LoadError):
        database.load(
            Load(
                FACT_MIRROR,
                make_fact_df(spark, make_fact_row(1), make_fact_row(2)),
                replaces,
            )
        )
    assert values(database.read(FACT_MIRROR)) == []


def test_parallel_read_returns_each_row_exactly_once(spark, database):
    table = SqlTable("keys", {"id": "bigint", **PERIOD})
    rows = [
        (None, 1, 1),
        (-(2**63), 1, 2),
        *((n, 1, 3) for n in range(40)),
        (2**63 - 1, 1, 2),
    ]
    database.load(Load(table, create_small_dataframe(spark, rows, table.schema)))
    result_df = replace(database, rows_per_range=3, max_connections=5).read(table)
    assert result_df.rdd.getNumPartitions() == 5
    assert values(result_df) == rows


def test_connection_arguments_take_precedence_over_environment(spark, monkeypatch):
    # Dummy address and credentials for this test.
    env_vars = {
        "PGHOST": "db",
        "PGPORT": "1",
        "PGDATABASE": "cabs",
        "PGUSER": "al",
        "PGPASSWORD": "made-up",
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(name, value)
    warehouse = JdbcWarehouse.connect(spark, user="bo")
    assert (warehouse.user, warehouse.password) == ("bo", "made-up")
    assert warehouse.url.startswith("jdbc:postgresql://db:1/cabs")
    assert "made-up" not in repr(warehouse)
    assert '"total_time_travel" VARCHAR(20)' in warehouse.definition(FACT_TRIP)


def test_unsupported_jdbc_url_is_rejected(spark):
    with pytest.raises(ValueError, match="postgresql"):
        JdbcWarehouse(spark, "jdbc:unknown://db/cabs")


def test_missing_jar_error_includes_driver_class(spark, monkeypatch):
    missing_driver_dialect = DIALECTS["postgresql"]._replace(
        jdbc_class="made.up.Connector"
    )
    monkeypatch.setitem(DIALECTS, "postgresql", missing_driver_dialect)
    with pytest.raises(SetupError, match="made.up.Connector"):
        JdbcWarehouse.connect(spark, "cabs").table_names()


def test_load_logs_row_counts_but_not_credentials(spark, lake, database, caplog):
    caplog.set_level(logging.DEBUG, "cabstar")
    # Dummy password for this test.
    warehouse = replace(database, password="made-up")
    load_star(
        warehouse,
        make_fact_df(spark, make_fact_row(1)),
        make_zone_df(spark, 1, 2),
        refused_trips(lake),
    )
    assert "'fact_trip': 1" in caplog.text and "made-up" not in caplog.text
