"""Test data builders and helpers for comparing results with reference SQL run in DuckDB."""

import inspect
import io
import itertools
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cabstar import schemas
from cabstar.periods import Period
from cabstar.schemas import BRONZE, DROPOFF, FACT, PICKUP
from cabstar.session import create_small_dataframe

# Embedded in-memory Derby database. It opens no port and is private to the test process.
EMBEDDED_URL = "jdbc:derby:memory:cabstar;create=true"

DEFAULT_PICKUP_TIME = datetime(2023, 1, 10, 12)
JANUARY, FEBRUARY, MARCH = (Period(2023, month) for month in (1, 2, 3))

BRONZE_FILE_SCHEMA = {
    name: dtype for name, dtype in BRONZE.items() if name not in schemas.PERIOD
}

VALID_TRIPS_SQL = """(
    FROM bronze_trips
    WHERE isfinite(trip_distance) AND trip_distance > 0
      AND isfinite(total_amount) AND total_amount > 0)"""

EXTRACT_SCHEMAS = {
    "bronze_trips": BRONZE,
    "gold_trips": FACT,
    "landing_trips": schemas.LANDING,
    "landing_legacy": {
        "file_name": "string",
        **{
            name: dtype for name, dtype in schemas.TRIP.items() if name != "airport_fee"
        },
        **dict.fromkeys([*schemas.ROUTE, "payment_type"], "bigint"),
    },
    "zone_lookup": {"locationid": "bigint", **schemas.LOCATION_ATTRIBUTES},
    "zone_csv_lines": schemas.FILE_LINES,
    "bucket_objects": schemas.STORED_OBJECTS,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stopped(Exception):
    """Raised to simulate an application crash."""


def inject_failure_at_call(patch, target, method_name, call_number, after=False):
    """Patch a method to raise `Stopped` on its n-th call, running it first only if `after` is set."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args):
        if next(call_counter) != call_number:
            return original(*args)
        if after:
            original(*args)
        raise Stopped

    patch.setattr(target, method_name, wrapper)


def trip(at=DEFAULT_PICKUP_TIME, seconds=600, **overrides):
    """Return a default bronze row for January 2023 with the given overrides."""
    return {
        "vendorid": 1,
        PICKUP: at,
        DROPOFF: (
            None if at is None or seconds is None else at + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        **dict.fromkeys(schemas.AMOUNTS, 0.0),
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "ingestion_timestamp": datetime(2023, 2, 5),
        "source_file": "first load",
        "year": 2023,
        "month": 1,
        **overrides,
    }


def make_fact_row(trip_id, **overrides):
    """Return a default fact row for January 2023 with the given overrides."""
    return {
        **trip(),
        "trip_id": trip_id,
        "vendor_id": 1,
        "pickup_time": DEFAULT_PICKUP_TIME,
        "dropoff_time": DEFAULT_PICKUP_TIME + timedelta(minutes=10),
        "total_time_travel": "00:10:00",
        "rate_code_id": 1,
        "store_fwd_bool": False,
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        **overrides,
    }


def make_df(spark, rows, schema=BRONZE):
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.ddl(schema))


def make_fact_df(spark, *rows):
    return make_df(spark, rows, FACT)


def make_zone_df(spark, *zone_ids):
    zones = [
        (zone_id, "North", f"Zone {zone_id}", "Inner Ring") for zone_id in zone_ids
    ]
    return create_small_dataframe(spark, zones, schemas.LOCATION)


def make_arrow_table(rows, schema):
    return pa.table(
        {
            name: pa.array([row.get(name.lower()) for row in rows], _ARROW_TYPES[dtype])
            for name, dtype in schema.items()
        }
    )


def write_parquet(path, rows, schema=BRONZE):
    path = Path(str(path))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return path


def write_extract(output_dir, tables, parts=3):
    """Write each table as a directory of Parquet part files. Omitted tables are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        for part in range(parts):
            rows = tables.get(name, [])[part::parts]
            write_parquet(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet", rows, schema
            )
    return str(output_dir)


def values(df, *columns):
    """Collect and sort the given columns, returning scalars for one column and tuples otherwise."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def data_files(directory):
    return sorted(str(file) for file in Path(str(directory)).rglob("*.parquet"))


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, sql).columns)))


def read_reference_sql(query, name=None):
    return (
        Path(inspect.getfile(query))
        .with_name(f"{name or query.__name__}.sql")
        .read_text()
    )


def assert_matches_sql(result_df, data_dir, sql):
    """Assert matching schemas and rows, ignoring row order (doubles to nine significant digits)."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_normalized_schema(actual) == _get_normalized_schema(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _get_normalized_schema(table):
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _get_sorted_rows(table):
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last)), key=_sort_key
    )


def _sort_key(row):
    return [
        (0, 0) if value is None else (2, 0) if _is_nan(value) else (1, value)
        for value in row
    ]


def _is_nan(value):
    return isinstance(value, float) and math.isnan(value)


def _same_value(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = _is_nan(ours) and _is_nan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
