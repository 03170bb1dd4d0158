from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabstar.periods import Period
from cabstar.schemas import BRONZE
from cabstar.session import session_settings, create_small_dataframe
from cabstar.sources.landing import SPARK_ERRORS
from cabstar.sources.legacy_calendar import (
    ENCODINGS,
    pickups_after_round_trip,
    read_legacy_parquet,
    write_legacy_parquet,
)
from cabstar.sources.zone_file import parse_zone_lines, read_lines
from tests.support import (
    FEBRUARY,
    BRONZE_FILE_SCHEMA,
    JANUARY,
    MARCH,
    data_files,
    make_df,
    trip,
    values,
    write_parquet,
)


def test_replace_months_overwrites_only_partitions_in_input(spark, lake):
    trips_df = make_df(spark, [trip(), trip(), trip(month=2)])
    assert lake.bronze.replace_months(trips_df) == [JANUARY, FEBRUARY]
    february_files = data_files(lake.bronze.path / "year=2023/month=02")
    assert lake.bronze.replace_months(make_df(spark, [trip(vendorid=9)])) == [JANUARY]
    assert values(lake.bronze.read(), "month", "vendorid") == [(1, 9), (2, 1)]
    assert (
        february_files
        and data_files(lake.bronze.path / FEBRUARY.folder) == february_files
    )


def test_replace_months_clears_requested_partitions_without_input_rows(spark, lake):
    lake.bronze.replace_months(make_df(spark, [trip(), trip(month=2)]))
    assert lake.bronze.replace_months(make_df(spark, []), [JANUARY, MARCH]) == []
    assert values(lake.bronze.read_conformed(), "month") == [2]


def test_failed_write_leaves_table_unchanged(spark, lake):
    lake.bronze.replace_months(make_df(spark, [trip(), trip(month=2)]))
    failing_expr = F.when(F.col("month") == 1, 9).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(SPARK_ERRORS):
        lake.bronze.replace_months(
            lake.bronze.read().withColumn("vendorid", failing_expr)
        )
    assert values(lake.bronze.read(), "vendorid") == [1, 1]


def test_replace_months_retires_unpadded_partition_folder(spark, lake):
    write_parquet(
        lake.bronze.path / "year=2023/month=1/old.parquet", [trip()], BRONZE_FILE_SCHEMA
    )
    lake.bronze.replace_months(make_df(spark, [trip(vendorid=9)]))
    assert values(spark.read.parquet(lake.bronze.path.uri), "vendorid") == [9]
    assert len(data_files(lake.bronze.path / "_retired")) == 1


def test_read_prunes_unrequested_partitions(spark, lake):
    lake.bronze.replace_months(make_df(spark, [trip(), trip(month=2), trip(year=2022)]))
    files = lake.bronze.read([JANUARY, Period(1999, 1)]).inputFiles()
    assert files and all(JANUARY.folder in file for file in files)
    assert lake.bronze.read([MARCH]).dtypes == list(BRONZE.items())


def test_read_conformed_handles_schema_drift(spark, lake):
    uppercase_schema = {
        name.upper(): dtype for name, dtype in BRONZE_FILE_SCHEMA.items()
    }
    uppercase_schema["PASSENGER_COUNT"] = "bigint"
    old_schema = {
        name: dtype
        for name, dtype in BRONZE_FILE_SCHEMA.items()
        if name != "airport_fee"
    }
    row = trip(passenger_count=3, airport_fee=1.5)
    write_parquet(
        lake.bronze.path / "year=2023/month=1/a.parquet", [row], uppercase_schema
    )
    write_parquet(lake.bronze.path / "year=2023/month=02/a.parquet", [row], old_schema)
    write_parquet(
        lake.bronze.path / "year=2023/month=02/b.parquet", [row], BRONZE_FILE_SCHEMA
    )
    epoch = F.timestamp_seconds(F.lit(0))
    tz_aware_df = make_df(spark, [row], BRONZE_FILE_SCHEMA).withColumn(
        "ingestion_timestamp", epoch
    )
    tz_aware_df.write.parquet((lake.bronze.path / MARCH.folder).uri)

    conformed_df = lake.bronze.read_conformed()
    assert conformed_df.dtypes == list(BRONZE.items())
    expected = [(1, 3.0, 1.5), (2, 3.0, None), (2, 3.0, 1.5), (3, 3.0, 1.5)]
    assert values(conformed_df, "month", "passenger_count", "airport_fee") == expected
    assert values(conformed_df.filter("month = 3"), "ingestion_timestamp") == [
        datetime(1970, 1, 1)
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_ancient_timestamps_round_trip_through_hybrid_calendar(
    spark, tmp_path, encoding
):
    timestamps = [
        None,
        datetime(1200, 2, 29, 23, 59, 59, 5),
        datetime(2023, 3, 12, 2, 30),
    ]
    original_conf = spark.conf.getAll
    path = str(tmp_path / "legacy")
    df = create_small_dataframe(spark, list(zip(timestamps)), {"time": "timestamp_ntz"})
    write_legacy_parquet(df, path, encoding)
    assert values(read_legacy_parquet(spark, path), "time") == timestamps
    assert spark.conf.getAll == original_conf
    raw = (
        pq.read_table(path, coerce_int96_timestamp_unit="us")["time"]
        .drop_null()
        .to_pylist()
    )
    assert min(raw).replace(tzinfo=None) == timestamps[1] + timedelta(7)


def test_round_trip_returns_same_days_for_both_encodings(spark):
    timestamps = [
        None,
        datetime(1200, 2, 29, 0, 0, 1, 999_999),
        datetime(1200, 2, 29, 8),
    ]
    daily_df = pickups_after_round_trip(make_df(spark, [trip(ts) for ts in timestamps]))
    assert values(daily_df) == [
        (encoding, "1200-02-29", 2, "00:00:01") for encoding in sorted(ENCODINGS)
    ]


@pytest.mark.parametrize("int96", [False, True])
def test_files_without_calendar_metadata_are_read_as_hybrid(spark, tmp_path, int96):
    # 1 June 1200 in the Julian calendar is 8 June in the Gregorian one.
    table = pa.table(
        {"time": pa.array([datetime(1200, 6, 8, 12)], pa.timestamp("us", "UTC"))}
    )
    path = str(tmp_path / "foreign.parquet")
    pq.write_table(table, path, use_deprecated_int96_timestamps=int96)
    assert read_legacy_parquet(spark, path).first().time.day == 1


def test_rejected_zone_lines_include_line_number_and_reason(spark, tmp_path):
    # Synthetic input with deliberately malformed lines.
    header = "id,borough,zone,service_zone"
    lines = [header, "1,a,b,c", "", "x,a,b,c", '01,"a, b","""",n/a', '2,a,b,"c']
    (tmp_path / "zones.csv").write_text("\r\n".join(lines))
    zones_df, rejected_df = parse_zone_lines(
        read_lines(spark, str(tmp_path / "zones.csv"))
    )
    assert values(zones_df) == [(1, "a, b", '"', "n/a")]
    expected = [
        (2, "superseded"),
        (3, "not_four_fields"),
        (4, "bad_id"),
        (6, "not_four_fields"),
    ]
    assert values(rejected_df, "line_no", "reason") == expected


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n".join(str(number) for number in range(1, 501))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = values(read_lines(spark, str(tmp_path / "long.csv")))
    assert lines == [(number, str(number)) for number in range(1, 501)]
