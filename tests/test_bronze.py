import pytest

from cabstar.errors import IngestError
from cabstar.functions.times import utc_now
from cabstar.periods import Period
from cabstar.plans.bronze import (
    IngestLog,
    bronze_ingest,
    ingest_months,
    ingested_totals,
    require_ingested,
)
from cabstar.schemas import TRIP
from cabstar.sources.landing import LandingFolder
from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    Stopped,
    data_files,
    make_df,
    inject_failure_at_call,
    trip,
    values,
    write_parquet,
)


@pytest.fixture
def landing(lake):
    return LandingFolder(lake.landing)


def test_ingest_adds_source_file_lineage(lake, landing):
    write_parquet(landing.file(MARCH), [trip(), trip()], TRIP)
    drifted_schema = {"VendorID": "int", "Passenger_Count": "bigint"}
    write_parquet(landing.file(FEBRUARY), [trip()], drifted_schema)
    started_at = utc_now()
    ingest_months(landing, lake, [FEBRUARY, MARCH])

    bronze_df = lake.bronze.read()
    expected = [
        (period.month, landing.file(period).uri, 1.0)
        for period in (FEBRUARY, MARCH, MARCH)
    ]
    assert values(bronze_df, "month", "source_file", "passenger_count") == expected
    (ingested_at,) = set(values(bronze_df, "ingestion_timestamp"))
    assert started_at <= ingested_at <= utc_now()


def test_failed_and_empty_months_are_reported_and_keep_existing_rows(
    spark, lake, landing
):
    months = [Period(2023, month) for month in range(1, 9)]
    existing_rows = [trip(vendorid=9, month=period.month) for period in months]
    lake.bronze.replace_months(make_df(spark, existing_rows))
    for valid_month in (months[0], months[7]):
        write_parquet(landing.file(valid_month), [trip()] * 2, TRIP)
    landing.file(months[2]).create_text("")
    write_parquet(landing.file(months[3]), [], TRIP)
    # Synthetic files, deliberately corrupted for this test.
    landing.file(months[4]).create_text("this is not Parquet")
    write_parquet(landing.file(months[5]), [{"weather": "fine"}], {"weather": "string"})
    corrupt_file = write_parquet(landing.file(months[6]), [trip()], TRIP)
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 200 + corrupt_file.read_bytes()[204:])

    outcomes = ingest_months(landing, lake, months)
    statuses = [
        "success",
        "failed",
        "empty",
        "empty",
        "failed",
        "failed",
        "failed",
        "success",
    ]
    assert [outcome.status for outcome in outcomes] == statuses
    assert [outcome.row_count for outcome in outcomes] == [2, 0, 0, 0, 0, 0, 0, 2]
    assert all(outcome.cause for outcome in outcomes[1:7])
    assert "is not a Parquet file" in outcomes[4].cause
    assert values(IngestLog.of(lake).latest().drop("run")) == outcomes
    assert values(lake.bronze.read().filter("vendorid = 9"), "month") == [
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    with pytest.raises(IngestError, match="2023-02"):
        require_ingested(outcomes)


def test_resume_reprocesses_only_incomplete_months(lake, landing, monkeypatch):
    months = [JANUARY, FEBRUARY, MARCH]
    for month in months:
        write_parquet(landing.file(month), [trip()] * 2, TRIP)
    ingest_months(landing, lake, [FEBRUARY])

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_at_call(patch, IngestLog, "record", 3)
        ingest_months(landing, lake, months, months_per_commit=1)
    committed_files = data_files(lake.bronze.path / JANUARY.folder)

    resumed_outcomes = ingest_months(landing, lake, months, resume=True)
    assert [outcome.period for outcome in resumed_outcomes] == months[1:]
    assert data_files(lake.bronze.path / JANUARY.folder) == committed_files
    assert values(lake.bronze.read(), "month") == [1, 1, 2, 2, 3, 3]
    assert ingest_months(landing, lake, months, resume=True) == []
    assert values(IngestLog.of(lake).latest(), "month", "run") == [
        (1, 2),
        (2, 3),
        (3, 3),
    ]
    totals = values(ingested_totals(lake).drop("year"))
    assert totals == [(1, 2, 2, 20.0), (2, 3, 2, 20.0), (3, 3, 2, 20.0)]


def test_ingests_only_requested_months_from_extract(spark, awkward_extract, caplog):
    assert set(
        values(bronze_ingest(spark, awkward_extract, "2021-6,1999-01"), "year")
    ) == {2021}
    assert "1999-01: failed" in caplog.text
    with pytest.raises(ValueError):
        bronze_ingest(spark, awkward_extract, "2023-13")
