"""CLI tests that run commands sequentially against a shared lake built by the `run` command."""

from datetime import timedelta

import pytest

from cabstar import cli
from cabstar.cli.commands import BRONZE_STREAMS, COMMANDS, DERIVED_TABLES
from cabstar.cli.reports import REPORTS
from cabstar.schemas import LANDING, STORED_OBJECTS, TRIP
from cabstar.sources.lake import Lake
from tests.support import DEFAULT_PICKUP_TIME, trip, values, write_parquet

MONTHS = "--months 2023-01,2023-02"
DATABASE_OPTION = "--url jdbc:derby:memory:command_line;create=true"

COMMAND_LINES = [
    f"ingest {MONTHS} --resume",
    f"build-gold {MONTHS}",
    "refresh-gold",
    f"load-warehouse {DATABASE_OPTION}",
    f"load-warehouse --dataset checked {MONTHS}; read-warehouse --dataset checked",
    f"audit-warehouse {DATABASE_OPTION}",
    f"mirror-fact {DATABASE_OPTION}",
    f"mirror-fact {DATABASE_OPTION} {MONTHS}",
    f"read-warehouse {DATABASE_OPTION}",
    "load-catalog --dataset command_line --disposition truncate",
    f"check-layouts {MONTHS}",
    f"check-delivery {MONTHS}",
    f"diff-delivery {MONTHS}",
    f"merge-corrections {MONTHS}",
    "diff-zones; version-zones --effective 2023-02-01; merge-zones; infer-zones",
    f"quarantine {MONTHS}",
    f"refresh-mart {MONTHS}",
    "count --by month payment_type",
    "count-distinct",
    f"publish {MONTHS}; restore --release 1",
    "rekey",
    "compact",
    "expire-rows",
    "maintain",
    "list-expired --listing {root}/listing.parquet --as-of 2030-01-01",
    "list-leftovers --listing {root}/listing.parquet",
    "audit-folders; audit-folders --listing {root}/listing.parquet",
    "check-freshness --listing {root}/listing.parquet",
    "predict-durations --score-from 2023-02",
    "predict-tips --score-from 2023-02",
    "forecast-demand --first-day 2023-02-01",
    "stream-landing --landing {root}/arrivals --subject streamed",
    *(f"derive {name}" for name in DERIVED_TABLES),
    *(f"stream-bronze {name}" for name in BRONZE_STREAMS),
    *(f"report {name}" for name in REPORTS),
]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("command_line")


@pytest.fixture(scope="module")
def cabstar(spark, root):
    def run_command(line):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(cli, "build_session", lambda name: spark)
            cli.main([*line.format(root=root).split(), "--lake", str(root)])

    lake = Lake.at(spark, str(root))
    trips = [
        trip(DEFAULT_PICKUP_TIME + timedelta(hours=n), dolocationid=1 + n % 3)
        for n in range(30)
    ]
    trips.append(trip(total_amount=0.0))
    for month in ("2023-01", "2023-02"):
        write_parquet(lake.landing / f"tripdata_{month}.parquet", trips, TRIP)
    zone_lines = [
        "id,borough,zone,service_zone",
        "1,North,Field,Airfield",
        "2,South,Docks,",
    ]
    lake.zone_file.create_text("\n".join(zone_lines) + "\n")
    fact_file = "gold/cab/fact_trip/year=2023/month=1/a.parquet"
    listing_row = {
        "object_path": fact_file,
        "size_bytes": 1,
        "created_at": DEFAULT_PICKUP_TIME,
    }
    write_parquet(root / "listing.parquet", [listing_row], STORED_OBJECTS)
    landing_row = trip(file_name="tripdata_2023-01.parquet")
    write_parquet(root / "arrivals" / "a.parquet", [landing_row], LANDING)
    run_command(f"run {MONTHS} {DATABASE_OPTION} --output {{root}}/balance")
    return run_command


def test_full_run_reconciles_row_counts(spark, root, cabstar):
    reconciliation = values(spark.read.parquet(str(root / "balance")))
    assert reconciliation == [(2023, month, 31, 30, 20, 10, 200.0) for month in (1, 2)]


@pytest.mark.parametrize("lines", COMMAND_LINES)
def test_command_runs(cabstar, lines):
    for line in lines.split("; "):
        cabstar(line)


def test_every_command_is_covered():
    covered_commands = {
        line.split()[0] for lines in COMMAND_LINES for line in lines.split("; ")
    }
    assert covered_commands | {"run"} == set(COMMANDS)


def test_malformed_month_is_rejected_during_argument_parsing(capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["ingest", "--lake", "anywhere", "--months", "2023-01,2023-13"])
    assert (
        exc_info.value.code == 2
        and "'2023-13' is not a month" in capsys.readouterr().err
    )


def test_published_flag_reads_only_released_data(spark, root, cabstar):
    subject_option = "--subject released"
    zone_option = "--zone-file {root}/bronze/cab/zones/zone_lookup.csv"
    cabstar(f"ingest {MONTHS} --landing {{root}}/landing/cab {subject_option}")
    with pytest.raises(SystemExit, match="nothing has been published"):
        cabstar(f"report wide-trips --published {subject_option}")
    cabstar(f"publish --months 2023-02 {zone_option} {subject_option}")
    cabstar(
        f"report wide-trips {MONTHS} --published --output {{root}}/wide {subject_option}"
    )
    wide_df = spark.read.parquet(str(root / "wide"))
    assert values(wide_df, "month", "pickup_borough") == [(2, "North")] * 30


def test_incomplete_file_fails_delivery_check(root, cabstar):
    write_parquet(root / "short" / "tripdata_2023-01.parquet", [trip()], TRIP)
    with pytest.raises(SystemExit, match="not fit to ingest: 2023-01"):
        cabstar("check-delivery --months 2023-01 --landing {root}/short")


def test_run_exits_with_error_on_missing_month(cabstar):
    with pytest.raises(SystemExit, match="not ingested: 2023-03"):
        cabstar(f"run --months 2023-03 {DATABASE_OPTION}")
