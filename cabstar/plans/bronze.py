"""Ingest monthly landing files into bronze with the declared schema and lineage columns."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.errors import IngestError
from cabstar.functions.times import timestamp_literal, utc_now
from cabstar.functions.trips import control_totals
from cabstar.operators.placement import rebalance_if_many_months
from cabstar.periods import Period, parse_periods, get_periods, count_rows_by_period
from cabstar.schemas import PERIOD, Schema, ddl
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.landing import SPARK_ERRORS, Fault, LandingSource, LandingTables
from cabstar.sources.storage import StoragePath
from cabstar.sources.tables import MonthlyTable

log = logging.getLogger(__name__)

INGEST_RESULT: Schema = {
    **PERIOD,
    "status": "string",
    "row_count": "bigint",
    "cause": "string",
}


class IngestResult(NamedTuple):
    """A month's ingest result: ``success``, ``empty`` or ``failed``; ``started`` while pending."""

    year: int
    month: int
    status: str
    row_count: int = 0
    cause: str | None = None

    @property
    def period(self) -> Period:
        return Period(self.year, self.month)


@dataclass(frozen=True)
class IngestLog:
    """Persistent ingest log, stored as one small JSON Lines file per step of each run."""

    folder: StoragePath

    @classmethod
    def of(cls, lake: Lake) -> "IngestLog":
        return cls(lake.path("bronze", "ingest_log"))

    def next_run(self) -> int:
        return 1 + max(
            (int(file.name.split("-")[0]) for file in self.folder.children()), default=0
        )

    def record(self, run: int, step: int, results: Sequence[IngestResult]) -> None:
        lines = (
            json.dumps({"run": run, "step": step, **result._asdict()})
            for result in results
        )
        (self.folder / f"{run:06d}-{step:04d}.json").create_text("\n".join(lines))

    def latest(self) -> DataFrame:
        """Return each month's latest result and the ``run`` that recorded it."""
        schema = ddl({"run": "int", "step": "int", **INGEST_RESULT})
        entries = self.folder.spark.read.schema(schema).json(self.folder.uri)
        latest_entry = F.max(
            F.struct("run", "step", "status", "row_count", "cause")
        ).alias("last")
        return (
            entries.groupBy(*PERIOD)
            .agg(latest_entry)
            .select(*PERIOD, "last.*")
            .drop("step")
        )


def ingest_months(
    landing: LandingSource,
    lake: Lake,
    periods: Sequence[Period],
    resume: bool = False,
    months_per_commit: int = 12,
) -> list[IngestResult]:
    """Overwrite the given bronze months from their landing files and return a result for each.

    A missing, empty or unreadable month keeps its existing data and does not block the others.
    Months are written in batches of `months_per_commit` per job and logged after each commit.
    With `resume`, months whose latest logged result is a success are skipped. A month partially
    written by an interrupted run has no such entry and is fully overwritten.
    """
    if months_per_commit < 1:
        raise ValueError("months_per_commit must be at least 1")
    ingest_log = IngestLog.of(lake)
    run = ingest_log.next_run()
    pending = sorted(set(periods))
    if resume and run > 1:
        succeeded = get_periods(
            ingest_log.latest().filter(F.col("status") == "success")
        )
        pending = [period for period in pending if period not in succeeded]
    lake.bronze.require_unstreamed(pending)
    ingest_log.record(run, 0, [IngestResult(*period, "started") for period in pending])

    started_at = utc_now()
    results: list[IngestResult] = []
    for step, offset in enumerate(range(0, len(pending), months_per_commit), start=1):
        batch = pending[offset : offset + months_per_commit]
        batch_results = _ingest_batch(landing, lake.bronze, batch, started_at)
        ingest_log.record(run, step, batch_results)
        results += batch_results
    return results


def require_ingested(results: Sequence[IngestResult]) -> None:
    """Raise `IngestError` if any month failed. Empty files are reported but are not failures."""
    failures = [
        f"{result.period} ({result.cause})"
        for result in results
        if result.status == "failed"
    ]
    if failures:
        raise IngestError(f"not ingested: {', '.join(failures)}")


def ingested_totals(lake: Lake) -> DataFrame:
    """Return the run and current control totals for each month whose latest ingest succeeded."""
    succeeded = IngestLog.of(lake).latest().filter(F.col("status") == "success")
    runs = succeeded.select(*PERIOD, F.col("run").alias("finished_in_run"))
    return runs.join(
        lake.bronze.read().groupBy(*PERIOD).agg(*control_totals()), list(PERIOD)
    )


def _ingest_batch(
    landing: LandingSource,
    bronze: MonthlyTable,
    periods: Sequence[Period],
    started_at: datetime,
) -> list[IngestResult]:
    faults = landing.faults(periods)
    faults |= _write_months(
        landing,
        bronze,
        [period for period in periods if period not in faults],
        started_at,
    )
    row_counts = count_rows_by_period(
        bronze.read(period for period in periods if period not in faults)
    )
    results = []
    for period in periods:
        if fault := faults.get(period):
            log.warning("%s: %s, %s", period, *fault)
            results.append(IngestResult(*period, fault.status, cause=fault.cause))
        else:
            log.info("%s: %d rows ingested", period, row_counts[period])
            results.append(IngestResult(*period, "success", row_counts[period]))
    return results


def _write_months(
    landing: LandingSource,
    bronze: MonthlyTable,
    periods: Sequence[Period],
    started_at: datetime,
) -> dict[Period, Fault]:
    """Write the months in one job, bisecting to isolate corrupt files that have valid footers."""
    if not periods:
        return {}
    df = landing.rows(periods).withColumn(
        "ingestion_timestamp", timestamp_literal(started_at)
    )
    try:
        written = bronze.replace_months(df)
    except SPARK_ERRORS as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        if len(periods) == 1:
            return {periods[0]: Fault.unreadable(error)}
        middle = len(periods) // 2
        left_faults = _write_months(landing, bronze, periods[:middle], started_at)
        return left_faults | _write_months(
            landing, bronze, periods[middle:], started_at
        )
    return {
        period: Fault("empty", "the file has no rows")
        for period in periods
        if period not in written
    }


def read_landing_tables(spark: SparkSession, data_dir: str) -> LandingTables:
    """Read the extract's landing files in both the current and legacy schemas."""
    return LandingTables(
        extracts.landing_trips(spark, data_dir),
        extracts.landing_legacy(spark, data_dir),
    )


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with a copy of the extract's bronze table, partitioned by month."""
    lake = Lake.scratch(spark)
    lake.bronze.replace_months(
        rebalance_if_many_months(extracts.bronze_trips(spark, data_dir))
    )
    return lake


def bronze_ingest(
    spark: SparkSession, data_dir: str, months: str | None = None
) -> DataFrame:
    """Ingest the given months (by default, all with a landing file) and return the bronze table."""
    landing = read_landing_tables(spark, data_dir)
    periods = landing.periods if months is None else parse_periods(months)
    lake = Lake.scratch(spark)
    ingest_months(landing, lake, periods)
    return lake.bronze.read().drop("ingestion_timestamp")


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill old and corrected months into populated bronze and return totals by source file."""
    lake = create_lake_with_bronze(spark, data_dir)
    landing = read_landing_tables(spark, data_dir)
    ingest_months(landing, lake, landing.periods)
    return lake.bronze.read().groupBy(*PERIOD, "source_file").agg(*control_totals())


def bronze_period_scan(
    spark: SparkSession,
    data_dir: str,
    months: str = "2022-03, 2022-09,2023-1,2023-12,2022-03",
) -> DataFrame:
    """Read the given months from bronze without accessing any other partition."""
    periods = parse_periods(months)
    return create_lake_with_bronze(spark, data_dir).bronze.read(periods)
