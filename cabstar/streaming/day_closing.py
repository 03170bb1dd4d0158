"""Finalize each day's totals after a grace period, and route late trips to a corrections table.

Progress is based on ingestion time, never on the cabs' event time: with a watermark on pickup
time, one trip dated 2041 would close every day at once, and Spark would silently drop the late
trips. Here every trip ends up in an open day, a closed day or the corrections table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstar.functions.trips import (
    control_totals,
    has_plausible_pickup,
    pickup_date,
    sum_columns,
)
from cabstar.operators.joins import union_all
from cabstar.schemas import BRONZE, PICKUP, Schema
from cabstar.session import materialize, create_small_dataframe
from cabstar.sources.lake import Lake
from cabstar.sources.storage import StoragePath
from cabstar.sources.tables import UnpartitionedTable
from cabstar.streaming.batches import (
    BatchId,
    BatchLog,
    extract_bronze_stream,
    start_stream,
)

# Monthly files are loaded up to six weeks after the month ends, or ten weeks after it starts.
GRACE_DAYS = 90

DAY_TOTALS: Schema = {
    "pickup_date": "date",
    "row_count": "bigint",
    "total_amount_sum": "double",
}


@dataclass(frozen=True)
class DayBook:
    """Stores append-only closed days and corrections, with the open days as the only state.

    At most `grace_days` + 2 days are open at a time.
    """

    path: StoragePath
    grace_days: int = GRACE_DAYS

    @classmethod
    def of(cls, lake: Lake, grace_days: int = GRACE_DAYS) -> DayBook:
        return cls(lake.path("gold", "day_book"), grace_days)

    @property
    def closed_days(self) -> BatchLog:
        return BatchLog(self.path / "closed_days", DAY_TOTALS)

    @property
    def corrections(self) -> BatchLog:
        return BatchLog(self.path / "corrections", {**BRONZE, "reason": "string"})

    def open_days(self) -> DataFrame:
        committed_batches = [
            int(marker.name) for marker in (self.path / "first_open_day").children()
        ]
        return self._open_after(max(committed_batches, default=-1))

    def start(self, bronze: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(bronze, self.path / "checkpoint", self.post, every)

    def post(self, trips: DataFrame, batch_id: BatchId) -> None:
        """Process a batch. Replays are idempotent, as only the previous batch's state is read."""
        first_open_day = self._first_open_after(batch_id.number - 1)
        classified = trips.withColumn("reason", self._correction_reason(first_open_day))
        self.corrections.write(classified.filter(F.col("reason").isNotNull()), batch_id)

        if latest_ingestion_date := trips.agg(
            F.max("ingestion_timestamp").cast("date")
        ).first()[0]:
            first_open_day = max(
                first_open_day, latest_ingestion_date - timedelta(self.grace_days)
            )
        daily_totals = materialize(
            classified.filter(F.col("reason").isNull())
            .groupBy(pickup_date())
            .agg(*control_totals())
            .unionByName(self._open_after(batch_id.number - 1))
            .groupBy("pickup_date")
            .agg(*sum_columns("row_count", "total_amount_sum"))
        )
        should_close = _is_before("pickup_date", first_open_day)
        self.closed_days.write(daily_totals.filter(should_close), batch_id)
        self._state(batch_id.number).replace(daily_totals.filter(~should_close))
        if not self._note(batch_id.number).exists():
            self._note(batch_id.number).create_text(first_open_day.isoformat())

    def statement(self) -> DataFrame:
        """Return totals per day and ``status``: closed, open, or the correction reason."""
        grouped_corrections = self.corrections.read().groupBy(
            pickup_date(), F.col("reason").alias("status")
        )
        return union_all(
            [
                grouped_corrections.agg(*control_totals()),
                self.closed_days.read().withColumn("status", F.lit("closed")),
                self.open_days().withColumn("status", F.lit("open")),
            ]
        )

    def _correction_reason(self, first_open_day: date) -> Column:
        # Local pickup time may be a day ahead of the UTC ingestion timestamp.
        age_days = F.datediff("ingestion_timestamp", PICKUP)
        is_implausible = ~has_plausible_pickup() | (age_days < -1)
        is_late = (age_days > self.grace_days) | _is_before(PICKUP, first_open_day)
        return F.when(is_implausible, "absurd_clock").when(is_late, "late")

    def _first_open_after(self, batch_number: int) -> date:
        return (
            date.fromisoformat(self._note(batch_number).read_text())
            if batch_number >= 0
            else date.min
        )

    def _open_after(self, batch_number: int) -> DataFrame:
        if batch_number < 0:
            return create_small_dataframe(self.path.spark, [], DAY_TOTALS)
        return self._state(batch_number).read()

    def _state(self, batch_number: int) -> UnpartitionedTable:
        """Return the state table, alternating directories so a batch never overwrites its input."""
        return UnpartitionedTable(
            self.path / "open_days" / str(batch_number % 2), DAY_TOTALS
        )

    def _note(self, batch_number: int) -> StoragePath:
        return self.path / "first_open_day" / str(batch_number)


def _is_before(time_col: str, cutoff: date) -> Column:
    return F.col(time_col).cast("date") < F.lit(cutoff.isoformat()).cast("date")


def stream_day_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into an empty store, and return its daily closed, open and correction totals."""
    store = DayBook.of(Lake.scratch(spark))
    store.start(extract_bronze_stream(spark, data_dir)).awaitTermination()
    return store.statement()
