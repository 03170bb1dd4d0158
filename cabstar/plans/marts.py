"""An aggregate trip mart that is refreshed incrementally, without a full recompute."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.trips import (
    all_not_null,
    is_valid,
    pickup_date,
    revenue,
    sum_columns,
    trip_count,
)
from cabstar.operators.placement import rebalance_by_month
from cabstar.periods import (
    Period,
    in_periods,
    month_number,
    period_columns,
    get_periods,
)
from cabstar.schemas import PERIOD, PICKUP, Schema
from cabstar.session import materialize
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.landing import conform_landing_trips
from cabstar.sources.tables import MonthlyTable

DAY_AND_ZONE: Schema = {"pickup_date": "date", "pulocationid": "int"}
DAILY_FIGURES: Schema = {"trips": "bigint", "miles": "double", "revenue": "double"}


@dataclass(frozen=True)
class DailyZoneMart:
    """Trip count, miles and revenue by pickup date and zone.

    Late-arriving trips mean a monthly file can affect dates in other months. `contributions`
    therefore holds partial aggregates partitioned by source period, and `summary` holds their
    totals partitioned by pickup month. Replacing a file does not require rereading the others.
    """

    contributions: MonthlyTable
    summary: MonthlyTable

    @classmethod
    def of(cls, lake: Lake) -> DailyZoneMart:
        schema = {**DAY_AND_ZONE, **DAILY_FIGURES, **PERIOD}
        return cls(
            MonthlyTable(lake.path("gold", "daily_zone_contributions"), schema),
            MonthlyTable(lake.path("gold", "daily_zone_summary"), schema),
        )

    def read(self) -> DataFrame:
        return self.summary.read().drop(*PERIOD)

    def refresh(self, trips: DataFrame, periods: Sequence[Period]) -> None:
        """Recompute the given periods' contributions from ``trips`` and update the summary.

        The summary is written first so that an interrupted refresh can be retried: the old
        contributions are needed to identify the dates that lose trips.
        """
        new_contributions = materialize(
            trips.filter(in_periods(periods) & is_valid() & all_not_null(PICKUP))
            .groupBy(pickup_date(), "pulocationid", *PERIOD)
            .agg(trip_count(), F.sum("trip_distance").alias("miles"), revenue())
        )
        pickup_period_columns = period_columns(month_number("pickup_date"))
        old_contributions = self.contributions.read(periods)
        affected_periods = get_periods(
            old_contributions.unionByName(new_contributions).withColumns(
                pickup_period_columns
            )
        )
        unchanged_contributions = self.contributions.read(
            set(self.contributions.folders()) - set(periods)
        )
        totals = (
            unchanged_contributions.unionByName(new_contributions)
            .withColumns(pickup_period_columns)
            .filter(in_periods(affected_periods))
            .groupBy(*DAY_AND_ZONE, *PERIOD)
            .agg(*sum_columns(*DAILY_FIGURES))
        )
        self.summary.replace_months(rebalance_by_month(totals), affected_periods)
        self.contributions.replace_months(
            rebalance_by_month(new_contributions), periods
        )


def daily_zone_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bronze by day and zone, then refresh incrementally from newer landing files."""
    mart = DailyZoneMart.of(Lake.scratch(spark))
    bronze = extracts.bronze_trips(spark, data_dir)
    incoming = conform_landing_trips(extracts.landing_trips(spark, data_dir))
    mart.refresh(bronze, get_periods(bronze))
    mart.refresh(incoming, get_periods(incoming))
    return mart.read()
