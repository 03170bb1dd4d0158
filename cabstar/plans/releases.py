"""Publish fact partitions and their dimension atomically, so readers never see a partial run.

Each build is staged in its own directory, invisible to readers. A release is a small manifest
that maps the dimension and each monthly partition to a build. Creating the manifest publishes
the star schema. Builds are immutable, so any earlier release can be restored the same way.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.errors import JobError
from cabstar.functions.trips import control_totals
from cabstar.operators.joins import union_all
from cabstar.operators.trip_ids import with_positions
from cabstar.periods import Period, in_periods, parse_period
from cabstar.plans.gold import fact_rows
from cabstar.plans.locations import as_dimension
from cabstar.quality.keys import require_unique, with_unknown_location_flags
from cabstar.schemas import FACT, LOCATION, PERIOD
from cabstar.session import create_small_dataframe
from cabstar.sources import extracts
from cabstar.sources.lake import Lake
from cabstar.sources.landing import conform_landing_trips
from cabstar.sources.storage import StoragePath
from cabstar.sources.tables import MonthlyTable, UnpartitionedTable


@dataclass(frozen=True)
class Release:
    number: int
    dimension_build: str
    month_builds: Mapping[Period, str]

    @classmethod
    def from_json(cls, text: str) -> Release:
        manifest = json.loads(text)
        months = {
            parse_period(month): build_id
            for month, build_id in manifest["months"].items()
        }
        return cls(manifest["number"], manifest["dimension"], months)

    def to_json(self) -> str:
        months = {
            str(period): build_id
            for period, build_id in sorted(self.month_builds.items())
        }
        manifest = {
            "number": self.number,
            "dimension": self.dimension_build,
            "months": months,
        }
        return json.dumps(manifest, indent=1)

    def periods_by_build(self) -> dict[str, list[Period]]:
        periods: dict[str, list[Period]] = {}
        for period, build_id in self.month_builds.items():
            periods.setdefault(build_id, []).append(period)
        return periods


@dataclass(frozen=True)
class PublishedStar:
    """A versioned star schema. Call `current` once and read both tables from that release."""

    path: StoragePath

    @classmethod
    def of(cls, lake: Lake) -> PublishedStar:
        return cls(lake.path("gold", "published_star"))

    def current(self) -> Release | None:
        manifests = (self.path / "releases").children()
        return Release.from_json(manifests[-1].read_text()) if manifests else None

    def release(self, number: int) -> Release:
        if not self._file(number).exists():
            raise JobError(f"there is no release {number}")
        return Release.from_json(self._file(number).read_text())

    def dimension(self, release: Release) -> DataFrame:
        return self._dimension(release.dimension_build).read()

    def fact(self, release: Release) -> DataFrame:
        builds = release.periods_by_build()
        if not builds:
            return create_small_dataframe(self.path.spark, [], FACT)
        return union_all(
            self._fact(build_id).read(periods) for build_id, periods in builds.items()
        )

    def publish(self, fact_months: DataFrame, dimension: DataFrame) -> Release:
        """Publish the dimension and the months in `fact_months`, carrying other months forward.

        The staged build must pass key uniqueness checks first. On any failure, including a
        concurrent release, this raises and leaves the published tables unchanged.
        """
        previous = self.current() or Release(0, "", {})
        build_id = uuid.uuid4().hex
        self._dimension(build_id).replace(dimension)
        rebuilt_periods = self._fact(build_id).replace_months(fact_months)
        require_unique(self._dimension(build_id).read(), "location_id")
        require_unique(self._fact(build_id).read(), "trip_id")
        month_builds = {
            **previous.month_builds,
            **dict.fromkeys(rebuilt_periods, build_id),
        }
        return self._commit(Release(previous.number + 1, build_id, month_builds))

    def restore(self, number: int) -> Release:
        """Roll back by republishing an earlier release. No trip data is read or written."""
        target_release = self.release(number)
        return self._commit(replace(target_release, number=self.current().number + 1))

    def _commit(self, release: Release) -> Release:
        self._file(release.number).create_text(release.to_json())
        return release

    def _file(self, number: int) -> StoragePath:
        return self.path / "releases" / f"{number:08d}.json"

    def _dimension(self, build_id: str) -> UnpartitionedTable:
        return UnpartitionedTable(
            self.path / "builds" / build_id / "dim_location", LOCATION
        )

    def _fact(self, build_id: str) -> MonthlyTable:
        return MonthlyTable(self.path / "builds" / build_id / "fact_trip", FACT)


def release_changes(star: PublishedStar, earlier: Release, later: Release) -> DataFrame:
    """Report each month of the later release as added, replaced or kept, with its metrics."""
    unchanged = [
        period
        for period, _ in earlier.month_builds.items() & later.month_builds.items()
    ]
    row_count, total_amount = control_totals()
    unknown_zone_count = F.count_if(F.col("unknown_pickup") | F.col("unknown_dropoff"))
    later_metrics = (
        with_unknown_location_flags(star.fact(later), star.dimension(later))
        .groupBy(*PERIOD)
        .agg(row_count, unknown_zone_count.alias("unknown_zone_rows"), total_amount)
    )
    earlier_counts = (
        star.fact(earlier).groupBy(*PERIOD).agg(F.count("*").alias("previous_rows"))
    )
    change_type = (
        F.when(F.col("previous_rows").isNull(), "added")
        .when(in_periods(unchanged), "kept")
        .otherwise("replaced")
    )
    return later_metrics.join(earlier_counts, list(PERIOD), "left").select(
        F.lit(later.number).alias("release_no"),
        *PERIOD,
        change_type.alias("change"),
        F.coalesce("previous_rows", F.lit(0)).alias("previous_rows"),
        "row_count",
        "unknown_zone_rows",
        "total_amount_sum",
    )


def gold_atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a release from bronze, then one for months with a newer file, and compare them."""
    star = PublishedStar.of(Lake.scratch(spark))
    dimension = as_dimension(extracts.zones(spark, data_dir))
    bronze = extracts.bronze_trips(spark, data_dir)
    landing = conform_landing_trips(extracts.landing_trips(spark, data_dir))
    first_release = star.publish(fact_rows(with_positions(bronze)), dimension)
    star.publish(fact_rows(with_positions(landing)), dimension)
    return release_changes(star, first_release, star.current())
