"""Table paths in the data lake: ``<root>/<layer>/<subject>/<table>``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cabstar.schemas import BRONZE, FACT, LOCATION
from cabstar.session import create_work_folder
from cabstar.sources.storage import StoragePath
from cabstar.sources.tables import MonthlyTable, UnpartitionedTable

DEFAULT_SUBJECT = "cab"


@dataclass(frozen=True)
class Lake:
    root: StoragePath
    subject: str = DEFAULT_SUBJECT

    @classmethod
    def at(cls, spark: SparkSession, root: str, subject: str = DEFAULT_SUBJECT) -> Lake:
        return cls(StoragePath(spark, root), subject)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared folder, deleted on application exit."""
        return cls(create_work_folder(spark))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def path(self, layer: str, table: str) -> StoragePath:
        return self.root / layer / self.subject / table

    @property
    def landing(self) -> StoragePath:
        return self.root / "landing" / self.subject

    @property
    def checkpoints(self) -> StoragePath:
        return self.root / "checkpoints" / self.subject

    @property
    def zone_file(self) -> StoragePath:
        return self.path("bronze", "zones") / "zone_lookup.csv"

    @property
    def bronze(self) -> MonthlyTable:
        folder = self.path("bronze", "trip_data")
        return MonthlyTable(
            folder, BRONZE, keeps_serials=True, checkpoints=self.checkpoints
        )

    @property
    def fact(self) -> MonthlyTable:
        return MonthlyTable(self.path("gold", "fact_trip"), FACT)

    @property
    def locations(self) -> UnpartitionedTable:
        return UnpartitionedTable(self.path("gold", "dim_location"), LOCATION)
