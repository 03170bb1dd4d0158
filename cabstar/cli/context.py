"""CLI option definitions, and the context that resolves them to tables and connections."""

import argparse
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabstar.errors import JobError
from cabstar.functions.times import utc_now
from cabstar.periods import Period, in_periods, parse_period, parse_periods
from cabstar.plans.locations import ingest_zone_file
from cabstar.plans.releases import PublishedStar
from cabstar.plans.retention import RETENTION_DAYS
from cabstar.plans.warehouse import DISPOSITIONS
from cabstar.schemas import STORED_OBJECTS, ddl
from cabstar.sources.lake import DEFAULT_SUBJECT, Lake
from cabstar.sources.landing import FILE_PREFIX, LandingFolder
from cabstar.sources.listing import list_objects
from cabstar.sources.storage import StoragePath
from cabstar.sources.zone_file import read_lines
from cabstar.warehouses.base import Warehouse
from cabstar.warehouses.catalog import CatalogWarehouse
from cabstar.warehouses.jdbc import JdbcWarehouse


def _months(text: str) -> list[Period]:
    try:
        return parse_periods(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


OPTIONS = {
    "--lake": {"help": "root folder or URI of the lake"},
    "--subject": {
        "default": DEFAULT_SUBJECT,
        "help": "folder below each layer (%(default)s)",
    },
    "--months": {"type": _months, "help": "months as YYYY-MM, separated by commas"},
    "--landing": {"help": "folder of the landing files, if not the lake's own"},
    "--file-prefix": {
        "default": FILE_PREFIX,
        "help": "start of their names (%(default)s)",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip months that an earlier run finished",
    },
    "--zone-file": {"help": "the zone CSV file, if not the lake's own"},
    "--effective": {
        "type": datetime.fromisoformat,
        "help": "time at which it takes effect",
    },
    "--database": {"help": "PostgreSQL database; else PGDATABASE"},
    "--user": {"help": "database user; else PGUSER"},
    "--password": {"help": "that user's password; else PGPASSWORD, which is safer"},
    "--url": {"help": "whole JDBC address, instead of PGHOST, PGPORT and the database"},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "connections at once (%(default)s)",
    },
    "--dataset": {
        "help": "database of the Spark catalog, as the warehouse instead of JDBC"
    },
    "--disposition": {
        "choices": DISPOSITIONS,
        "default": "append",
        "help": "(%(default)s)",
    },
    "--listing": {
        "help": "storage inventory as Parquet: object_path, size_bytes, created_at"
    },
    "--by": {"nargs": "+", "metavar": "COLUMN", "help": "columns to count by"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "UTC time to judge ages at (now)",
    },
    "--max-age-days": {"type": int, "default": RETENTION_DAYS, "help": "(%(default)s)"},
    "--published": {
        "action": "store_true",
        "help": "read the star from its current release",
    },
    "--release": {"type": int, "help": "number of the release to put back"},
    "--score-from": {
        "type": parse_period,
        "help": "first month to score; earlier ones train",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "first day to forecast, as YYYY-MM-DD",
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '5 minutes'"
    },
    "--output": {
        "help": "new folder for the whole result as Parquet, instead of printing it"
    },
    "--show": {"type": int, "default": 50, "help": "rows to print (%(default)s)"},
}

LANDING_OPTIONS = ("--landing", "--file-prefix")
WAREHOUSE_OPTIONS = (
    "--database",
    "--user",
    "--password",
    "--url",
    "--connections",
    "--dataset",
)
RESULT_OPTIONS = ("--output", "--show")
RETENTION_OPTIONS = ("--as-of", "--max-age-days")


@dataclass(frozen=True, repr=False)
class Context:
    """Execution context for a command. Tables are opened lazily."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def lake(self) -> Lake:
        return Lake.at(self.spark, self.options.lake, self.options.subject)

    @property
    def landing(self) -> LandingFolder:
        folder = StoragePath(self.spark, self.options.landing or self.lake.landing.uri)
        return LandingFolder(folder, self.options.file_prefix)

    @property
    def warehouse(self) -> Warehouse:
        options = self.options
        if options.dataset:
            return CatalogWarehouse(
                options.dataset, self.lake.path("warehouse", options.dataset)
            )
        jdbc_args = (options.database, options.user, options.password, options.url)
        return JdbcWarehouse.connect(
            self.spark, *jdbc_args, max_connections=options.connections
        )

    @property
    def months(self) -> list[Period] | None:
        """The requested months, or None for all months."""
        return getattr(self.options, "months", None)

    @property
    def as_of(self) -> datetime:
        return self.options.as_of or utc_now()

    def trips(self, positions: bool = False) -> DataFrame:
        return self.lake.bronze.read_conformed(self.months, positions)

    def whole_fact(self) -> DataFrame:
        return self._released["fact"] if self._released else self.lake.fact.read()

    def fact(self) -> DataFrame:
        if self.months is None:
            return self.whole_fact()
        if self._released:
            return self.whole_fact().filter(in_periods(self.months))
        return self.lake.fact.read(self.months)

    def zones(self) -> DataFrame:
        return self._released["zones"] if self._released else self.lake.locations.read()

    def zone_lines(self) -> DataFrame:
        return read_lines(self.spark, self.options.zone_file or self.lake.zone_file.uri)

    def delivered_zones(self) -> DataFrame:
        return ingest_zone_file(self.zone_lines(), self.lake)

    def objects(self) -> DataFrame:
        """Read the storage inventory if one was given; otherwise list the lake's objects."""
        if not self.options.listing:
            return list_objects(self.lake.root)
        return self.spark.read.schema(ddl(STORED_OBJECTS)).parquet(self.options.listing)

    def deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.show, truncate=False)

    @cached_property
    def _released(self) -> dict[str, DataFrame]:
        """The fact and dimension tables from a single release; empty without ``--published``."""
        if not getattr(self.options, "published", False):
            return {}
        star = PublishedStar.of(self.lake)
        if (release := star.current()) is None:
            raise JobError("nothing has been published yet")
        return {"fact": star.fact(release), "zones": star.dimension(release)}
