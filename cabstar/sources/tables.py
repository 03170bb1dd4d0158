"""Parquet tables with a declared schema: unpartitioned or partitioned as ``year=YYYY/month=MM``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.errors import JobError
from cabstar.operators.conform import conform_to_schema
from cabstar.operators.joins import union_all
from cabstar.operators.placement import OPEN_FILES_SETTING, open_files_per_task
from cabstar.operators.trip_ids import POSITION, SERIAL, with_positions, with_serials
from cabstar.periods import Period, in_periods, get_periods
from cabstar.schemas import PERIOD, Schema, ddl
from cabstar.session import (
    run_concurrently,
    session_settings,
    create_small_dataframe,
    limit_task_size,
)
from cabstar.sources.legacy_calendar import HYBRID_CALENDAR
from cabstar.sources.storage import StoragePath


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output file writers so that partitioned writes skip the sort.

    Otherwise each task first sorts all its rows, which takes about 15 times their on-disk size. A
    task that reaches the open file limit still sorts its remaining rows, spilling if necessary.
    """
    return session_settings(
        spark, {OPEN_FILES_SETTING: str(open_files_per_task(spark))}
    )


@dataclass(frozen=True)
class UnpartitionedTable:
    """A table that is fully overwritten on every write."""

    path: StoragePath
    schema: Schema

    def read(self) -> DataFrame:
        return self.path.spark.read.schema(ddl(self.schema)).parquet(self.path.uri)

    def replace(self, df: DataFrame) -> None:
        df.selectExpr(*self.schema).write.mode("overwrite").parquet(self.path.uri)


@dataclass(frozen=True)
class MonthlyTable:
    """A table whose monthly partitions are read and overwritten independently.

    If `keeps_serials` is set, the serial column is persisted when present. `checkpoints` is the
    checkpoint root of the streaming queries that may read the table.
    """

    path: StoragePath
    schema: Schema
    keeps_serials: bool = False
    checkpoints: StoragePath | None = None

    @property
    def spark(self) -> SparkSession:
        return self.path.spark

    def folders(
        self, periods: Iterable[Period] | None = None
    ) -> dict[Period, list[StoragePath]]:
        """List each month's partition folders. Both ``month=3`` and ``month=03`` may exist."""
        requested = None if periods is None else set(periods)
        partitions: dict[Period, list[StoragePath]] = {}
        for year, year_folder in _list_partition_folders(self.path, "year"):
            if requested is None or any(period.year == year for period in requested):
                for month, folder in _list_partition_folders(year_folder, "month"):
                    partitions.setdefault(Period(year, month), []).append(folder)
        selected = partitions if requested is None else requested & partitions.keys()
        return {period: partitions[period] for period in sorted(selected)}

    def read(
        self, periods: Iterable[Period] | None = None, positions: bool = False
    ) -> DataFrame:
        """Read the given months (all by default) without listing files in other partitions.

        `positions` adds columns with each row's storage position.
        """
        return self._scan(self._uris(periods), self.schema, positions)

    def read_conformed(
        self, periods: Iterable[Period] | None = None, positions: bool = False
    ) -> DataFrame:
        """Like `read`, but tolerate schema drift (types, names or columns) from other writers.

        No reader option lets one scan mix types such as integer and double. Instead, each folder's
        schema is inferred from its Parquet footers, folders with the same schema share a scan, and
        each scan is conformed to the declared schema.
        """

        def infer_schema(uri: str) -> tuple[tuple[str, str], ...]:
            dtypes = self.spark.read.option("mergeSchema", True).parquet(uri).dtypes
            return tuple(
                (name, dtype) for name, dtype in dtypes if name.lower() not in PERIOD
            )

        uris = [
            uri
            for uri in self._uris(periods)
            if StoragePath(self.spark, uri).any_child()
        ]
        if not uris:
            return self._scan([], self.schema, positions)
        uris_by_schema: dict[tuple, list[str]] = {}
        for uri, file_schema in zip(
            uris, run_concurrently(self.spark, infer_schema, uris)
        ):
            uris_by_schema.setdefault(file_schema, []).append(uri)
        scans = (
            self._scan(folders, {**dict(file_schema), **PERIOD}, positions)
            for file_schema, folders in uris_by_schema.items()
        )
        extra_columns = POSITION if positions else ()
        return union_all(
            conform_to_schema(scan, self.schema, extra_columns) for scan in scans
        )

    def read_for_rewrite(self, periods: Sequence[Period]) -> DataFrame:
        """Read months for a partial or full rewrite, including serials if the table stores them."""
        df = self.read_conformed(periods, positions=self.keeps_serials)
        return with_serials(df) if self.keeps_serials else df

    def require_unstreamed(self, periods: Iterable[Period]) -> None:
        """Raise if a stream has consumed any of the months: it would reprocess rewritten files."""
        checkpoint_folders = self.checkpoints.children() if self.checkpoints else []
        source_logs = [checkpoint / "sources" for checkpoint in checkpoint_folders]
        if not (uris := [log.uri for log in source_logs if log.exists()]):
            return
        # The file source log has one JSON line for each file that the stream has consumed.
        log_entries = self.spark.read.text(uris, recursiveFileLookup=True)
        partition_pattern = (
            rf"/{re.escape(self.path.name)}/year=(-?[0-9]+)/month=([0-9]+)/"
        )
        consumed_months = log_entries.select(
            *(
                F.regexp_extract("value", partition_pattern, group)
                .try_cast("int")
                .alias(name)
                for group, name in enumerate(PERIOD, start=1)
            )
        )
        if conflicts := get_periods(consumed_months.filter(in_periods(periods))):
            raise JobError(
                f"a stream has read {', '.join(map(str, conflicts))} and would count rewritten "
                f"trips twice: retire its checkpoint under {self.checkpoints} and its table first"
            )

    def replace_months(
        self, df: DataFrame, periods: Iterable[Period] = ()
    ) -> list[Period]:
        """Overwrite every monthly partition present in `df` in one job, and return those months.

        Any of `periods` with no rows in `df` is truncated. Other partitions are untouched, and
        nothing changes if the job fails. `df` may be derived from this table.
        """
        previous_files = self._one_file_per_month()
        self._write(df, "dynamic")
        written_periods = [
            period
            for period in self._one_file_per_month()
            if period not in previous_files or not previous_files[period].exists()
        ]

        run = uuid.uuid4().hex
        for period, folders in self.folders({*written_periods, *periods}).items():
            if period not in written_periods:
                self._leave_empty(folders)
            for folder in folders:
                if folder != self.path / period.folder:
                    self.retire(folder, run)
        return written_periods

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table. Intended for side tables with no concurrent readers."""
        self._write(df, "static")

    def retire(self, folder: StoragePath, run: str) -> None:
        """Archive a partition folder under ``_retired``, where it is hidden from readers."""
        folder.move_to(
            self.side_table("retired", run).path / folder.parent.name / folder.name
        )

    def side_table(self, purpose: str, run: str) -> MonthlyTable:
        """Return a table with the same schema, in a subfolder that this table's readers ignore."""
        return replace(self, path=self.path / f"_{purpose}" / run)

    def _scan(self, uris: list[str], schema: Schema, positions: bool) -> DataFrame:
        columns = {**schema, **POSITION} if positions else schema
        if not uris:
            return create_small_dataframe(self.spark, [], columns)
        reader = self.spark.read.options(basePath=self.path.uri, **HYBRID_CALENDAR)
        serial_schema = (
            {SERIAL: POSITION[SERIAL]} if positions and self.keeps_serials else {}
        )
        scan = reader.schema(ddl({**schema, **serial_schema})).parquet(*uris)
        scan = with_positions(scan) if positions else scan
        return scan.selectExpr(*(f"`{name}`" for name in columns))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        """Write with small tasks, since each buffers its rows in open file writers or in a sort."""
        serial_columns = [SERIAL] if self.keeps_serials and SERIAL in df.columns else []
        writer = (
            df.selectExpr(*self.schema, *serial_columns)
            .withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))
            .write.partitionBy(*PERIOD)
            .option("partitionOverwriteMode", overwrite_mode)
        )
        with limit_task_size(df.sparkSession), unsorted_writes(df.sparkSession):
            writer.parquet(self.path.uri, mode="overwrite")

    def _one_file_per_month(self) -> dict[Period, StoragePath]:
        """Return one file per month to detect overwrites, as file names are unique per write."""
        files = {
            period: (self.path / period.folder).any_child() for period in self.folders()
        }
        return {period: file for period, file in files.items() if file}

    def _leave_empty(self, folders: Iterable[StoragePath]) -> None:
        """Truncate the given partition folders.

        An empty partitioned write creates no data file that could be mistaken for new data.
        """
        writer = create_small_dataframe(self.spark, [], self.schema).write.partitionBy(
            *PERIOD
        )
        for folder in folders:
            writer.option("partitionOverwriteMode", "static").parquet(
                folder.uri, mode="overwrite"
            )

    def _uris(self, periods: Iterable[Period] | None) -> list[str]:
        return [
            folder.uri
            for folders in self.folders(periods).values()
            for folder in folders
        ]


def _list_partition_folders(
    parent: StoragePath, column: str
) -> list[tuple[int, StoragePath]]:
    """Return (partition value, path) for each subfolder named ``<column>=<number>``."""
    pattern = re.compile(f"{column}=(-?[0-9]+)")
    matches = ((pattern.fullmatch(folder.name), folder) for folder in parent.children())
    return [(int(match[1]), folder) for match, folder in matches if match]
