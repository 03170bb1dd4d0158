"""A JDBC warehouse backed by PostgreSQL or the embedded Derby that ships with Spark.

Spark commits each task separately, so a failed JDBC write leaves partial data, and a task retried
after an executor loss writes duplicate rows. To avoid this, executors write numbered rows to a
staging table, and a database transaction inserts each row into the target table exactly once.
Loads are committed month by month, so transaction size does not grow with the history.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

from cabstar.errors import LoadError, SetupError
from cabstar.periods import Period
from cabstar.schemas import PERIOD, Schema
from cabstar.warehouses.base import Load, OverwriteScope, SqlTable, Warehouse, cast_to
from cabstar.warehouses.dialects import Dialect, get_dialect, quoted
from cabstar.warehouses.portions import (
    ROW_NUMBER,
    LoadChunk,
    compute_load_id,
    split_load,
)

log = logging.getLogger(__name__)

Execute = Callable[[str], int]

# Checkpoint table that records the months committed by incomplete loads.
PROGRESS = SqlTable(
    "load_progress",
    dict.fromkeys(["load_id", "table_name", "portion"], "string"),
    text_limits={"load_id": 64, "table_name": 128, "portion": 160},
    indexed=False,
)


class _StagedChunk(NamedTuple):
    """A chunk in a staging table. `select` returns each row once, cast to the target types."""

    portion: LoadChunk
    select: str


@dataclass(frozen=True)
class JdbcWarehouse(Warehouse):
    """JDBC connection settings and table operations. Credentials are excluded from ``repr``."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    table_prefix: str = ""
    max_connections: int = 8
    rows_per_batch: int = 2_000
    rows_per_fetch: int = 10_000
    rows_per_range: int = 1_000_000

    def __post_init__(self) -> None:
        get_dialect(self.url)

    @classmethod
    def connect(
        cls,
        spark: SparkSession,
        database: str | None = None,
        user: str | None = None,
        password: str | None = None,
        url: str | None = None,
        **options: int | str,
    ) -> JdbcWarehouse:
        """Create a warehouse, falling back to the standard PostgreSQL environment variables."""
        getenv = os.environ.get
        if url is None:
            database = database or getenv("PGDATABASE")
            if not database:
                raise SetupError("name the database, or set PGDATABASE")
            server = f"{getenv('PGHOST', 'localhost')}:{getenv('PGPORT', '5432')}"
            url = f"jdbc:postgresql://{server}/{database}?reWriteBatchedInserts=true"
        credentials = (user or getenv("PGUSER"), password or getenv("PGPASSWORD"))
        return cls(spark, url, *credentials, **options)

    def name_of(self, table: SqlTable) -> str:
        return quoted(self.table_prefix + table.name)

    def table_names(self) -> list[str]:
        """List the tables in the current schema that start with `table_prefix`, stripping it."""
        names = []
        with closing(self._connection()) as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            while result_set.next():
                if result_set.getString("TABLE_TYPE") in ("TABLE", "PARTITIONED TABLE"):
                    names.append(result_set.getString("TABLE_NAME"))
        prefix = self.table_prefix
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def definition(self, table: SqlTable) -> str:
        """Build the CREATE TABLE statement, including primary and foreign keys."""
        clauses = [
            f"{quoted(name)} {self._dialect.column_type(table, name)}"
            for name in table.schema
        ]
        if table.key:
            clauses.append(f"PRIMARY KEY ({quoted(*table.key)})")
        for name, parent in table.foreign_keys.items():
            clauses.append(
                f"FOREIGN KEY ({quoted(name)}) REFERENCES {self.name_of(parent)}"
            )
        return f"CREATE TABLE {self.name_of(table)} ({', '.join(clauses)})"

    def index_definitions(self, table: SqlTable) -> list[str]:
        """Build index DDL for monthly overwrites and range reads, unless the key covers them."""
        columns = tuple(
            dict.fromkeys([*(PERIOD if table.is_monthly else ()), table.split_by])
        )
        if not table.indexed or table.key[: len(columns)] == columns:
            return []
        name = quoted(f"{self.table_prefix}{table.name}_ranges")
        return [f"CREATE INDEX {name} ON {self.name_of(table)} ({quoted(*columns)})"]

    def create_missing(self, *tables: SqlTable) -> None:
        existing = self.table_names()
        self._create(table for table in tables if table.name not in existing)

    @contextmanager
    def temporary(self, *tables: SqlTable) -> Iterator[None]:
        """Create the tables, which must not already exist, and drop them on exit."""
        self._create(tables)
        try:
            yield
        finally:
            with self._transaction() as execute:
                for table in reversed(tables):
                    execute(f"DROP TABLE {self.name_of(table)}")

    def load(self, *loads: Load) -> None:
        """Commit one month at a time. Rerunning an interrupted load resumes from its checkpoint.

        Unpartitioned tables are committed with the first month, so a single-month load is atomic.
        Their stale keys are deleted with the last month, once they are no longer referenced.
        Each table is locked against concurrent loads during a write; PostgreSQL still allows reads.
        """
        self.create_missing(PROGRESS, *(load.table for load in loads))
        chunks = [
            chunk for load in loads for chunk in split_load(load, self._cleared(load))
        ]
        load_id = compute_load_id(chunks)
        committed = self._resume(loads, load_id)
        monthly_chunks = [
            chunk for chunk in chunks if chunk.period and chunk.name not in committed
        ]
        unpartitioned = [chunk for chunk in chunks if not chunk.period]
        with ExitStack() as stack:
            staged_tables = [
                stack.enter_context(self._staged(chunk)) for chunk in unpartitioned
            ]
            pending = [] if committed else staged_tables
            for chunk in monthly_chunks[:-1]:
                with self._staged(chunk) as staged, self._transaction() as execute:
                    self._move(execute, [*pending, staged])
                    checkpoint = f"'{load_id}', '{chunk.table.name}', '{chunk.name}'"
                    execute(
                        f"INSERT INTO {self.name_of(PROGRESS)} VALUES ({checkpoint})"
                    )
                pending = []
            last_month = [
                stack.enter_context(self._staged(chunk))
                for chunk in monthly_chunks[-1:]
            ]
            with self._transaction() as execute:
                self._move(execute, [*pending, *last_month])
                for staged in reversed(staged_tables):
                    self._drop_other_keys(execute, staged)
                execute(
                    f"DELETE FROM {self.name_of(PROGRESS)} WHERE \"load_id\" = '{load_id}'"
                )

    def append(self, df: DataFrame, table: SqlTable) -> None:
        """Append rows with Spark's parallel JDBC writer, using one transaction per task."""
        options = {
            "batchsize": self.rows_per_batch,
            "numPartitions": self.max_connections,
        }
        writer = df.write.options(**options)
        writer.jdbc(self.url, self.name_of(table), "append", self._properties())

    def read(self, table: SqlTable, columns: Iterable[str] | None = None) -> DataFrame:
        """Read a table in parallel, partitioned by the predicates from `ranges`."""
        schema = {name: table.schema[name] for name in columns or table.schema}
        filter_columns = [table.split_by, *(PERIOD if table.is_monthly else ())]
        df = self.spark.read.jdbc(
            self.url,
            f"({self.select_stored(table, dict.fromkeys([*filter_columns, *schema]))}) table_rows",
            predicates=self.ranges(table),
            properties={**self._properties(), "fetchsize": str(self.rows_per_fetch)},
        )
        return cast_to(df.coalesce(self.max_connections), schema)

    def ranges(self, table: SqlTable) -> list[str]:
        """Build index-friendly partition predicates such that each row matches exactly one.

        Trip ids are skewed and may overlap between months, so equal-width ranges do not work. Each
        month is split at its own quantiles, found by scanning the index in `rows_per_range` steps.
        """
        key = quoted(table.split_by)
        source = self.name_of(table)
        order = f"{quoted(*PERIOD)}, {key}" if table.is_monthly else key
        offset = f"OFFSET {self.rows_per_range - 1:d} ROWS FETCH FIRST ROW ONLY"
        ranges = []
        with closing(self._connection()) as connection:
            for month in (
                map(_month_predicate, self._months(table))
                if table.is_monthly
                else ["1 = 1"]
            ):
                splits, lower = [], f"{key} IS NOT NULL"
                query = f"SELECT {key} FROM {source} WHERE {month} AND"
                while rows := _fetch(
                    connection, f"{query} {lower} ORDER BY {order} {offset}"
                ):
                    ((boundary,),) = rows
                    splits.append(f"{lower} AND {key} <= {boundary}")
                    lower = f"{key} > {boundary}"
                ranges += [
                    f"{month} AND {cond}" for cond in (*splits, lower, f"{key} IS NULL")
                ]
        return ranges or ["1 = 1"]

    def select_stored(self, table: SqlTable, columns: Iterable[str]) -> str:
        """Build a SELECT that reads timestamps as text to avoid JDBC's JVM time zone conversion."""

        def to_sql(name: str) -> str:
            if table.schema[name] != "timestamp_ntz":
                return quoted(name)
            return (
                f"{self._dialect.time_as_text.format(quoted(name))} AS {quoted(name)}"
            )

        return f"SELECT {', '.join(map(to_sql, columns))} FROM {self.name_of(table)}"

    def select_staged(self, staging: SqlTable, table: SqlTable, repeated: bool) -> str:
        """Build a SELECT that casts staged rows to the target table's types.

        If `repeated` is set, rows written by retried tasks are deduplicated by row number.
        """

        def to_sql(name: str) -> str:
            if table.schema[name] == "timestamp_ntz":
                return self._dialect.text_as_time.format(quoted(name))
            if table.schema[name] == "string" and (
                repeated or name in table.text_limits
            ):
                return f"CAST({quoted(name)} AS {self._dialect.comparable_text})"
            return quoted(name)

        exprs = ", ".join(f"{to_sql(name)} AS {quoted(name)}" for name in table.schema)
        if not repeated:
            return f"SELECT {exprs} FROM {self.name_of(staging)}"
        dedup_sql = f"SELECT DISTINCT {quoted(ROW_NUMBER)}, {exprs} FROM {self.name_of(staging)}"
        return f"SELECT {quoted(*table.schema)} FROM ({dedup_sql}) numbered"

    def row_counts(self, *tables: SqlTable) -> DataFrame:
        count_queries = (
            f"SELECT CAST('{table.name}' AS VARCHAR(128)), COUNT(*) FROM {self.name_of(table)}"
            for table in tables
        )
        schema = {"table_name": "string", "row_count": "bigint"}
        return self._query(" UNION ALL ".join(count_queries), schema)

    def month_totals(self, fact: SqlTable) -> DataFrame:
        return self._query(
            f"SELECT {quoted(*PERIOD)}, COUNT(*), SUM({quoted('total_amount')}) "
            f"FROM {self.name_of(fact)} GROUP BY {quoted(*PERIOD)}",
            {**PERIOD, "row_count": "bigint", "total_amount_sum": "double"},
        )

    def _query(self, sql: str, schema: Schema) -> DataFrame:
        """Push an aggregate query down to the database and return its small result."""
        query = f"({sql}) result_rows ({quoted(*schema)})"
        return cast_to(
            self.spark.read.jdbc(self.url, query, properties=self._properties()), schema
        )

    def _create(self, tables: Iterable[SqlTable]) -> None:
        with self._transaction() as execute:
            for table in tables:
                for statement in (
                    self.definition(table),
                    *self.index_definitions(table),
                ):
                    execute(statement)

    def _months(self, table: SqlTable) -> list[Period]:
        query = f"SELECT DISTINCT {quoted(*PERIOD)} FROM {self.name_of(table)}"
        with closing(self._connection()) as connection:
            return [Period(*row) for row in _fetch(connection, query)]

    def _cleared(self, load: Load) -> Sequence[Period]:
        """Return the months to overwrite, whether or not the load has new rows for them."""
        if load.replaces is OverwriteScope.EVERYTHING and load.table.is_monthly:
            return self._months(load.table)
        return load.periods if load.replaces is OverwriteScope.MONTHS else ()

    def _resume(self, loads: Sequence[Load], load_id: str) -> set[str]:
        """Return the names of the monthly chunks that this load has already committed.

        Checkpoints left by other loads of the same tables are deleted.
        """
        table = self.name_of(PROGRESS)
        names = ", ".join(repr(load.table.name) for load in loads)
        same_id = f"{quoted('load_id')} = '{load_id}'"
        with self._transaction() as execute:
            execute(
                f"DELETE FROM {table} WHERE {quoted('table_name')} IN ({names}) AND NOT {same_id}"
            )
        with closing(self._connection()) as connection:
            rows = _fetch(
                connection, f"SELECT {quoted('portion')} FROM {table} WHERE {same_id}"
            )
        if rows:
            log.warning("resuming a stopped load after %d months", len(rows))
        return {name for (name,) in rows}

    @contextmanager
    def _staged(self, chunk: LoadChunk) -> Iterator[_StagedChunk]:
        """Write a chunk in parallel to a new staging table that is dropped on exit."""
        staging_schema = {
            name: "string" if dtype == "timestamp_ntz" else dtype
            for name, dtype in chunk.rows.dtypes
        }
        staging = SqlTable(
            f"staging_{uuid.uuid4().hex[:16]}", staging_schema, indexed=False
        )
        with self.temporary(staging):
            self.append(cast_to(chunk.rows, staging_schema), staging)
            with closing(self._connection()) as connection:
                ((num_rows,),) = _fetch(
                    connection, f"SELECT COUNT(*) FROM {self.name_of(staging)}"
                )
            if num_rows < chunk.count:
                raise LoadError(f"only {num_rows} of {chunk.count} rows were staged")
            has_duplicates = num_rows > chunk.count
            yield _StagedChunk(
                chunk, self.select_staged(staging, chunk.table, has_duplicates)
            )

    def _move(self, execute: Execute, staged_chunks: Sequence[_StagedChunk]) -> None:
        for staged in staged_chunks:
            table, overwrite_scope, period, *_ = staged.portion
            execute(f"LOCK TABLE {self.name_of(table)} IN EXCLUSIVE MODE")
            if staged.portion.goes_by_key:
                self._upsert(execute, table, staged)
                continue
            if overwrite_scope is not OverwriteScope.NOTHING:
                where_clause = f" WHERE {_month_predicate(period)}" if period else ""
                execute(f"DELETE FROM {self.name_of(table)}{where_clause}")
                self._free_moved_keys(execute, staged)
            target = f"{self.name_of(table)} ({quoted(*table.schema)})"
            inserted = execute(f"INSERT INTO {target} {staged.select}")
            if inserted != staged.portion.count:
                raise LoadError(
                    f"{table.name} got {inserted} rows, not {staged.portion.count}"
                )

    def _free_moved_keys(self, execute: Execute, staged: _StagedChunk) -> None:
        """Delete the staged keys from later months that are still to be overwritten.

        A key that moves to this month would otherwise conflict with its old row.
        """
        table = staged.portion.table
        later = " OR ".join(map(_month_predicate, staged.portion.later))
        if later and len(table.key) == 1:
            key = quoted(*table.key)
            execute(
                f"DELETE FROM {self.name_of(table)} "
                f"WHERE {key} IN (SELECT {key} FROM ({staged.select}) staged) AND ({later})"
            )

    def _drop_other_keys(self, execute: Execute, staged: _StagedChunk) -> None:
        if (
            staged.portion.goes_by_key
            and staged.portion.replaces is OverwriteScope.EVERYTHING
        ):
            table = staged.portion.table
            execute(
                f"DELETE FROM {self.name_of(table)} WHERE NOT EXISTS "
                f"(SELECT 1 FROM ({staged.select}) staged WHERE {self._same_key(table)})"
            )

    def _same_key(self, table: SqlTable) -> str:
        target = self.name_of(table)
        return " AND ".join(
            f"staged.{key} = {target}.{key}" for key in map(quoted, table.key)
        )

    def _upsert(self, execute: Execute, table: SqlTable, staged: _StagedChunk) -> None:
        """Upsert staged rows. Matches are updated in place, as foreign keys may reference them."""
        target = self.name_of(table)
        source = f"({staged.select}) staged"
        join_condition = self._same_key(table)
        assignments = ", ".join(
            f"{quoted(name)} = (SELECT {quoted(name)} FROM {source} WHERE {join_condition})"
            for name in table.schema
            if name not in table.key
        )
        execute(
            f"UPDATE {target} SET {assignments} "
            f"WHERE EXISTS (SELECT 1 FROM {source} WHERE {join_condition})"
        )
        execute(
            f"INSERT INTO {target} ({quoted(*table.schema)}) SELECT * FROM {source} "
            f"WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {join_condition})"
        )

    @contextmanager
    def _transaction(self) -> Iterator[Execute]:
        """Yield a function that runs SQL in one transaction and returns the affected row count."""
        with closing(self._connection()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeLargeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @property
    def _dialect(self) -> Dialect:
        return get_dialect(self.url)

    def _properties(self) -> dict[str, str]:
        props = {
            "driver": self._dialect.jdbc_class,
            "user": self.user,
            "password": self.password,
        }
        return {name: value for name, value in props.items() if value}

    def _connection(self):
        jvm = self.spark._jvm
        class_name = self._dialect.jdbc_class
        driver_class = getattr(jvm, class_name)
        if not isinstance(driver_class, JavaClass):
            raise SetupError(
                f"{class_name} was not found: pass its jar to spark-submit"
            )
        properties = getattr(jvm, "java.util.Properties")()
        for name, value in self._properties().items():
            properties.setProperty(name, value)
        return driver_class().connect(self.url, properties)


def _month_predicate(period: Period) -> str:
    conditions = ("IS NULL" if value is None else f"= {value:d}" for value in period)
    return " AND ".join(
        f"{quoted(name)} {cond}" for name, cond in zip(PERIOD, conditions)
    )


def _fetch(connection, sql: str) -> list[tuple]:
    """Fetch a small result directly over JDBC, avoiding the overhead of a Spark job."""
    with closing(connection.createStatement()) as statement:
        result_set, rows = statement.executeQuery(sql), []
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        while result_set.next():
            rows.append(tuple(result_set.getObject(index) for index in column_indexes))
        return rows
