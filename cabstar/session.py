"""Spark session helpers and shared storage for intermediate results."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cabstar.errors import SetupError
from cabstar.schemas import Schema, ddl
from cabstar.sources.storage import StoragePath

Item = TypeVar("Item")
Result = TypeVar("Result")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_CONCURRENT_JOBS = 8

# A trip takes about 20 bytes in Parquet and 300 in a sort, so either limit is ~250 MB per task.
SMALL_TASK_BYTES = 16 << 20
SMALL_TASK_ROWS = 800_000

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Maps (session, config key) to the original value, followed by each active context's override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    name: str = "cabstar",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with AQE skew join handling. Resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings that Spark only exposes at session level.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    token, applied_keys = object(), []
    try:
        with _overrides_lock:
            for key, value in settings.items():
                previous_value = spark.conf.get(key, None)
                spark.conf.set(key, value)
                _overrides.setdefault((spark, key), {None: previous_value})[
                    token
                ] = value
                applied_keys.append(key)
        yield
    finally:
        with _overrides_lock:
            for key in applied_keys:
                del _overrides[spark, key][token]
                *earlier_values, value = _overrides[spark, key].values()
                if not earlier_values:
                    del _overrides[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def limit_task_size(
    spark: SparkSession, rows: int = 0, splits: int = 0
) -> AbstractContextManager:
    """Cap task size for jobs that sort or group full trip rows, so more data means more tasks.

    Limits the input split size and the AQE coalescing target, and sets enough shuffle partitions
    for the given number of `rows` or input `splits`. Stricter existing settings are preserved.
    """
    sizes = {
        key: str(min(_parse_bytes(spark.conf.get(key)), SMALL_TASK_BYTES))
        for key in _TASK_SIZE_SETTINGS
    }
    min_partitions = max(splits, math.ceil(rows / SMALL_TASK_ROWS))
    num_partitions = max(int(spark.conf.get(_SHUFFLE_PARTITIONS)), min_partitions)
    return session_settings(spark, {**sizes, _SHUFFLE_PARTITIONS: str(num_partitions)})


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor reaches: ``spark.checkpoint.dir``.

    Only a single-process session may go without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise SetupError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _create_temp_folder(
            StoragePath(spark, Path(tempfile.gettempdir()).as_uri())
        ).uri
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_work_folder(spark: SparkSession) -> StoragePath:
    """Create an empty folder under the shared folder. It is deleted on application exit."""
    return _create_temp_folder(StoragePath(spark, shared_folder(spark)))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. The result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so later reads of wide rows can prune columns."""
    folder = (create_work_folder(rows.sparkSession) / "rows").uri
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), ddl(schema))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    decorator = inheritable_thread_target(spark)

    def make_thread_target() -> Callable[[Item], Result]:
        # With pinned thread mode disabled there are no properties to inherit, and no decorator.
        return decorator(action) if callable(decorator) else action

    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(make_thread_target(), item) for item in items]
        return [future.result() for future in futures]


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``4096``, ``4096b`` or ``128MB``, into bytes."""
    number, unit = re.fullmatch("([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def _create_temp_folder(parent: StoragePath) -> StoragePath:
    folder = parent / f"cabstar-{uuid.uuid4().hex}"
    folder.make_temporary()
    return folder
