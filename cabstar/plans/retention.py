"""Five-year retention policy for storage objects and bronze rows."""

import logging
import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.times import DAY, elapsed, has_reached_age, timestamp_literal
from cabstar.periods import get_periods
from cabstar.plans.bronze import create_lake_with_bronze
from cabstar.schemas import PERIOD, Schema
from cabstar.session import materialize
from cabstar.sources import extracts
from cabstar.sources.lake import DEFAULT_SUBJECT, Lake
from cabstar.sources.tables import MonthlyTable, UnpartitionedTable

log = logging.getLogger(__name__)

RETENTION_DAYS = 1825

# Path prefixes covered by the policy. The zone lookup and the dimension are stored elsewhere.
COVERED_FOLDERS = (
    "landing/{subject}/",
    "bronze/{subject}/trip_data/",
    "gold/{subject}/fact_trip/",
)

DELETION_LIST: Schema = {
    "object_path": "string",
    "size_bytes": "bigint",
    "age_days": "int",
}


def classify_objects(
    objects: DataFrame,
    as_of: datetime,
    max_age_days: int = RETENTION_DAYS,
    subject: str = DEFAULT_SUBJECT,
) -> DataFrame:
    """Return each storage object with its age and action: ``delete``, ``keep`` or ``exempt``."""
    is_covered = F.lit(False)
    for prefix in COVERED_FOLDERS:
        is_covered |= F.col("object_path").startswith(prefix.format(subject=subject))
    age_seconds = elapsed("created_at", timestamp_literal(as_of)).cast("decimal(19,6)")
    is_expired = has_reached_age("created_at", max_age_days, as_of)
    return objects.select(
        "object_path",
        "size_bytes",
        F.floor(age_seconds / DAY).cast("int").alias("age_days"),
        F.when(~is_covered, "exempt")
        .when(is_expired, "delete")
        .otherwise("keep")
        .alias("action"),
    )


def deletion_list_table(lake: Lake) -> UnpartitionedTable:
    return UnpartitionedTable(
        lake.path("retention", "objects_to_delete"), DELETION_LIST
    )


def mark_expired_objects(
    objects: DataFrame, lake: Lake, as_of: datetime, max_age_days: int = RETENTION_DAYS
) -> DataFrame:
    """Mark expired objects for storage-side bulk deletion and return all classified objects."""
    classified = classify_objects(objects, as_of, max_age_days, lake.subject)
    _mark_for_deletion(lake, classified, classified.filter(F.col("action") == "delete"))
    return classified


def find_orphan_files(
    objects: DataFrame, lake: Lake, as_of: datetime, max_age_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return bronze Parquet files hidden from readers, with their month and ``expired_rows``.

    Compactions and interrupted jobs leave these files behind. File age is a poor proxy for row
    age, so ingestion timestamps are read instead. The count is null if Spark can read no rows.
    """
    prefix = f"bronze/{lake.subject}/{lake.bronze.path.name}/"
    path = F.col("object_path")
    is_hidden = path.rlike(rf"\A{re.escape(prefix)}(.*/)?[_.].*\.parquet\z")
    partition_values = {
        name: F.regexp_extract(path, f"/{name}=(-?[0-9]+)/", 1) for name in PERIOD
    }
    orphan_files = objects.filter(is_hidden & (F.col("size_bytes") > 0)).select(
        path,
        *(
            value.try_cast("int").alias(name)
            for name, value in partition_values.items()
        ),
    )
    # There is one directory per monthly partition left behind by a run.
    directories = (
        orphan_files.select(F.regexp_replace(path, r"/[^/]*\z", ""))
        .distinct()
        .collect()
    )
    if not directories:
        return orphan_files.withColumn("expired_rows", F.lit(None).cast("bigint"))
    reader = lake.spark.read.schema("ingestion_timestamp timestamp_ntz").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet", ignoreCorruptFiles=True
    )
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    is_expired = has_reached_age("ingestion_timestamp", max_age_days, as_of)
    # Materialize to block pushdown of the join's null filter, which would decode a path per row.
    expired_counts = materialize(
        reader.parquet(*((lake.root / directory).uri for (directory,) in directories))
        .groupBy("_metadata.file_path")
        .agg(F.count_if(is_expired).alias("expired_rows"))
    ).withColumn(
        "object_path",
        F.concat(F.lit(prefix), F.substring_index(decoded_path, prefix, -1)),
    )
    return orphan_files.join(expired_counts.drop("file_path"), "object_path", "left")


def mark_expired_orphan_files(
    objects: DataFrame, lake: Lake, as_of: datetime, max_age_days: int = RETENTION_DAYS
) -> None:
    """Add orphan files with expired rows to the deletion list and warn about unreadable files."""
    orphan_files = materialize(find_orphan_files(objects, lake, as_of, max_age_days))
    if unreadable_file := orphan_files.filter(F.col("expired_rows").isNull()).first():
        log.warning(
            "no row can be read from spare files such as %s",
            unreadable_file.object_path,
        )
    classified = classify_objects(objects, as_of, max_age_days, lake.subject)
    expired_files = orphan_files.filter(F.col("expired_rows") > 0)
    _mark_for_deletion(
        lake, classified, classified.join(expired_files, "object_path", "left_semi")
    )


def _mark_for_deletion(
    lake: Lake, existing_objects: DataFrame, to_delete: DataFrame
) -> None:
    """Update the deletion list, retaining earlier entries whose objects still exist."""
    table = deletion_list_table(lake)
    if table.path.exists():
        pending_deletes = existing_objects.join(
            table.read(), "object_path", "left_semi"
        )
        to_delete = materialize(to_delete.unionByName(pending_deletes).distinct())
    table.replace(to_delete)


def expire_rows(
    bronze: MonthlyTable, as_of: datetime, max_age_days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete expired rows by rewriting the affected partitions, and report on every month.

    Age is measured from the ingestion timestamp, the only column scanned to find affected
    partitions. Other partitions keep their files, and retained trips keep their IDs. Copies of
    expired rows in orphan files are handled by `mark_expired_orphan_files`.
    """
    is_expired = has_reached_age("ingestion_timestamp", max_age_days, as_of)
    counts_before = materialize(
        bronze.read_conformed()
        .groupBy(*PERIOD)
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(is_expired).alias("rows_expired"),
        )
    )
    if affected_periods := get_periods(counts_before.filter(F.col("rows_expired") > 0)):
        rewrite_periods = get_periods(
            counts_before.filter("0 < rows_expired AND rows_expired < rows_before")
        )
        bronze.require_unstreamed(rewrite_periods)
        retained_rows = bronze.read_for_rewrite(rewrite_periods).filter(
            ~is_expired.eqNullSafe(True)
        )
        bronze.replace_months(retained_rows, affected_periods)

    counts_after = bronze.read().groupBy(*PERIOD).agg(F.count("*").alias("rows_after"))
    action = (
        F.when(F.col("rows_expired") == 0, "untouched")
        .when(F.col("rows_expired") == F.col("rows_before"), "dropped")
        .otherwise("trimmed")
    )
    report = counts_before.join(counts_after, list(PERIOD), "left").fillna(
        0, "rows_after"
    )
    return report.withColumn("action", action)


def object_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = extracts.AS_OF,
    max_age_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Classify every object in the lake's storage listing and write the deletion list."""
    objects = extracts.bucket_objects(spark, data_dir)
    return mark_expired_objects(objects, Lake.scratch(spark), as_of, max_age_days)


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = extracts.AS_OF,
    max_age_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete expired rows from a stored copy of bronze and report the outcome for each month."""
    return expire_rows(
        create_lake_with_bronze(spark, data_dir).bronze, as_of, max_age_days
    )
