"""Lake maintenance in one run: compact bronze, expire old rows and sync the fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.errors import JobError
from cabstar.functions.numbers import sum_if
from cabstar.functions.rows import fingerprint
from cabstar.functions.times import has_reached_age
from cabstar.operators.joins import union_all
from cabstar.periods import Period, get_periods
from cabstar.plans.compaction import compact
from cabstar.plans.gold import build_fact
from cabstar.plans.retention import (
    RETENTION_DAYS,
    deletion_list_table,
    expire_rows,
    mark_expired_orphan_files,
    find_orphan_files,
)
from cabstar.quality.folders import months_to_build
from cabstar.schemas import FACT, PERIOD
from cabstar.session import materialize, create_small_dataframe, materialize_as_parquet
from cabstar.sources.lake import Lake
from cabstar.sources.listing import list_objects


def maintain_lake(
    lake: Lake, as_of: datetime, max_age_days: int = RETENTION_DAYS
) -> DataFrame:
    """Compact, expire and rebuild, verify the result, and report metrics for each bronze month.

    ``expired_rows`` counts rows removed from the live table, and ``expired_spares`` counts expired
    rows in files orphaned before the run. All orphan files with expired rows go on the deletion
    list. ``kept_ids`` counts the ``fact_rows`` whose ID and values are unchanged. Only changed or
    stale partitions are rebuilt, so a second run rewrites no trips.
    """
    retention_args = (as_of, max_age_days)
    objects = list_objects(lake.root)
    orphan_files = materialize(find_orphan_files(objects, lake, *retention_args))
    compacted_periods = compact(lake.bronze)
    expiry_report = materialize(expire_rows(lake.bronze, *retention_args))
    # Compact again, since partitions may need fewer files after rows expire.
    compact(lake.bronze)

    purged_periods = get_periods(expiry_report.filter(F.col("rows_expired") > 0))
    stale_periods = sorted(
        {
            *compacted_periods,
            *purged_periods,
            *months_to_build(objects, lake.subject),
            *_find_empty_periods(lake),
        }
    )
    previous_hashes = materialize_as_parquet(_hash_rows(lake.fact.read(stale_periods)))
    _rebuild(lake, stale_periods)
    objects = list_objects(lake.root)
    mark_expired_orphan_files(objects, lake, *retention_args)
    _verify(objects, lake, *retention_args)

    periods = get_periods(expiry_report)
    unchanged_rows = _hash_rows(lake.fact.read(stale_periods)).join(
        previous_hashes, previous_hashes.columns, "left_semi"
    )
    metrics = [
        ("expired_rows", expiry_report, F.col("rows_expired")),
        ("expired_spares", orphan_files, F.col("expired_rows")),
        ("bronze_rows", expiry_report, F.col("rows_after")),
        ("fact_rows", lake.fact.read(periods), F.lit(1)),
        ("kept_ids", lake.fact.read(set(periods) - set(stale_periods)), F.lit(1)),
        ("kept_ids", unchanged_rows, F.lit(1)),
    ]
    metric_rows = union_all(
        df.select(*PERIOD, F.lit(name).alias("figure"), value.alias("amount"))
        for name, df, value in metrics
    )
    totals = {
        name: sum_if(F.col("figure") == name, F.col("amount")) for name, *_ in metrics
    }
    report = metric_rows.groupBy(*PERIOD).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return materialize(report)


def _hash_rows(fact_df: DataFrame) -> DataFrame:
    """Hash each fact row. The unique ID comes first because the join sorts on these columns."""
    return fact_df.select("trip_id", *PERIOD, fingerprint(FACT).alias("content"))


def _find_empty_periods(lake: Lake) -> list[Period]:
    """Return months whose bronze partition directories are empty, e.g. after an interrupted run."""
    partition_dirs = lake.bronze.folders()
    return [
        period
        for period in partition_dirs
        if not any(path.any_child() for path in partition_dirs[period])
    ]


def _rebuild(lake: Lake, periods: Sequence[Period]) -> None:
    built_periods = build_fact(
        lake.bronze.read_conformed(periods, positions=True), lake.fact, periods
    )
    if periods_without_trips := set(periods) - set(built_periods):
        empty_df = create_small_dataframe(lake.spark, [], FACT)
        lake.fact.replace_months(empty_df, periods_without_trips)
        # If bronze has rows but none are fact-eligible, a zero-row file marks the month as built.
        for period in periods_without_trips.difference(_find_empty_periods(lake)):
            empty_df.drop(*PERIOD).write.parquet(
                (lake.fact.path / period.folder).uri, mode="append"
            )


def _verify(objects: DataFrame, lake: Lake, as_of: datetime, max_age_days: int) -> None:
    is_expired = has_reached_age("ingestion_timestamp", max_age_days, as_of)
    if not lake.bronze.read_conformed().filter(is_expired).isEmpty():
        raise JobError("bronze still has expired rows")
    orphan_files = find_orphan_files(objects, lake, as_of, max_age_days).filter(
        F.col("expired_rows") > 0
    )
    if unlisted_file := orphan_files.join(
        deletion_list_table(lake).read(), "object_path", "left_anti"
    ).first():
        raise JobError(
            f"{unlisted_file.object_path} has expired rows but is not on the deletion list"
        )
    if stale_periods := months_to_build(objects, lake.subject):
        raise JobError(
            f"the fact is still behind in {', '.join(map(str, stale_periods))}"
        )
