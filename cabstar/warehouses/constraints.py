"""Validate key and string length constraints in Spark, for warehouses that do not enforce them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.errors import KeyViolationError, LoadError
from cabstar.functions.rows import explode_records
from cabstar.operators.joins import union_all
from cabstar.quality.keys import require_unique
from cabstar.warehouses.base import SqlTable


def check_constraints(
    table: SqlTable,
    incoming: DataFrame,
    get_post_load_df: Callable[[SqlTable], DataFrame],
) -> None:
    """Raise if the incoming rows violate a constraint, given each table's post-load contents."""
    if table.key:
        require_unique(
            _filter_to_key_range(get_post_load_df(table), incoming, table.key[-1]),
            *table.key,
        )
    if table.foreign_keys:
        _check_foreign_keys(table, incoming, get_post_load_df)
    for name, limit in table.text_limits.items():
        if not incoming.filter(F.length(name) > limit).isEmpty():
            raise LoadError(f"{name} has a value of over {limit} characters")


def _filter_to_key_range(df: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is null or in the incoming key range, so the scan skips most files."""
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(min_key, max_key) | F.col(key).isNull())


def _check_foreign_keys(
    table: SqlTable,
    incoming: DataFrame,
    get_post_load_df: Callable[[SqlTable], DataFrame],
) -> None:
    fk_values = incoming.select(
        explode_records(
            {"name": name, "value": F.col(name)} for name in table.foreign_keys
        )
    )
    parent_keys = union_all(
        get_post_load_df(parent)
        .select(F.lit(name), *parent.key)
        .toDF(*fk_values.columns)
        for name, parent in table.foreign_keys.items()
    )
    if (
        orphan := fk_values.dropna()
        .distinct()
        .join(parent_keys, fk_values.columns, "left_anti")
        .first()
    ):
        raise KeyViolationError(
            f"the foreign key {orphan.name} refers to no row with {orphan.value}"
        )
