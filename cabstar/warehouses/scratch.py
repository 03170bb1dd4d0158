"""Temporary per-job warehouses, created in the backend that the caller configures."""

import logging
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cabstar.session import create_work_folder
from cabstar.warehouses.base import SqlTable, Warehouse
from cabstar.warehouses.catalog import CatalogWarehouse
from cabstar.warehouses.jdbc import PROGRESS, JdbcWarehouse

log = logging.getLogger(__name__)

URL_SETTING = "spark.cabstar.warehouse.url"


@contextmanager
def scratch_warehouse(
    spark: SparkSession, *tables: SqlTable, **params: str
) -> Iterator[Warehouse]:
    """Create empty, uniquely named tables and drop them on exit. List parent tables first.

    `params` accepts ``database``, ``user``, ``password`` and ``url``. If a database is set there,
    in ``spark.cabstar.warehouse.url`` or in ``PGDATABASE``, the tables are created in it. Otherwise
    they are catalog tables in the shared work folder. The choice of backend never depends on the
    data or the cluster.
    """
    if not (params.get("database") or params.get("url")):
        params["url"] = spark.conf.get(URL_SETTING, None)
    if params.get("url") or params.get("database") or os.environ.get("PGDATABASE"):
        database = JdbcWarehouse.connect(
            spark, **params, table_prefix=f"{_new_name()}_"
        )
        with database.temporary(PROGRESS, *tables):
            yield database
    else:
        log.info("no database is named: loading into catalog tables")
        with scratch_catalog(spark) as catalog:
            catalog.create_missing(*tables)
            yield catalog


@contextmanager
def scratch_catalog(spark: SparkSession) -> Iterator[CatalogWarehouse]:
    """Yield a catalog warehouse whose dataset does not exist yet and is dropped on exit."""
    dataset = _new_name()
    try:
        yield CatalogWarehouse(dataset, create_work_folder(spark) / dataset)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {dataset} CASCADE")


def _new_name() -> str:
    return f"scratch_{uuid.uuid4().hex[:16]}"
