"""Compare each job's output with the reference SQL stored next to its module."""

import importlib
from pathlib import Path

import pytest

import cabstar
from cabstar.plans.full_run import landing_to_warehouse_run
from cabstar.plans.gold import gold_fact_build, strict_fact_build
from cabstar.plans.mirror import warehouse_month_reload
from cabstar.plans.warehouse import (
    warehouse_content_audit,
    warehouse_load,
    warehouse_read_back,
)
from cabstar.streaming.layers import stream_gold_fact
from tests.support import EMBEDDED_URL, assert_matches_sql, read_reference_sql

FACT_STATEMENTS = {
    gold_fact_build: "fact_without_ids",
    stream_gold_fact: "fact_without_ids",
    strict_fact_build: "strict_fact_without_ids",
}


def find_job_for_sql_file(sql_file):
    package = f"cabstar.{sql_file.parent.name}"
    sources = sql_file.parent.glob("[a-z]*.py")
    modules = (
        importlib.import_module(f"{package}.{source.stem}") for source in sources
    )
    return next(
        getattr(module, sql_file.stem)
        for module in modules
        if hasattr(module, sql_file.stem)
    )


JOBS = [
    find_job_for_sql_file(sql_file)
    for sql_file in sorted(Path(cabstar.__file__).parent.rglob("*.sql"))
    if sql_file.stem not in FACT_STATEMENTS.values()
]


@pytest.fixture(params=["small_extract", "awkward_extract"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, read_reference_sql(job))


@pytest.mark.parametrize(
    "job",
    [
        warehouse_load,
        warehouse_content_audit,
        warehouse_month_reload,
        warehouse_read_back,
        landing_to_warehouse_run,
    ],
)
def test_job_matches_reference_sql_with_jdbc_warehouse(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir, url=EMBEDDED_URL), data_dir, read_reference_sql(job)
    )
