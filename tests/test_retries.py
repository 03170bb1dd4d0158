"""Test jobs whose tasks fail mid-partition and are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cabstar.plans.gold import build_fact, fact_rows
from cabstar.plans.mirror import FACT_MIRROR
from cabstar.warehouses.base import Load, OverwriteScope
from tests.support import FEBRUARY, JANUARY, make_df, trip, values


@pytest.fixture
def bronze(spark, lake):
    trips = [
        trip(month=month, vendorid=vendor_id)
        for month in (1, 2)
        for vendor_id in range(1_500)
    ]
    lake.bronze.replace_months(make_df(spark, trips).coalesce(1))
    return lake.bronze.read(positions=True)


@pytest.fixture
def failing_once(tmp_path):
    """Yield a transform that fails each task's first attempt near the end; assert that it fired."""
    failure_marker_dir = tmp_path / "failures"
    failure_marker_dir.mkdir()

    @F.udf("double", useArrow=False)
    def fail_first_attempt(amount, vendor_id):
        task_context = TaskContext.get()
        if vendor_id == 1_400 and task_context.attemptNumber() == 0:
            (failure_marker_dir / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("made-up failure")
        return amount

    yield lambda df: df.withColumn(
        "fare_amount", fail_first_attempt("fare_amount", "vendorid")
    )
    assert any(failure_marker_dir.iterdir())


def test_fact_rows_and_ids_are_stable_across_task_retries(lake, bronze, failing_once):
    build_fact(failing_once(bronze), lake.fact, [JANUARY, FEBRUARY])
    assert values(lake.fact.read()) == values(fact_rows(bronze))


@pytest.mark.parametrize("kind", ["database", "catalog"])
def test_warehouse_loads_rows_exactly_once_across_task_retries(
    request, bronze, failing_once, kind
):
    warehouse = request.getfixturevalue(kind)
    warehouse.load(
        Load(FACT_MIRROR, fact_rows(failing_once(bronze)), OverwriteScope.EVERYTHING)
    )
    assert values(warehouse.read(FACT_MIRROR)) == values(fact_rows(bronze))
