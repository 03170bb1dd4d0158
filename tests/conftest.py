import os
from pathlib import Path

import pytest

from cabstar.session import build_session
from cabstar.sources.lake import Lake
from cabstar.warehouses.scratch import scratch_catalog, scratch_warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import EMBEDDED_URL, write_extract

# Run the session and the JVM in a time zone with daylight saving; results must not depend on it.
TIME_ZONE = "America/New_York"

# Retry failed tasks, as a cluster would.
TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    database_log = tmp_path_factory.mktemp("database") / "derby.log"
    jvm_options = (
        f"-Duser.timezone={TIME_ZONE} -Dderby.stream.error.file={database_log}"
    )
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cabstar-tests", f"local[*,{TASK_ATTEMPTS}]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(spark):
    with scratch_warehouse(spark, url=EMBEDDED_URL) as warehouse:
        yield warehouse


@pytest.fixture
def catalog(spark):
    with scratch_catalog(spark) as warehouse:
        yield warehouse


def get_extract_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_extract():
    return get_extract_path("sf0.001")


@pytest.fixture(scope="session")
def medium_extract():
    return get_extract_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )
