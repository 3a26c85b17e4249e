"""Fixtures for a shared Spark session, sample tables, small edge-case tables and empty warehouses."""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from switchtally.session import build_session
from switchtally.warehouse import Warehouse
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a half-hour offset with daylight saving: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def folders(samples, awkward) -> dict[str, str]:
    return {"sample": str(samples / "sf0.01"), "awkward": awkward}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run a module's ``check(spark, folder, name)`` concurrently for its selected test cases.

    On small tables, query planning and job scheduling dominate the run time, so this saves minutes.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params for item in module_items if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                request.module.check, spark, folders[case["tables"]], case["name"]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens this test's warehouse under new namespaces, simulating a restart."""
    return lambda: Warehouse(
        spark, str(tmp_path / "ware house"), f"t{uuid.uuid4().hex[:10]}_"
    )


@pytest.fixture
def warehouse(reopen) -> Warehouse:
    return reopen()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
