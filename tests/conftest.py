from __future__ import annotations

import inspect
import os
import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.building import write_tables
from tidegauge.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # A half-hour offset and DST expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tidegauge-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(tiny, small, medium, awkward, empty) -> dict[str, str]:
    """Map dataset names to data directories, for tests parametrized over several datasets."""
    return {
        "tiny": tiny,
        "small": small,
        "medium": medium,
        "awkward": awkward,
        "empty": empty,
    }


@pytest.fixture(scope="module")
def concurrently(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run a module's selected tests in a thread pool, since one small job leaves most cores idle.

    These tests may only use fixtures with module scope or broader.
    """
    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params if hasattr(item, "callspec") else {}
            fixture_names = (
                inspect.signature(item.function).parameters.keys() - params.keys()
            )
            fixtures = {name: request.getfixturevalue(name) for name in fixture_names}
            futures[item.nodeid] = pool.submit(item.function, **params, **fixtures)
    yield futures
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for the result of a test submitted by ``concurrently`` instead of calling it again."""
    futures = pyfuncitem.funcargs.get("concurrently")
    if futures is None:
        return None
    futures[pyfuncitem.nodeid].result()
    return True
