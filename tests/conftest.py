"""Shared fixtures: a single Spark session, the sample data and empty warehouses.

Small Spark jobs spend most of their time waiting, so tests in a module marked `side_by_side` run
concurrently in a thread pool. A test that uses a fixture not listed in
`_get_concurrent_test_kwargs`, such as `settings` or `monkeypatch`, still runs serially. Pass
`--threads 1` to run all tests serially.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from marketmart.plans.setup import create_warehouse
from marketmart.runtime import build_session

_TEST_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Retain enough history that concurrent tests don't evict metrics another test reads.
            "spark.ui.retainedJobs": "5000",
            "spark.ui.retainedStages": "10000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path_factory):
    return create_warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))


def pytest_addoption(parser):
    parser.addoption("--threads", type=int, default=6, help="tests to run side by side")


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "side_by_side: may run at once with its module's others"
    )


def _get_concurrent_test_kwargs(
    test: pytest.Function, request: pytest.FixtureRequest
) -> dict | None:
    """Return the kwargs for running a test in a worker thread, or None if it must run serially."""
    get_fixture = request.getfixturevalue
    tmp_factory = get_fixture("tmp_path_factory")
    factories = {
        "spark": lambda: get_fixture("spark"),
        "samples": lambda: get_fixture("samples"),
        "exports": lambda: get_fixture("exports"),
        "tmp_path": lambda: tmp_factory.mktemp("test"),
        "warehouse": lambda: create_warehouse(
            get_fixture("spark"), str(tmp_factory.mktemp("warehouse"))
        ),
    }
    params = test.callspec.params if hasattr(test, "callspec") else {}
    fixture_names = inspect.signature(test.function).parameters.keys() - params.keys()
    return (
        params | {name: factories[name]() for name in fixture_names}
        if fixture_names <= factories.keys()
        else None
    )


@pytest.fixture(scope="module", autouse=True)
def _run_side_by_side(request):
    n_threads = request.config.getoption("--threads", default=1)
    if n_threads > 1 and request.node.get_closest_marker("side_by_side"):
        with ThreadPoolExecutor(n_threads) as pool:
            for test in request.session.items:
                if test.module is request.module and (
                    kwargs := _get_concurrent_test_kwargs(test, request)
                ):
                    test.stash[_TEST_FUTURE_KEY] = pool.submit(test.function, **kwargs)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test that already ran in a worker thread, re-raising any failure."""
    if _TEST_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_TEST_FUTURE_KEY].result()
    return True
