"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest

from routeledger.plans.journal import BatchFolders
from routeledger.session import build_session, materialize
from routeledger.sources.store import PartitionedTable
from tests.awkward import generate_edge_case_tables
from tests.support import get_physical_plan, with_failure_injection, write_tables

# The tests run thousands of tiny Spark jobs. These reduce per-job overhead without changing results.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms4g"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)
FAST_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "3",
    "spark.shuffle.checksum.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"{FAST_JVM_OPTIONS} -Dderby.stream.error.file={spark_dir / 'derby.log'}"
    )
    settings = {
        **FAST_SPARK_CONF,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes():
    with (
        patch.object(
            PartitionedTable,
            "replace",
            with_failure_injection(PartitionedTable.replace),
        ),
        patch.object(BatchFolders, "write", with_failure_injection(BatchFolders.write)),
    ):
        yield


@pytest.fixture(scope="module")
def start_cases(request):
    """Run a test's selected cases concurrently, since a single case leaves most cores idle.

    The helper takes a test name and a function of its parameters, and returns a future per case.
    """
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_cases(test_name, run_case):
        items = (
            item for item in request.session.items if item.originalname == test_name
        )
        cases = (tuple(item.callspec.params.values()) for item in items)
        return {case: pool.submit(run_case, *case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def record_plans(monkeypatch):
    """Patch a named module's `materialize` to capture each physical plan in the returned list."""

    def capture_plans(module_name):
        plans = []

        def materialize_spy(df, label):
            plans.append(get_physical_plan(df))
            return materialize(df, label)

        monkeypatch.setattr(f"{module_name}.materialize", materialize_spy)
        return plans

    return capture_plans


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset of about 60,000 trips on 100 routes."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a dataset 10x the size of `sample_dir`, enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")
