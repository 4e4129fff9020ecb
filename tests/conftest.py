"""Shared fixtures for the Spark session, test datasets and temporary lake."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from cartage.runtime import build_session, remove_scratch_folders
from cartage.schemas import RAW_TABLES
from cartage.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_raw_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session with a non-UTC time zone, to catch results that depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    remove_scratch_folders(session)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Provide a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing, so small tables are planned like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def written(monkeypatch) -> Callable[[str], list[str]]:
    """Capture the physical plans of Parquet writes and return a function that looks them up by path substring."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda substring: [plan for path, plan in plans.items() if substring in path]


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    """Return a data directory with about 30,000 sales."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Create a small data directory with nulls, duplicates, ties, hot keys and malformed text."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        write_raw_table(data_dir, name, rows[::2], part=0)
        write_raw_table(data_dir, name, rows[1::2], part=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in RAW_TABLES:
        write_raw_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def _started_cases(request, compute) -> Iterator[dict[str, Future]]:
    pool = ThreadPoolExecutor(max_workers=6)
    cases = [
        test
        for test in request.session.items
        if test.module is request.module and "outcome" in test.fixturenames
    ]
    yield {test.nodeid: pool.submit(compute, **test.callspec.params) for test in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, _started_cases):
    """Return the result of calling the module's ``compute`` fixture with the test's parameters.

    A job on small tables leaves most cores idle, so a module's test cases run concurrently.
    """
    return _started_cases[request.node.nodeid].result()
