from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from larderlake.operators import joins
from larderlake.sources.lake import Lake
from tests.builders import write_data_dir
from tests.dirty_data import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST-observing zone far from UTC to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "my lake")


@pytest.fixture
def lake(spark, lake_dir) -> Lake:
    return Lake.at(spark, lake_dir)


@pytest.fixture
def settings(spark):
    """Override Spark SQL config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["few keys", "many keys"])
def either_join(request, monkeypatch):
    """Run a test twice: with broadcasting of key sets enabled, then disabled."""
    if request.param == "many keys":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


@pytest.fixture(scope="module")
def workers():
    """Yield a thread pool and a mapping of submitted test cases to their futures."""
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    yield pool, futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, workers):
    """Run a check concurrently for all parametrized cases and wait for this case's result.

    Small Spark jobs mostly wait, so this is several times faster than running cases sequentially.
    """
    pool, futures = workers

    def run_check(check):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case] = pool.submit(check, **case.callspec.params)
        return futures[request.node].result()

    return run_check


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
