"""Helpers for reading and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larderlake.crosscheck import expand_statement_refs


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB, expanding ``{{name}}`` references to the library's SQL statements."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_statement_refs(sql)).fetchall()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@contextmanager
def shuffling_under(spark: SparkSession, limit: int) -> Iterator[None]:
    """Assert that the block leaves fewer than ``limit`` bytes of shuffle files (local mode)."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file for root in local_dirs for file in Path(root).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert shuffle_bytes < limit, f"{shuffle_bytes} bytes were shuffled"


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    task_counts.extend(stage.numTasks for stage in stages if stage)


@contextmanager
def holding_under(spark: SparkSession, limit: int) -> Iterator[None]:
    """Assert that each task in the block has a peak execution memory below ``limit`` bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = spark._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    task_lists = (
        store.taskList(stage_id, 0, 2**31 - 1)
        for job in jobs
        for stage_id in job.stageIds
    )
    task_metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    peak_bytes = max(
        m.get().peakExecutionMemory() for m in task_metrics if m.isDefined()
    )
    assert peak_bytes < limit, f"a task held {peak_bytes} bytes"


@contextmanager
def reading_under(spark: SparkSession, limit: float) -> Iterator[None]:
    """Assert that the block, including its streams, reads fewer than ``limit`` rows from files."""

    def get_input_rows_by_stage() -> dict[int, int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = (
            spark._jsc.sc()
            .statusStore()
            .stageList(None, False, False, no_quantiles, None)
        )
        stages = map(stage_list.apply, range(stage_list.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    baseline = get_input_rows_by_stage()
    yield
    rows_read = sum(
        n
        for stage_id, n in get_input_rows_by_stage().items()
        if stage_id not in baseline
    )
    assert rows_read < limit, f"{rows_read} rows were read"


def assert_same_rows(actual: DataFrame | Iterable[Sequence], expected) -> None:
    """Assert that rows match in any order, counting duplicates, with a tolerance for floats."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    got = actual.toArrow()
    assert _layout(got) == _layout(expected), f"{_layout(got)} != {_layout(expected)}"
    assert_same_rows(collect_tuples(got), collect_tuples(expected))


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _sorted_rows(rows) -> list[tuple]:
    def format_value(value) -> str:
        return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)

    def floats_last_key(row: tuple) -> list[tuple[bool, str]]:
        return sorted(
            ((isinstance(value, float), format_value(value)) for value in row),
            key=itemgetter(0),
        )

    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    return sorted(rows, key=floats_last_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
