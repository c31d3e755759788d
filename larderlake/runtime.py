"""Shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_lock = threading.Lock()
_local_scratch: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_created_stages: ContextVar[list[str]] = ContextVar("stages_made")


def scratch_root(spark: SparkSession) -> str:
    """The folder every executor can reach: ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if sc not in _local_scratch:
            _local_scratch[sc] = tempfile.mkdtemp(prefix="larderlake-")
        return _local_scratch[sc]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_num = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_num or spark.conf.get("spark.sql.shuffle.partitions"))


def compressed_writer(rows: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Return a writer that compresses Parquet with Zstandard, unless the session sets a codec."""
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    return (
        rows.write.option("compression", codec)
        if file_format == "parquet"
        else rows.write
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The result survives executor loss, has no lineage, and gives the optimizer accurate size stats.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    compressed_writer(rows).parquet(path)
    _created_stages.get([]).append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again.

    Other DataFrames are ignored, so a loop can release its previous state without checking
    whether it was the caller's input.
    """
    for df in dfs:
        if folder := _materialized_paths.pop(df, None):
            _remove_stage(df.sparkSession, folder)


def _remove_stage(spark: SparkSession, folder: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories :func:`materialize` created in this block and thread.

    Intended for steps that repeat indefinitely and write to tables, such as micro-batches.
    """
    created_folders: list[str] = []
    token = _created_stages.set(created_folders)
    try:
        yield
    finally:
        _created_stages.reset(token)
        for folder in created_folders:
            _remove_stage(spark, folder)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables don't underutilize the cluster.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
