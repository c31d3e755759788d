"""Helpers for Hadoop file system access, partition sizing and file streaming."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from larderlake.runtime import shuffle_partitions

BATCH_BYTES = 256 * 2**30
TASK_BYTES = 64 * 2**20
SCAN_BYTES = "spark.larderlake.scanBytes"

# Maximum output file count, as a multiple of the count for perfectly clustered data.
_EXCESS_FILE_FACTOR = 4

_FILES_PER_TASK = 32
# Skew joins split partitions above this multiple of the target size, matching Spark's defaults.
_SKEW_FACTOR = 4
# Above this many shuffle partitions, Spark no longer detects skewed keys automatically.
_MAX_PARTITIONS = 2000

_settings_lock = threading.Lock()


class Folder:
    """A directory on shared storage. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri_path(self) -> str:
        """Return the absolute, percent-encoded path as it appears in the URIs of its files."""
        return self._fs.makeQualified(self._resolve("")).toUri().getRawPath()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def modified(self, name: str) -> float:
        """Return a file's modification time in seconds since the epoch."""
        return self._fs.getFileStatus(self._resolve(name)).getModificationTime() / 1000

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._resolve(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries matching a glob within a single directory."""
        if not (matches := self._matches(pattern)):
            return []
        # Fetch all paths as one string to avoid three JVM calls per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        paths_str = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        parent = paths[0].getParent().toString().rstrip("/")
        return f",{paths_str[1:-1]}".split(f",{parent}/")[1:]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._resolve(pattern)) or []

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def move_into(self, target: Folder, names: Iterable[str]) -> None:
        """Move entries to ``target``, skipping missing ones and merging existing subdirectories."""
        target.create()
        existing_names = set(target.names("*"))
        for name in set(names).intersection(self.names("*")):
            if name in existing_names:
                self.child(name).move_into(target.child(name), self.names(f"{name}/*"))
            elif not self._fs.rename(self._resolve(name), target._resolve(name)):
                raise OSError(
                    f"could not move {name} from {self.path} to {target.path}"
                )

    def remove_own(self, name: str) -> None:
        """Delete a temporary file or directory that the caller has just created."""
        self._fs.delete(self._resolve(name), True)

    def touch(self, name: str, *, may_exist: bool) -> None:
        self._fs.create(self._resolve(name), may_exist).close()

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._resolve(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)


def estimate_writer_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed to write the scan ``df`` to many output files.

    File creation dominates the cost of writing small files, so even small inputs use every core.
    """
    size_bytes = _estimate_scan_bytes(df)
    max_tasks = shuffle_partitions(df.sparkSession)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, min(math.ceil(size_bytes / TASK_BYTES), max_tasks))


def limit_scan_task_size(df: DataFrame) -> DataFrame:
    """Cap the session's partition sizes so tasks can sort in memory, and return ``df`` unchanged.

    Source rows are over 20x larger in memory than on disk, so Spark's default 128 MB split would
    expand to gigabytes. For tables larger than the ``SCAN_BYTES`` setting, splits are capped at
    that size and the initial shuffle partition count is raised to match. Narrow rows compress just
    as well in a shuffle, so AQE gets the same target size for coalescing and splitting partitions.
    Because scans are lazy, these settings remain in effect for the session.
    """
    spark = df.sparkSession
    size_bytes = _estimate_scan_bytes(df)
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    max_bytes = parse_bytes(spark.conf.get(SCAN_BYTES, "8m"))
    if size_bytes <= max_bytes:
        return df
    limits = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.files.openCostInBytes": max_bytes // _FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": max_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": max_bytes
        * _SKEW_FACTOR,
    }
    num_partitions = min(2 * math.ceil(size_bytes / max_bytes), _MAX_PARTITIONS)
    with _settings_lock:
        for conf_key, limit in limits.items():
            if parse_bytes(spark.conf.get(conf_key)) > limit:
                spark.conf.set(conf_key, limit)
        if shuffle_partitions(spark) < num_partitions:
            spark.conf.set(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                num_partitions,
            )
    return df


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance the scan ``df`` if a write partitioned by ``column`` would create too many files.

    One pass over that column counts the files the scan tasks would write. Rows are shuffled only
    if that count is too high, and a large partition is still spread across multiple tasks.
    """
    task_partitions = df.select(F.spark_partition_id().alias("task"), column).distinct()
    counts = F.count("*"), F.count_distinct("task"), F.count_distinct(column)
    num_files, num_tasks, num_partitions = task_partitions.agg(*counts).first()
    return (
        df
        if num_files <= _EXCESS_FILE_FACTOR * (num_tasks + num_partitions)
        else df.hint("rebalance", column)
    )


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that reads each file once and processes a backlog in bounded batches.

    By default, Spark would ignore late-arriving files with a modification time over a week old.
    """
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def _estimate_scan_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
