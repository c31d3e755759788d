"""Shared streaming utilities: bronze sources, exactly-once micro-batches and deduplication.

None of the streams use a watermark. Corrections arrive weeks late, and a watermark would silently
drop them; state is kept on disk instead, in RocksDB or in a table.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larderlake.datasets import LOAD_DATE, SOURCE_FILE, Dataset
from larderlake.runtime import short_lived_stages
from larderlake.sources.files import Folder, create_file_stream_reader
from larderlake.sources.lake import Lake

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger for a streaming query.

    If ``every`` is an interval such as ``"1 minute"``, the query keeps running on that trigger.
    Otherwise it processes all available data and stops; the next run resumes from the checkpoint.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and a tag that is stable across replays.

        Tables skip tags they have already committed, which gives exactly-once semantics.
        """
        spark = stream_df.sparkSession

        def write_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so the query ID keeps the tag unique.
            query_id = json.loads(Folder(spark, self.checkpoint).read_text("metadata"))[
                "id"
            ]
            with short_lived_stages(spark):
                write_batch(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_tagged_batch)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(spark):
            return writer.start(checkpointLocation=self.checkpoint)


def stream_bronze(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a bronze table as a stream that yields exactly the same rows as a batch read."""
    path = lake.bronze(dataset).path
    Folder(lake.spark, path).create()
    schema = f"{dataset.schema}, {SOURCE_FILE} string, {LOAD_DATE} date"
    return (
        create_file_stream_reader(lake.spark)
        .load(path, lake.file_format, schema)
        .select(dataset.bronze_columns)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch. Requires the "update" output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines
    them before the shuffle; a row is new if its earliest and latest batch timestamps are equal.
    """
    # In a stream this is the batch timestamp, which is checkpointed and so stable across replays.
    timestamped_df = stream_df.withColumn("_seen", F.current_timestamp())
    return (
        timestamped_df.groupBy(stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def drain_batch(batch_df: DataFrame) -> None:
    """Write a stateful stream's replayed micro-batch to the noop sink so its state is committed."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store during query startup, when the session config is copied."""
    with _settings_lock:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
