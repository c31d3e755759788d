"""Upserts by key into a stored table.

Each batch of new keys is split into sorted ranges of about one file, each stored as a partition.
Ranges may overlap. A merge skips files outside its key bounds and rewrites only the ranges with
changed rows, so its cost scales with the batch size rather than the table size.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from larderlake.operators.compare import drop_matching_blocks
from larderlake.operators.joins import (
    KeySet,
    join_null_safe,
    estimate_key_bytes,
    disable_broadcast,
)
from larderlake.runtime import (
    compressed_writer,
    materialize,
    materialize_with_metrics,
    release_materialized,
)
from larderlake.sources.files import Folder, limit_scan_task_size
from larderlake.sources.tables import Table

log = logging.getLogger(__name__)

KEY_RANGE = "key_range"
PREVIOUS = "previous"

# Small inserts go into the latest range while it is small, so streaming doesn't create tiny files.
_SMALL_ROW_COUNT = 10_000
_SMALL_RANGE_BYTES = 4 * 2**20

# When a range is rewritten, files below this size are compacted together with its changed rows.
_SMALL_FILE_BYTES = 2**19


def upsert(
    table: Table,
    batch: DataFrame,
    key: str,
    *,
    keys_from: DataFrame | None = None,
    replace_if: Column | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Merge ``batch``, which has one row per ``key``, into ``table``, creating it if absent.

    Keys are matched with null-safe equality. Matched rows are replaced in full and unmatched rows
    are inserted. ``replace_if`` restricts updates with a condition that can reference the existing
    row as the struct ``previous``.

    By default the batch is compared with the whole table: by checksums first, then row by row where
    those differ. For a much smaller batch, set ``keys_from`` to a DataFrame that contains all its
    keys and is cheap to read, such as its raw source rows. Those keys then prune the existing rows
    before the comparison.

    Returns the inserted and updated rows, each with its ``previous`` row or null. They remain
    readable until the next merge. Repeating a ``tag`` writes nothing but returns the same changes,
    so a job that failed after this merge can still propagate them downstream.
    """
    with table.sole_writer():
        if not table.exists():
            return create(table, batch.repartitionByRange(key), key, tag=tag)
        if table.has(tag):
            return read_changes(table, tag)
        materialized = []
        if keys_from is None:
            mismatched, _ = drop_matching_blocks(batch, read_keyed_table(table), key)
            batch = keys_from = materialize(mismatched)
            materialized.append(batch)
        joined = join_previous_rows(table, batch, key, KeySet.of(keys_from, key))
        if replace_if is not None:
            joined = joined.filter(F.isnull(PREVIOUS) | replace_if)
        changes = write_changes(table, joined, key, tag=tag)
        release_materialized(*materialized)
        return changes


def create(
    table: Table, rows: DataFrame, key: str, *, tag: str | None = None
) -> DataFrame:
    """Run the initial :func:`upsert` without a shuffle, writing one key range per task.

    Use this when rows that will be updated together are already co-located, as in a single load.
    """
    _write(table, _assign_range_per_task(rows), key, (), tag)
    return _read_as_inserts(table)


def join_previous_rows(
    table: Table, batch: DataFrame, key: str, keys: KeySet | None = None
) -> DataFrame:
    """Attach the ``previous`` row for each batch key, or null. This is the first merge phase.

    If given, the batch's ``keys`` filter the table scan to avoid shuffling the whole table.
    """
    existing = table.read()
    candidates = existing if keys is None else keys.keep(existing)
    row_struct = F.struct(*existing.columns).alias(PREVIOUS)
    joined = batch.join(
        disable_broadcast(candidates.select(key, row_struct)), key, "left"
    )
    # Look up the single null-key row separately: a null-safe join would shuffle the batch again.
    null_key_row = existing.filter(F.isnull(key)).select(row_struct).scalar()
    previous = F.when(F.isnull(key), null_key_row).otherwise(F.col(PREVIOUS))
    return joined.select(*batch.columns, previous.alias(PREVIOUS))


def write_changes(
    table: Table, joined: DataFrame, key: str, *, tag: str | None = None
) -> DataFrame:
    """Write and return the rows that differ from ``previous``. This is the second merge phase."""
    previous = F.col(PREVIOUS)
    observation = Observation()
    is_change = previous.isNull() | differs_from_previous(joined.drop(PREVIOUS).columns)
    changes = joined.filter(is_change).observe(
        observation,
        F.count_if(previous.isNull()).alias("inserted"),
        F.count(previous).alias("replaced"),
        F.sum(F.when(previous.isNotNull(), estimate_key_bytes(key))).alias("size"),
        F.collect_set(previous[KEY_RANGE]).alias("ranges"),
    )
    changes = (
        materialize(changes) if tag is None else _persist_for_replay(table, changes)
    )
    metrics = observation.get
    stale_keys = KeySet(
        changes.filter(previous.isNotNull()).select(key), metrics["size"]
    )
    rows = changes.withColumn(KEY_RANGE, previous[KEY_RANGE]).drop(PREVIOUS)
    _rewrite_ranges(
        table, metrics["ranges"], stale_keys, rows, metrics["inserted"], tag
    )
    log.info(
        "%s: %d rows inserted, %d replaced",
        table.path,
        metrics["inserted"],
        metrics["replaced"],
    )
    return changes


def replace_keys(
    table: Table, keys: KeySet, rows: DataFrame, *, tag: str | None = None
) -> None:
    """Replace the table's rows for ``keys`` with ``rows``, deleting keys that have no replacement.

    Unlike a merge, this keeps no copy of the replaced rows. It also clears the changes saved by
    the last merge.
    """
    (key,) = keys.keys.columns
    with table.sole_writer():
        if table.has(tag):
            return
        key_ranges, range_metrics = materialize_with_metrics(
            keys.keep_null_safe(table.read()).select(key, KEY_RANGE),
            ranges=F.collect_set(KEY_RANGE),
        )
        replacements, insert_metrics = materialize_with_metrics(
            join_null_safe(rows, disable_broadcast(key_ranges), [key], "left"),
            inserted=F.count_if(F.isnull(KEY_RANGE)),
        )
        _rewrite_ranges(
            table,
            range_metrics["ranges"],
            keys,
            replacements,
            insert_metrics["inserted"],
            tag,
        )
        _persist_for_replay(table, _read_as_inserts(table).limit(0))
        release_materialized(key_ranges, replacements)


def read_changes(table: Table, tag: str) -> DataFrame:
    """Read the changes of merge ``tag``, or all rows as inserts if a later write superseded it."""
    if table.last_write() != tag or table.last_write(before=tag) is None:
        return _read_as_inserts(table)
    return table.spark.read.parquet(f"{table.work_path}/changes")


def read_keyed_table(table: Table) -> DataFrame:
    """Read a table maintained by :func:`upsert`, without its partition column."""
    return limit_scan_task_size(table.read()).drop(KEY_RANGE)


def differs_from_previous(columns: Sequence[str]) -> Column:
    """Return a null-safe check that any of ``columns`` differs from its value in ``previous``."""
    return F.struct(*columns) != F.struct(
        *(f"{PREVIOUS}.{column}" for column in columns)
    )


def _read_as_inserts(table: Table) -> DataFrame:
    return read_keyed_table(table).withColumn(
        PREVIOUS, F.when(F.lit(False), F.struct("*"))
    )


def _persist_for_replay(table: Table, changes: DataFrame) -> DataFrame:
    path = f"{table.work_path}/changes"
    compressed_writer(changes).mode("overwrite").parquet(path)
    return table.spark.read.schema(changes.schema).parquet(path)


def _rewrite_ranges(
    table: Table,
    ranges: Collection[str],
    stale_keys: KeySet,
    rows: DataFrame,
    insert_count: int,
    tag: str | None,
) -> None:
    """Drop ``stale_keys`` from ``ranges`` and add ``rows``, of which ``insert_count`` are new."""
    (key,) = stale_keys.keys.columns
    if 0 < insert_count <= _SMALL_ROW_COUNT and (
        latest_range := _get_latest_range_if_small(table)
    ):
        ranges = {*ranges, latest_range}
        rows = rows.fillna({KEY_RANGE: latest_range})
        insert_count = 0
    existing = table.read(partitions=ranges)
    in_small_file = F.col("_metadata.file_size") < _SMALL_FILE_BYTES
    # Unchanged rows in full-size files are rewritten by the task that reads them, with no shuffle.
    candidates, unchanged = stale_keys.split(existing.filter(~in_small_file))
    to_compact = existing.filter(in_small_file)
    # A small key set has no false positives, so all candidates are stale and need not be scanned.
    retained = stale_keys.remove(
        to_compact if stale_keys.is_small else candidates.unionByName(to_compact)
    )
    rebalanced = retained.unionByName(rows.dropna(subset=KEY_RANGE)).hint(
        "rebalance", KEY_RANGE
    )
    output = unchanged.unionByName(rebalanced)
    if insert_count:
        output = output.unionByName(
            _repartition_into_new_ranges(rows.filter(F.isnull(KEY_RANGE)), key)
        )
    _write(table, output, key, ranges, tag)


def _write(
    table: Table,
    rows: DataFrame,
    key: str,
    replaced_ranges: Collection[str],
    tag: str | None,
) -> None:
    sorted_rows = rows.sortWithinPartitions(KEY_RANGE, key)
    table.replace_partitions(
        sorted_rows, replaced_ranges, partition_by=KEY_RANGE, tag=tag
    )


def _repartition_into_new_ranges(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition ``rows`` by ``key`` and assign a new key range to each AQE-sized task."""
    return _assign_range_per_task(rows.repartitionByRange(key))


def _assign_range_per_task(rows: DataFrame) -> DataFrame:
    """Assign a new key range to each task. Range names sort by creation time."""
    partition_id = F.lpad(F.spark_partition_id().cast("string"), 6, "0")
    range_name = F.concat(F.lit(f"r{time.time_ns():x}-"), partition_id)
    return rows.withColumn(KEY_RANGE, range_name)


def _get_latest_range_if_small(table: Table) -> str | None:
    folder = Folder(table.spark, table.path)
    latest_dir = folder.last_name(f"{KEY_RANGE}=r*")
    if latest_dir and folder.size(latest_dir) <= _SMALL_RANGE_BYTES:
        return latest_dir.partition("=")[2]
    return None
