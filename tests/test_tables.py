"""Tests for table storage: plain directory layout, failure recovery and idempotent tagged writes."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from larderlake.sources.files import Folder
from larderlake.sources.lease import WriterConflict
from larderlake.sources.tables import Table
from tests.builders import make_df
from tests.support import assert_same_rows

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "day date, number int", values)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_adds_rows_and_overwrite_replaces_them(
    spark, tmp_path, rows, file_format
):
    table = Table(spark, str(tmp_path), file_format)
    assert table.append(rows((MONDAY, 1), (None, 2)), partition_by="day") == 2
    assert table.append(rows((MONDAY, 1)), partition_by="day") == 1
    assert_same_rows(table.read(), [(MONDAY, 1), (MONDAY, 1), (None, 2)])
    assert table.overwrite(rows((TUESDAY, 3))) == 1
    assert_same_rows(Table(spark, table.path).read(), [(TUESDAY, 3)])
    assert_same_rows(spark.read.load(table.path, file_format), [(TUESDAY, 3)])


def test_tagged_write_is_idempotent(table, rows):
    table.append(rows((MONDAY, 1)), tag="first")
    table.append(rows((MONDAY, 2)), tag="second")
    assert table.append(rows((MONDAY, 3)), tag="first") == 0
    assert_same_rows(table.read(), [(MONDAY, 1), (MONDAY, 2)])
    assert (table.last_write(before="second"), table.last_write()) == (
        "first",
        "second",
    )
    assert_same_rows(read_as_parquet(table), [(MONDAY, 1), (MONDAY, 2)])


def test_task_failure_during_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows((MONDAY, 1)))
    failing_df = table.read().withColumn(
        "number", F.raise_error("planned failure").cast("int")
    )
    with pytest.raises(Exception, match="planned failure"):
        table.overwrite(failing_df, tag="doomed")
    assert not table.has("doomed")
    assert_same_rows(table.read(), [(MONDAY, 1)])


def read_as_parquet(table):
    return table.spark.read.parquet(table.path).select("day", "number")


@pytest.mark.parametrize("step", ["write_text", "move_into", "move"])
def test_retried_write_applies_exactly_once_after_failure_at_any_step(
    table, rows, monkeypatch, step
):
    def inject_failure(folder, source, target, move=Folder.move):
        if step != "move" or target.endswith(".done"):
            raise OSError("planned failure")
        move(folder, source, target)

    def write():
        new_df = rows((MONDAY, 4), (TUESDAY, 5))
        table.replace_partitions(
            new_df, [TUESDAY, None], partition_by="day", tag="load"
        )

    table.append(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)), partition_by="day")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(Folder, step, inject_failure)
        write()
    old_rows = [(MONDAY, 1), (TUESDAY, 2), (None, 3)]
    new_rows = [(MONDAY, 1), (MONDAY, 4), (TUESDAY, 5)]
    assert_same_rows(table.read(), old_rows if step == "write_text" else new_rows)
    write()
    assert_same_rows(read_as_parquet(table), new_rows)


@pytest.mark.parametrize("moved_first", [0, 1, 2])
def test_commit_failure_between_partition_file_moves_loses_no_rows(
    table, rows, settings, monkeypatch, moved_first
):
    def fail_after_partial_move(folder, target, names, move_into=Folder.move_into):
        move_into(folder, target, names[:moved_first])
        raise OSError("planned failure")

    settings({"spark.sql.files.maxRecordsPerFile": "1"})
    table.append(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)), partition_by="day")
    new_rows = [(day, number) for day in (TUESDAY, None) for number in (4, 4, None)]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(Folder, "move_into", fail_after_partial_move)
        table.replace_partitions(rows(*new_rows), [TUESDAY, None], partition_by="day")
    assert_same_rows(table.read(), [(MONDAY, 1), *new_rows])
    table.replace_partitions(
        rows((MONDAY, 5), (MONDAY, 6)), [MONDAY], partition_by="day"
    )
    assert_same_rows(read_as_parquet(table), [(MONDAY, 5), (MONDAY, 6), *new_rows])


def test_replace_partitions_can_clear_partitions_and_preserves_others(table, rows):
    table.overwrite(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)), partition_by="day")
    monday_files = table.read(partitions=[MONDAY]).inputFiles()
    table.replace_partitions(rows((TUESDAY, 4)), [TUESDAY, None], partition_by="day")
    assert_same_rows(read_as_parquet(table), [(MONDAY, 1), (TUESDAY, 4)])
    assert table.read(partitions=[MONDAY]).inputFiles() == monday_files


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_empty_table_preserves_schema(table, rows, partition_by):
    for _ in range(2):
        table.overwrite(rows(), partition_by=partition_by)
        assert (
            read_as_parquet(table).dtypes == rows().dtypes
            and read_as_parquet(table).isEmpty()
        )


def test_appends_to_externally_written_parquet_directory(table, rows):
    rows((MONDAY, 1)).write.partitionBy("day").parquet(table.path)
    table.append(rows((TUESDAY, 2)), partition_by="day")
    assert_same_rows(table.read().select("day", "number"), [(MONDAY, 1), (TUESDAY, 2)])


def test_concurrent_writer_raises_conflict(table, rows):
    with table.sole_writer(), ThreadPoolExecutor() as pool:
        with pytest.raises(WriterConflict):
            pool.submit(table.append, rows((MONDAY, 1)), tag="loser").result()
        table.append(rows((MONDAY, 2)))
    assert not table.has("loser")
    assert_same_rows(table.read(), [(MONDAY, 2)])


def test_lease_held_by_another_job_blocks_writes_until_expiry(table, rows):
    table.append(rows((MONDAY, 1)))
    lease_path = Path(table.work_path, "lease")
    lease_path.touch()
    with pytest.raises(WriterConflict, match="another job"):
        table.append(rows((MONDAY, 2)))
    os.utime(lease_path, (0, 0))
    assert table.append(rows((MONDAY, 3))) == 1


def test_rejects_invalid_reads_and_writes(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    df = rows((MONDAY, 1))
    table.append(df)
    with pytest.raises(ValueError, match="holds"):
        table.append(df.drop("number"))
    with pytest.raises(ValueError, match="not partitioned"):
        table.append(df, partition_by="day")
    with pytest.raises(ValueError, match="a tag is made of"):
        table.append(df, tag="../*")
