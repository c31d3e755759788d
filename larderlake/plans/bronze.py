"""Bronze layer: all ingested rows, typed but otherwise unmodified, appended per load."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import (
    CUSTOMERS,
    DATASETS,
    DELIVERY_LOGS,
    LOAD_DATE,
    ORDER_ITEMS,
    ORDERS,
    SOURCE_FILE,
    Dataset,
)
from larderlake.operators.joins import union_all
from larderlake.runtime import run_concurrently
from larderlake.sources.archive import restore_landing
from larderlake.sources.files import repartition_for_write
from larderlake.sources.inputs import read_bronze
from larderlake.sources.lake import Lake
from larderlake.sources.landing import read_landing, with_load_date

ARCHIVE_LOAD_DATE = date(2024, 4, 8)


def ingest(
    lake: Lake,
    dataset: Dataset,
    load_date: date | None = None,
    *,
    tag: str | None = None,
) -> int:
    """Append the dataset's landing files to its bronze table and return the number of rows loaded.

    Runs in one pass without a shuffle. Malformed values become null and never fail the load.
    """
    rows = with_load_date(
        read_landing(lake.spark, lake.landing_root, dataset), dataset, load_date
    )
    return lake.bronze(dataset).append(rows, partition_by=LOAD_DATE, tag=tag)


def import_history(lake: Lake, data_dir: str, dataset: Dataset) -> None:
    """Initialize the dataset's bronze table from ``data_dir``, unless it already exists."""
    table = lake.bronze(dataset)
    if not table.exists():
        rows = read_bronze(lake.spark, data_dir, dataset)
        table.append(repartition_for_write(rows, LOAD_DATE), partition_by=LOAD_DATE)


def create_lake_from_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Lake:
    """Create a lake, seed bronze from the exported tables and restore archived landing files."""
    lake = Lake.for_output(spark, out_dir)
    steps = [partial(import_history, lake, data_dir, dataset) for dataset in DATASETS]
    steps.append(partial(restore_landing, spark, data_dir, lake.landing_root))
    run_concurrently(spark, lambda step: step(), steps)
    return lake


def build_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = ARCHIVE_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Append all pending files to the existing bronze tables and return row counts per load.

    Returns one row per bronze table, load date and source file, including earlier loads. Nothing is
    deduplicated, because bronze records the data as received.
    """
    lake = create_lake_from_exports(spark, data_dir, out_dir)
    run_concurrently(spark, lambda dataset: ingest(lake, dataset, load_date), DATASETS)
    return (
        read_bronze_keys(lake)
        .groupBy("table_name", LOAD_DATE, SOURCE_FILE)
        .agg(F.count("*").alias("row_count"))
    )


def read_bronze_keys(lake: Lake, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Return the table name, key and load metadata of every bronze row."""
    return union_all(
        lake.bronze(dataset)
        .read()
        .select(
            F.lit(dataset.bronze_name).alias("table_name"),
            F.col(dataset.key).alias("record_id"),
            LOAD_DATE,
            SOURCE_FILE,
        )
        for dataset in datasets
    )


def load_archive(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    load_date: date = ARCHIVE_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Restore one dataset's archived files, append them to bronze and return the rows added."""
    lake = Lake.for_output(spark, out_dir)
    restore_landing(spark, data_dir, lake.landing_root, [dataset])
    table = lake.bronze(dataset)
    existing_files = (
        table.read(partitions=[load_date]).inputFiles() if table.exists() else []
    )
    ingest(lake, dataset, load_date)
    in_existing_file = F.col("_metadata.file_name").isin(
        [posixpath.basename(file) for file in existing_files]
    )
    rows = table.read(partitions=[load_date])
    return rows.filter(~in_existing_file) if existing_files else rows


def bronze_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = ARCHIVE_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the pending order files into bronze and return the rows added.

    Each file's first non-blank line is skipped as its header, and fields are mapped by position.
    Missing and empty fields become null and extra ones are dropped. The order time stays a string.
    """
    return load_archive(spark, data_dir, ORDERS, load_date, out_dir)


def bronze_order_items(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = ARCHIVE_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the pending order line files into bronze and return the rows added.

    Files are parsed like order files. A quantity, price or discount that cannot be cast to its
    numeric type becomes null, and the rest of the row is kept.
    """
    return load_archive(spark, data_dir, ORDER_ITEMS, load_date, out_dir)


def bronze_delivery_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = ARCHIVE_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the pending delivery files into bronze and return the rows added.

    Files are parsed like order files. Both timestamps stay strings; invalid distances become null.
    """
    return load_archive(spark, data_dir, DELIVERY_LOGS, load_date, out_dir)


def bronze_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = ARCHIVE_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the pending customer files into bronze and return the rows added.

    Each file is a JSON array of objects or a single object, with fields mapped by exact name. A
    malformed file produces a single row of nulls, so that it remains visible in bronze.
    """
    return load_archive(spark, data_dir, CUSTOMERS, load_date, out_dir)
