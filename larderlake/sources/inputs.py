"""Read the inputs of the named jobs from the data directory.

The directory is either a lake maintained by the daily batch (``landing/``, ``bronze/``,
``silver/``), or contains Parquet exports of the four bronze tables (``raw_orders.parquet``, ...)
plus an archive of pending files for the jobs that validate or load them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larderlake.datasets import CSV_DATASETS, CUSTOMERS, Dataset
from larderlake.operators.joins import union_all
from larderlake.sources import landing
from larderlake.sources.files import Folder, limit_scan_task_size
from larderlake.sources.lake import Lake


def export_path(data_dir: str, dataset: Dataset) -> str:
    return f"{data_dir}/{dataset.bronze_name}.parquet"


def read_bronze(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read all bronze rows of ``dataset`` from its Parquet export, falling back to the lake."""
    path = export_path(data_dir, dataset)
    if Folder(spark, path).exists():
        # Restore the column order, since partitioning by load date would put that column last.
        df = spark.read.schema(dataset.bronze_schema).parquet(path)
        return limit_scan_task_size(df).select(*dataset.bronze_columns)
    return limit_scan_task_size(Lake.at(spark, data_dir).bronze(dataset).read())


def read_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending CSV files, one row per line, from the archive or else the landing folder."""
    archive_path = f"{data_dir}/landing_csv_lines.parquet"
    if Folder(spark, archive_path).exists():
        return spark.read.schema(landing.LINES_SCHEMA).parquet(archive_path)
    root = _landing_root(spark, data_dir)
    return union_all(
        landing.read_lines(spark, root, dataset) for dataset in CSV_DATASETS
    )


def read_pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending JSON files, one row per file, from the archive or else the landing folder."""
    archive_path = f"{data_dir}/landing_json_files.parquet"
    if Folder(spark, archive_path).exists():
        return spark.read.schema(landing.DOCUMENTS_SCHEMA).parquet(archive_path)
    return landing.read_documents(spark, _landing_root(spark, data_dir), CUSTOMERS)


def _landing_root(spark: SparkSession, data_dir: str) -> str:
    root = Lake.at(spark, data_dir).landing_root
    if not Folder(spark, root).exists():
        raise FileNotFoundError(
            f"{data_dir} has neither a landing folder nor an archive of one"
        )
    return root
